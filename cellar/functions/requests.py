"""Column expressions for the user service's requests and change records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def normalized_op(op: Column) -> Column:
    """Change operation trimmed and lower-cased."""
    return F.lower(F.trim(op))


def users_path_id(path: Column) -> Column:
    """The id of ``/users/<ASCII digits>`` when it fits BIGINT, else NULL."""
    digits = F.regexp_extract(path, r"^/users/([0-9]+)\z", 1)
    return F.when(digits != F.lit(""), digits.try_cast("bigint"))


def body_check(body: Column) -> dict[str, Column]:
    """Validate a JSON request body carrying ``name`` and ``age``.

    Rules, first failure wins:
      malformed_json   not one JSON object and nothing else (a NULL body too)
      missing_field    name or age absent or JSON null
      wrong_type_name  name not a JSON string (empty allowed)
      wrong_type_age   age not an integral JSON number or a JSON string of an
                       optional '-' and ASCII digits, or outside 32-bit range;
                       booleans fail
    Returns ``reason`` (NULL when valid), ``name`` and ``age`` columns.
    """
    # The parser ignores what follows the first value.  Inside brackets and
    # inside braces the body must be followed by the closing mark instead, and
    # text that begins with either mark fails in the other.
    listed = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"body":'), body, F.lit("}")))
    v = F.try_variant_get(listed, "$[0]", "variant")
    alone = named.isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull()
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT") & alone, F.lit(False))
    name_v = F.try_variant_get(v, "$.name", "variant")
    age_v = F.try_variant_get(v, "$.age", "variant")
    missing = (
        name_v.isNull() | F.is_variant_null(name_v) | age_v.isNull() | F.is_variant_null(age_v)
    )
    name_type = F.schema_of_variant(name_v)
    age_type = F.schema_of_variant(age_v)
    name_ok = name_type == F.lit("STRING")

    age_text = F.try_variant_get(age_v, "$", "string")
    # parse_json keeps a decimal with trailing zeros dropped (30.0 -> DECIMAL(2,0)),
    # so an integral decimal is one with scale 0.
    age_double = F.try_variant_get(age_v, "$", "double")
    integral_number = (
        age_type.isin("BIGINT", "INT", "SMALLINT", "TINYINT")
        | age_type.rlike(r"^DECIMAL\(\d+,0\)$")
        | ((age_type == F.lit("DOUBLE")) & (age_double == F.floor(age_double)))
    )
    number_value = F.when(
        integral_number & (age_double >= F.lit(INT_MIN)) & (age_double <= F.lit(INT_MAX)),
        F.try_variant_get(age_v, "$", "decimal(38,0)").cast("int"),
    )
    digit_text = (age_type == F.lit("STRING")) & age_text.rlike(r"^-?[0-9]+\z")
    text_value = F.when(digit_text, age_text.try_cast("int"))
    age_value = F.coalesce(number_value, text_value)

    reason = (
        F.when(~is_object, F.lit("malformed_json"))
        .when(missing, F.lit("missing_field"))
        .when(~name_ok, F.lit("wrong_type_name"))
        .when(age_value.isNull(), F.lit("wrong_type_age"))
    )
    name = F.when(reason.isNull(), F.try_variant_get(name_v, "$", "string"))
    age = F.when(reason.isNull(), age_value)
    return {"reason": reason, "name": name, "age": age}

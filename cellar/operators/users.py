"""The keyed users table: validation, ordered changes, lookups and exports.

Changes arrive as an ordered log (``seq``).  Applying them one by one is a
per-id state machine, which this module evaluates in bulk:

* inserts take ids ``last_id + 1, last_id + 2, ...`` in seq order, numbered
  by range partitions rather than one global task;
* an id is live from its creation (a base row, or its insert) until the first
  delete after that creation; nothing revives it;
* an update or read is effective only while its id is live;
* an effective update is ``unchanged`` when it repeats the value left by the
  previous effective event of the id, found with a skew-safe ordered lag.

Hot ids (one id may receive a large share of all changes) are handled by
partial aggregation, by the split-key ordered helpers and by joins that leave
their rows in place, so no task ever holds all changes of one id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.functions.requests import body_check, normalized_op, users_path_id
from cellar.operators.ordered import dense_positions, hot_values, join_unique, previous_in_order, seq_span
from cellar.session import checkpoint_root

USER_COLUMNS = ["id", "name", "age"]
CHANGE_SCHEMA = "seq BIGINT, op STRING, id BIGINT, name STRING, age INT"


def last_id(users: DataFrame) -> int:
    """Largest id of a users table (0 when empty): the starting high-water mark."""
    value = users.agg(F.max("id").alias("m")).first()["m"]
    return int(value) if value is not None else 0


# ---------------------------------------------------------------- validation


def validate_requests(requests: DataFrame) -> DataFrame:
    """Type the bodies of POST and PUT requests, one row per distinct seq.

    Output: ``seq, method, valid, reason, name, age``.
    """
    posts = requests.filter(F.col("method").isin("POST", "PUT")).dropDuplicates(["seq"])
    check = body_check(F.col("body"))
    return posts.select(
        "seq",
        "method",
        check["reason"].isNull().alias("valid"),
        check["reason"].alias("reason"),
        check["name"].alias("name"),
        check["age"].alias("age"),
    )


def request_kinds(requests: DataFrame) -> DataFrame:
    """Classify each distinct request as a typed change or a read.

    Output: ``seq, method, kind, id, name, age, reason`` where kind is
    insert, update, delete, get, list or rejected, and ``id`` is the path id.
    """
    reqs = requests.dropDuplicates(["seq"])
    check = body_check(F.col("body"))
    pid = users_path_id(F.col("path"))
    method = F.col("method")
    on_collection = F.col("path") == F.lit("/users")
    body_ok = check["reason"].isNull()
    kind = (
        F.when((method == "POST") & on_collection & body_ok, F.lit("insert"))
        .when((method == "PUT") & pid.isNotNull() & body_ok, F.lit("update"))
        .when((method == "DELETE") & pid.isNotNull(), F.lit("delete"))
        .when((method == "GET") & pid.isNotNull(), F.lit("get"))
        .when((method == "GET") & on_collection, F.lit("list"))
        .otherwise(F.lit("rejected"))
    )
    path_ok = F.when(method == "POST", on_collection).otherwise(pid.isNotNull())
    reason = (
        F.when(~method.isin("POST", "PUT", "DELETE", "GET"), F.lit("bad_method"))
        .when(~(path_ok | ((method == "GET") & on_collection)), F.lit("bad_path"))
        .when(method.isin("POST", "PUT"), check["reason"])
    )
    takes_body = F.col("kind").isin("insert", "update")
    return (
        reqs.select(
            "seq", "method", kind.alias("kind"), pid.alias("id"),
            check["name"].alias("name"), check["age"].alias("age"), reason.alias("reason"),
        )
        .withColumn("name", F.when(takes_body, F.col("name")))
        .withColumn("age", F.when(takes_body, F.col("age")))
        .withColumn("reason", F.when(F.col("kind") == "rejected", F.col("reason")))
    )


def requests_to_changes(requests: DataFrame) -> DataFrame:
    """Requests that change data, as typed changes ``seq, op, id, name, age``."""
    kinds = request_kinds(requests).filter(F.col("kind").isin("insert", "update", "delete"))
    return kinds.select(
        "seq",
        F.col("kind").alias("op"),
        F.when(F.col("kind") != "insert", F.col("id")).alias("id"),
        "name",
        "age",
    )


def change_kinds(changes: DataFrame) -> DataFrame:
    """Classify a typed change log, one row per distinct seq.

    Output: ``seq, op`` (normalised), ``kind`` (insert, update, delete or
    rejected), ``id`` (the change's own id), ``name, age``.
    """
    c = changes.dropDuplicates(["seq"]).withColumn("op", normalized_op(F.col("op")))
    has_payload = F.col("name").isNotNull() & F.col("age").isNotNull()
    kind = (
        F.when((F.col("op") == "insert") & has_payload, F.lit("insert"))
        .when((F.col("op") == "update") & has_payload & F.col("id").isNotNull(), F.lit("update"))
        .when((F.col("op") == "delete") & F.col("id").isNotNull(), F.lit("delete"))
        .otherwise(F.lit("rejected"))
    )
    return c.select("seq", "op", kind.alias("kind"), "id", "name", "age")


# ---------------------------------------------------------------- ordered engine


def _number_inserts(kinds: DataFrame, start_id: int) -> DataFrame:
    inserts = kinds.filter(F.col("kind") == "insert").select("seq", "name", "age")
    return dense_positions(inserts, "seq", start_id + 1, out="new_id")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the session's checkpoint folder, its lineage cut."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def evaluate_changes(base: DataFrame, kinds: DataFrame, start_id: int) -> dict[str, DataFrame]:
    """Run the ordered changes over ``base``.

    The frames that several results share (numbered inserts, id lifetimes, value
    events) are checkpointed, so they are computed once.

    ``kinds`` has ``seq, kind, id, name, age`` with kind in insert, update,
    delete, get, list or rejected.  Returns frames:

    * ``outcomes``: ``seq, kind, id, outcome`` (id: the new id of an insert,
      else the change's id);
    * ``table``: the users live after the last change;
    * ``inserted``: ``id, name, age`` of every insert;
    * ``begins``: ``id, seq, name, age`` of every state that a user ever had, from
      the seq that began it (for a base row, one below the first change);
    * ``ends``: ``id, end_seq`` of the users that a change deleted.
    """
    inserts = checkpointed(_number_inserts(kinds, start_id))
    bounds = kinds.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
    base_seq = (int(bounds["lo"]) - 1) if bounds["lo"] is not None else 0
    span = (base_seq, int(bounds["hi"]) if bounds["hi"] is not None else base_seq)

    creations = base.select(
        "id", F.lit(base_seq).cast("long").alias("create_seq"), "name", "age"
    ).unionByName(
        inserts.select(F.col("new_id").alias("id"), F.col("seq").alias("create_seq"), "name", "age")
    )

    targeted = kinds.filter(F.col("kind").isin("update", "delete", "get"))
    hot = hot_values(targeted, "id")
    with_create = join_unique(targeted, creations.select("id", "create_seq"), "id", hot)
    ends = checkpointed(
        with_create.filter(
            (F.col("kind") == "delete") & F.col("create_seq").isNotNull()
            & (F.col("seq") > F.col("create_seq"))
        )
        .groupBy("id")
        .agg(F.min("seq").alias("end_seq"))
    )
    life = join_unique(with_create, ends, "id", hot)
    live = (
        F.col("create_seq").isNotNull()
        & (F.col("seq") > F.col("create_seq"))
        & (F.col("end_seq").isNull() | (F.col("seq") < F.col("end_seq")))
    )
    life = checkpointed(life.withColumn("live", live))

    live_updates = life.filter((F.col("kind") == "update") & F.col("live")).select(
        "id", "seq", "name", "age", F.lit(True).alias("is_update")
    )
    value_events = creations.select(
        "id", F.col("create_seq").alias("seq"), "name", "age", F.lit(False).alias("is_update")
    ).unionByName(live_updates)
    value_events = checkpointed(value_events)
    with_prev = previous_in_order(value_events, ["id"], "seq", ["name", "age"], span=span)
    repeats = F.col("prev_name").eqNullSafe(F.col("name")) & F.col("prev_age").eqNullSafe(F.col("age"))
    update_outcomes = with_prev.filter(F.col("is_update")).select(
        "seq", F.when(repeats, F.lit("unchanged")).otherwise(F.lit("updated")).alias("outcome")
    )
    begins = with_prev.filter(~(F.col("is_update") & repeats)).select("id", "seq", "name", "age")

    targeted_outcomes = life.join(update_outcomes, "seq", "left").select(
        "seq",
        "kind",
        "id",
        F.when(F.col("kind") == "delete",
               F.when(F.col("seq") == F.col("end_seq"), F.lit("deleted")).otherwise(F.lit("not_found")))
        .when(F.col("kind") == "get",
              F.when(F.col("live"), F.lit("found")).otherwise(F.lit("not_found")))
        .otherwise(F.coalesce(F.col("outcome"), F.lit("not_found")))
        .alias("outcome"),
    )
    insert_outcomes = inserts.select(
        "seq", F.lit("insert").alias("kind"), F.col("new_id").alias("id"), F.lit("created").alias("outcome")
    )
    other_outcomes = kinds.filter(F.col("kind").isin("list", "rejected")).select(
        "seq", "kind", "id",
        F.when(F.col("kind") == "list", F.lit("listed")).otherwise(F.lit("rejected")).alias("outcome"),
    )
    outcomes = insert_outcomes.unionByName(targeted_outcomes).unionByName(other_outcomes)

    ended = ends.select("id")
    latest = value_events.groupBy("id").agg(F.max(F.struct("seq", "name", "age")).alias("w"))
    table = latest.join(ended, "id", "left_anti").select("id", "w.name", "w.age")

    inserted = inserts.select(F.col("new_id").alias("id"), "name", "age")
    return {"outcomes": outcomes, "table": table, "inserted": inserted, "begins": begins, "ends": ends}


def change_outcomes(base: DataFrame, changes: DataFrame, start_id: int | None = None) -> DataFrame:
    """Label each distinct change ``created``, ``updated``, ``unchanged``,
    ``deleted``, ``not_found`` or ``rejected``: ``seq, op, id, outcome``."""
    start = last_id(base) if start_id is None else start_id
    kinds = checkpointed(change_kinds(changes))
    result = evaluate_changes(base, kinds, start)["outcomes"]
    return result.join(kinds.select("seq", "op"), "seq").select("seq", "op", "id", "outcome")


def apply_changes(base: DataFrame, changes: DataFrame, start_id: int | None = None) -> DataFrame:
    """The users table after every change in seq order."""
    start = last_id(base) if start_id is None else start_id
    return evaluate_changes(base, checkpointed(change_kinds(changes)), start)["table"]


def net_changes(base: DataFrame, changes: DataFrame, start_id: int) -> tuple[DataFrame, int]:
    """What ``changes`` amount to: the final state of every id that they touch, and the number of inserts.

    Rows hold ``id, name, age`` and ``live``, which is 0 where the id no longer exists.
    """
    kinds = checkpointed(change_kinds(changes))
    result = evaluate_changes(base, kinds, start_id)
    touched = result["outcomes"].filter(F.col("outcome").isin("created", "updated", "deleted")).select("id").distinct()
    final = result["table"].select(*USER_COLUMNS, F.lit(1).alias("live"))
    net = checkpointed(touched.join(final, "id", "left").select(*USER_COLUMNS, F.coalesce("live", F.lit(0)).alias("live")))
    return net, kinds.filter(F.col("kind") == "insert").count()


def user_versions(base: DataFrame, changes: DataFrame, start_id: int | None = None) -> DataFrame:
    """Every state that each user ever had: ``id, name, age, valid_from, valid_to``.

    A version lasts from the seq of the change that began it (NULL for a row of
    ``base``) to the seq of the one that ended it (NULL while it is current).
    """
    start = last_id(base) if start_id is None else start_id
    kinds = checkpointed(change_kinds(changes))
    first, last = seq_span(kinds)
    result = evaluate_changes(base, kinds, start)
    begins = checkpointed(result["begins"].withColumn("back", -F.col("seq")))
    span = None if first is None else (-last, 1 - first)
    followed = previous_in_order(begins, ["id"], "back", ["seq"], prefix="next_", span=span)
    return join_unique(followed, result["ends"], "id", hot_values(begins, "id")).select(
        "id", "name", "age",
        F.when(F.col("seq") >= F.lit(first).cast("long"), F.col("seq")).alias("valid_from"),
        F.coalesce("next_seq", "end_seq").alias("valid_to"),
    )


# ---------------------------------------------------------------- single-kind changes


def inserted_users(base: DataFrame, changes: DataFrame, start_id: int | None = None) -> DataFrame:
    """Only the users that the insert changes add, with generated ids."""
    start = last_id(base) if start_id is None else start_id
    return _number_inserts(change_kinds(changes), start).select(F.col("new_id").alias("id"), "name", "age")


def insert(base: DataFrame, changes: DataFrame, start_id: int | None = None) -> DataFrame:
    """Append the insert changes with generated ids; every base row stays."""
    return base.select(*USER_COLUMNS).unionByName(inserted_users(base, changes, start_id))


def update(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Replace name and age of base ids from their latest update; others unchanged."""
    updates = change_kinds(changes).filter(F.col("kind") == "update")
    latest = updates.groupBy("id").agg(F.max(F.struct("seq", "name", "age")).alias("u"))
    joined = base.select(*USER_COLUMNS).join(latest, "id", "left")
    return joined.select(
        "id",
        F.when(F.col("u").isNotNull(), F.col("u.name")).otherwise(F.col("name")).alias("name"),
        F.when(F.col("u").isNotNull(), F.col("u.age")).otherwise(F.col("age")).alias("age"),
    )


def delete(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Remove base rows whose id any delete change names."""
    deleted = change_kinds(changes).filter(F.col("kind") == "delete").select("id").dropDuplicates()
    return base.select(*USER_COLUMNS).join(deleted, "id", "left_anti")


# ---------------------------------------------------------------- reads and exports


def lookup_requested(base: DataFrame, requests: DataFrame) -> DataFrame:
    """Users named by single-user GET requests, with a ``found`` flag."""
    keys = (
        requests.filter(F.col("method") == "GET")
        .select(users_path_id(F.col("path")).alias("id"))
        .filter(F.col("id").isNotNull())
        .dropDuplicates()
    )
    return lookup(base, keys)


def lookup(base: DataFrame, keys: DataFrame) -> DataFrame:
    """``id, found, name, age`` for each distinct key id."""
    found = base.select("id", "name", "age", F.lit(True).alias("found"))
    return keys.select("id").dropDuplicates().join(found, "id", "left").select(
        "id", F.coalesce(F.col("found"), F.lit(False)).alias("found"), "name", "age"
    )


def json_records(users: DataFrame) -> DataFrame:
    """``id, json``: each user as a JSON object with id, name and age (nulls kept)."""
    return users.select(
        "id",
        F.to_json(F.struct("id", "name", "age"), {"ignoreNullFields": "false"}).alias("json"),
    )


def duplicate_payloads(users: DataFrame) -> DataFrame:
    """Groups of two or more users with byte-equal name and equal age (NULL matches NULL).

    The id list of a group is built by partial aggregation, so its size is
    the only thing that grows with a heavily repeated payload.
    """
    return (
        users.groupBy("name", "age")
        .agg(
            F.count(F.lit(1)).cast("long").alias("user_count"),
            F.min("id").alias("first_id"),
            F.sort_array(F.collect_list("id")).alias("ids"),
        )
        .filter(F.col("user_count") >= 2)
    )

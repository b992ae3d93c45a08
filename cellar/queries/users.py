"""Queries on the keyed users table, its change log and its request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.operators import similar as S
from cellar.operators import users as U
from cellar.plans.catalog import save_table
from cellar.plans.users_job import apply_change_log, apply_request_log, request_outcomes
from cellar.plans.versioned import VersionedTable
from cellar.queries.common import ACTIVITY_DB
from cellar.session import new_run_dir
from cellar.sources.tables import read_table


def _base(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "user_base")


def users_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every user as stored."""
    return _base(spark, folder).select(*U.USER_COLUMNS)


USERS_SCAN_SQL = "SELECT id, name, age FROM user_base"


def users_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Users named by single-user GET requests, flagging ids that do not exist."""
    return U.lookup_requested(_base(spark, folder), read_table(spark, folder, "user_requests"))


USERS_LOOKUP_SQL = """
WITH k AS (
  SELECT DISTINCT TRY_CAST(regexp_extract(path, '^/users/([0-9]+)$', 1) AS BIGINT) AS id
  FROM user_requests WHERE method = 'GET' AND regexp_full_match(path, '/users/[0-9]+')
)
SELECT k.id, b.id IS NOT NULL AS found, b.name, b.age
FROM k LEFT JOIN user_base b ON b.id = k.id WHERE k.id IS NOT NULL
"""


def users_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Typed bodies of create and replace requests, rejects with a reason."""
    return U.validate_requests(read_table(spark, folder, "user_requests"))


# Body validation in DuckDB's JSON functions, for comparison.
VALIDATED_BODIES_SQL = """
WITH r AS (SELECT DISTINCT ON (seq) seq, method, path, body FROM user_requests ORDER BY seq),
j AS (
  SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body) END AS t,
         CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body, '$.name') END AS tn,
         CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body, '$.age') END AS ta,
         CASE WHEN body IS NOT NULL AND json_valid(body) THEN body ->> '$.age' END AS av
  FROM r
),
a AS (
  SELECT *, CASE
      WHEN ta IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(av AS INTEGER)
      WHEN ta = 'DOUBLE' THEN CASE WHEN TRY_CAST(av AS DOUBLE) = floor(TRY_CAST(av AS DOUBLE))
             AND TRY_CAST(av AS DOUBLE) BETWEEN -2147483648 AND 2147483647
             THEN CAST(TRY_CAST(av AS DOUBLE) AS INTEGER) END
      WHEN ta = 'VARCHAR' AND regexp_full_match(av, '-?[0-9]+') THEN TRY_CAST(av AS INTEGER)
    END AS age_value
  FROM j
),
v AS (
  SELECT *, CASE
      WHEN t IS NULL OR t <> 'OBJECT' THEN 'malformed_json'
      WHEN tn IS NULL OR tn = 'NULL' OR ta IS NULL OR ta = 'NULL' THEN 'missing_field'
      WHEN tn <> 'VARCHAR' THEN 'wrong_type_name'
      WHEN age_value IS NULL THEN 'wrong_type_age'
    END AS reason
  FROM a
)
SELECT seq, method, path, reason,
       CASE WHEN reason IS NULL THEN body ->> '$.name' END AS name,
       CASE WHEN reason IS NULL THEN age_value END AS age
FROM v
"""

USERS_VALIDATE_SQL = f"""
SELECT seq, method, reason IS NULL AS valid, reason, name, age
FROM ({VALIDATED_BODIES_SQL}) WHERE method IN ('POST', 'PUT')
"""


def users_insert(spark: SparkSession, folder: str) -> DataFrame:
    """Base users plus the inserts with generated ids; stores the new high-water mark."""
    base = _base(spark, folder)
    start = U.last_id(base)
    changes = read_table(spark, folder, "user_changes")
    table = U.insert(base, changes, start)
    out = new_run_dir(spark, "users_insert")
    store = VersionedTable(spark, f"{out}/users")
    inserted = U.change_kinds(changes).filter(F.col("kind") == "insert").count()
    store.commit(0, table, meta={"last_id": start + inserted})
    return store.read("id BIGINT, name STRING, age INT")


CHANGE_KINDS_SQL = """
SELECT seq, op, id, name, age, CASE
    WHEN op = 'insert' AND name IS NOT NULL AND age IS NOT NULL THEN 'insert'
    WHEN op = 'update' AND name IS NOT NULL AND age IS NOT NULL AND id IS NOT NULL THEN 'update'
    WHEN op = 'delete' AND id IS NOT NULL THEN 'delete'
    ELSE 'rejected' END AS kind
FROM (SELECT DISTINCT ON (seq) seq, lower(trim(op)) AS op, id, name, age FROM user_changes ORDER BY seq)
"""

USERS_INSERT_SQL = f"""
SELECT id, name, age FROM user_base
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM user_base) + row_number() OVER (ORDER BY seq), name, age
FROM ({CHANGE_KINDS_SQL}) WHERE kind = 'insert'
"""


def users_update(spark: SparkSession, folder: str) -> DataFrame:
    """Base users with name and age replaced by their latest update."""
    return U.update(_base(spark, folder), read_table(spark, folder, "user_changes"))


USERS_UPDATE_SQL = f"""
WITH u AS (
  SELECT id, name, age FROM ({CHANGE_KINDS_SQL}) WHERE kind = 'update'
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
)
SELECT b.id, CASE WHEN u.id IS NULL THEN b.name ELSE u.name END AS name,
       CASE WHEN u.id IS NULL THEN b.age ELSE u.age END AS age
FROM user_base b LEFT JOIN u ON u.id = b.id
"""


def users_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Base users that no delete names."""
    return U.delete(_base(spark, folder), read_table(spark, folder, "user_changes"))


USERS_DELETE_SQL = f"""
SELECT id, name, age FROM user_base
WHERE id NOT IN (SELECT id FROM ({CHANGE_KINDS_SQL}) WHERE kind = 'delete')
"""


def users_change_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct change labelled by what it did when applied in seq order."""
    return U.change_outcomes(_base(spark, folder), read_table(spark, folder, "user_changes"))


def ordered_changes_sql(kinds_sql: str) -> str:
    """The ordered-change rules over a frame of ``seq, kind, id, name, age``."""
    return f"""
WITH k AS ({kinds_sql}),
ins AS (SELECT seq, name, age,
               (SELECT coalesce(max(id), 0) FROM user_base) + row_number() OVER (ORDER BY seq) AS new_id
        FROM k WHERE kind = 'insert'),
cre AS (SELECT id, -9223372036854775807 AS cseq, name, age FROM user_base
        UNION ALL SELECT new_id, seq, name, age FROM ins),
t AS (SELECT k.seq, k.kind, k.id, k.name, k.age, cre.cseq FROM k LEFT JOIN cre ON cre.id = k.id
      WHERE k.kind IN ('update', 'delete', 'get')),
ends AS (SELECT id, min(seq) AS eseq FROM t
         WHERE kind = 'delete' AND cseq IS NOT NULL AND seq > cseq GROUP BY id),
l AS (SELECT t.*, ends.eseq,
             (cseq IS NOT NULL AND seq > cseq AND (eseq IS NULL OR seq < eseq)) AS live
      FROM t LEFT JOIN ends ON ends.id = t.id),
ve AS (SELECT id, cseq AS seq, name, age FROM cre
       UNION ALL SELECT id, seq, name, age FROM l WHERE kind = 'update' AND live),
vp AS (SELECT *, lag(name) OVER w AS pn, lag(age) OVER w AS pa
       FROM ve WINDOW w AS (PARTITION BY id ORDER BY seq)),
outcomes AS (
  SELECT seq, new_id AS id, 'created' AS outcome FROM ins
  UNION ALL
  SELECT l.seq, l.id, CASE
      WHEN l.kind = 'delete' THEN CASE WHEN l.seq = l.eseq THEN 'deleted' ELSE 'not_found' END
      WHEN l.kind = 'get' THEN CASE WHEN l.live THEN 'found' ELSE 'not_found' END
      WHEN NOT l.live THEN 'not_found'
      WHEN vp.pn IS NOT DISTINCT FROM l.name AND vp.pa IS NOT DISTINCT FROM l.age THEN 'unchanged'
      ELSE 'updated' END
  FROM l LEFT JOIN vp ON vp.id = l.id AND vp.seq = l.seq
  UNION ALL
  SELECT seq, id, CASE WHEN kind = 'list' THEN 'listed' ELSE 'rejected' END FROM k
  WHERE kind IN ('list', 'rejected')
),
final AS (
  SELECT id, name, age FROM ve WHERE id NOT IN (SELECT id FROM ends)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
)
"""


USERS_CHANGE_OUTCOMES_SQL = ordered_changes_sql(CHANGE_KINDS_SQL) + """
SELECT o.seq, k.op, o.id, o.outcome FROM outcomes o JOIN k ON k.seq = o.seq
"""


def users_apply_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the change log in order and write the new table, outcomes and rejects."""
    out = new_run_dir(spark, "users_apply_changes")
    run = apply_change_log(spark, _base(spark, folder), read_table(spark, folder, "user_changes"), out)
    return run["table"]


USERS_APPLY_CHANGES_SQL = ordered_changes_sql(CHANGE_KINDS_SQL) + "SELECT * FROM final"


def users_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """The users table as it stood halfway through the change log.

    The point in time is the middle of the log's seq range; every change at
    or below it is applied in seq order, exactly as the full replay applies
    them, and the rest are ignored.
    """
    changes = read_table(spark, folder, "user_changes")
    bounds = changes.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
    base = _base(spark, folder)
    if bounds["lo"] is None:
        return base
    middle = (int(bounds["lo"]) + int(bounds["hi"])) // 2
    return U.apply_changes(base, changes.filter(F.col("seq") <= middle))


USERS_AS_OF_SQL = ordered_changes_sql(CHANGE_KINDS_SQL.replace(
    "FROM user_changes ORDER BY seq",
    "FROM user_changes WHERE seq <= (SELECT (min(seq) + max(seq)) // 2 FROM user_changes) ORDER BY seq",
)) + "SELECT * FROM final"


def similar_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users of the updated table who were probably entered more than once."""
    return S.similar_users(users_apply_changes(spark, folder))


def users_history_build(spark: SparkSession, folder: str) -> DataFrame:
    """Store every state that each user ever had, with the changes that began and ended it."""
    out = new_run_dir(spark, "users_history_build")
    versions = U.user_versions(_base(spark, folder), read_table(spark, folder, "user_changes"))
    return save_table(spark, ACTIVITY_DB, "users_history", versions, out)


USERS_HISTORY_BUILD_SQL = ordered_changes_sql(CHANGE_KINDS_SQL) + """
, began AS (
  SELECT id, name, age, NULL::BIGINT AS valid_from FROM user_base
  UNION ALL
  SELECT o.id, k.name, k.age, o.seq FROM outcomes o JOIN k ON k.seq = o.seq
  WHERE o.outcome IN ('created', 'updated')
)
SELECT b.id, b.name, b.age, b.valid_from, min(o.seq) AS valid_to
FROM began b LEFT JOIN outcomes o
  ON o.id = b.id AND o.outcome IN ('updated', 'deleted') AND (b.valid_from IS NULL OR o.seq > b.valid_from)
GROUP BY b.id, b.name, b.age, b.valid_from
"""


def users_json_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write every user as a JSON-lines object and read the files back as ``id, json``."""
    out = new_run_dir(spark, "users_json_export")
    U.json_records(_base(spark, folder)).select("json").write.text(out)
    text = spark.read.text(out)
    return text.select(
        F.get_json_object("value", "$.id").cast("bigint").alias("id"), F.col("value").alias("json")
    )


USERS_JSON_EXPORT_SQL = """
SELECT id, to_json({'id': id, 'name': name, 'age': age}) AS json FROM user_base
"""


def users_duplicate_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of users stored more than once with the same name and age."""
    return U.duplicate_payloads(_base(spark, folder))


USERS_DUPLICATE_PAYLOADS_SQL = """
SELECT name, age, count(*)::BIGINT AS user_count, min(id) AS first_id, list(id ORDER BY id) AS ids
FROM user_base GROUP BY name, age HAVING count(*) >= 2
"""


def requests_to_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Requests that would change data, as typed changes."""
    return U.requests_to_changes(read_table(spark, folder, "user_requests"))


REQUEST_KINDS_SQL = f"""
SELECT seq, method,
  CASE WHEN method = 'POST' AND path = '/users' AND reason IS NULL THEN 'insert'
       WHEN method = 'PUT' AND pid IS NOT NULL AND reason IS NULL THEN 'update'
       WHEN method = 'DELETE' AND pid IS NOT NULL THEN 'delete'
       WHEN method = 'GET' AND pid IS NOT NULL THEN 'get'
       WHEN method = 'GET' AND path = '/users' THEN 'list'
       ELSE 'rejected' END AS kind,
  pid AS id, name, age
FROM (SELECT *, CASE WHEN regexp_full_match(path, '/users/[0-9]+')
                     THEN TRY_CAST(regexp_extract(path, '^/users/([0-9]+)$', 1) AS BIGINT) END AS pid
      FROM ({VALIDATED_BODIES_SQL}))
"""

REQUESTS_TO_CHANGES_SQL = f"""
SELECT seq, kind AS op, CASE WHEN kind = 'insert' THEN NULL ELSE id END AS id,
       CASE WHEN kind IN ('insert', 'update') THEN name END AS name,
       CASE WHEN kind IN ('insert', 'update') THEN age END AS age
FROM ({REQUEST_KINDS_SQL}) WHERE kind IN ('insert', 'update', 'delete')
"""


def user_requests_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the request log as one batch and return each request's outcome."""
    out = new_run_dir(spark, "user_requests_apply")
    run = apply_request_log(spark, _base(spark, folder), read_table(spark, folder, "user_requests"), out)
    return run["outcomes"]


USER_REQUESTS_APPLY_SQL = ordered_changes_sql(REQUEST_KINDS_SQL) + """
SELECT o.seq, k.method, o.id AS user_id, o.outcome FROM outcomes o JOIN k ON k.seq = o.seq
"""


USERS_APPLY_REQUESTS_SQL = ordered_changes_sql(REQUEST_KINDS_SQL) + "SELECT * FROM final"


def request_outcome_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Replayed requests per method and outcome (bodies parsed once, then checkpointed)."""
    kinds = U.checkpointed(U.request_kinds(read_table(spark, folder, "user_requests")))
    base = _base(spark, folder)
    result = U.evaluate_changes(base, kinds, U.last_id(base))
    outcomes = request_outcomes(kinds, result["outcomes"])
    return outcomes.groupBy("method", "outcome").agg(F.count(F.lit(1)).cast("long").alias("requests"))


REQUEST_OUTCOME_SUMMARY_SQL = f"""
SELECT method, outcome, count(*)::BIGINT AS requests FROM ({USER_REQUESTS_APPLY_SQL}) GROUP BY method, outcome
"""

"""Member register jobs: checks, validation, registration, password changes,
merges, sequence numbers and past states rebuilt from the change log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators import changes as C
from cairn.operators import history as H
from cairn.operators import integrity as I
from cairn.operators.joins import spread_keys
from cairn.operators.numbering import number_rows
from cairn.session import read_table, write_version

MEMBER_VALUES = ["email", "name", "password"]
# Default e-mail pattern of the validation job; the whole value must match.
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"


def _members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "members")


def _log(spark: SparkSession, data_dir: str, *ops: str) -> DataFrame:
    log = read_table(spark, data_dir, "member_log")
    if ops:
        log = log.filter(F.col("op").isin(*ops))
    # Rows equal in log_id are copies of one request.
    return log.dropDuplicates(["log_id"])


def _ts(text: str) -> Column:
    return F.to_timestamp_ntz(F.lit(text))


# ----------------------------------------------------------------- checks


def member_check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member rows missing a required name or password."""
    return I.null_violations(_members(spark, data_dir), "id", ["name", "password"])


def member_check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail values held by more than one member, compared exactly."""
    return I.repeated_values(_members(spark, data_dir), "email")


def _blank(c: Column) -> Column:
    return F.coalesce(c.rlike(r"^\p{IsWhite_Space}*\z"), F.lit(True))


def member_validate(spark: SparkSession, data_dir: str, pattern: str = EMAIL_PATTERN) -> DataFrame:
    """Error codes per registration or password-change request."""
    log = _log(spark, data_dir, "register", "change_password")
    email, pw, old = F.col("email"), F.col("password"), F.col("old_password")
    is_reg, is_change = F.col("op") == "register", F.col("op") == "change_password"
    codes = F.array(
        F.when(_blank(email), "email.required"),
        F.when(~_blank(email) & ~email.rlike(f"^(?:{pattern})\\z"), "email.bad"),
        F.when(_blank(pw), "password.required"),
        F.when(is_reg & _blank(F.col("name")), "name.required"),
        F.when(is_change & _blank(old), "old_password.required"),
        F.when(is_change & F.coalesce(pw == old, F.lit(False)), "password.same"),
    )
    errors = F.array_sort(F.array_compact(codes))
    return log.select("log_id", "op", errors.alias("errors"), (F.size(errors) == 0).alias("valid"))


# ------------------------------------------------------------ registration


def register_members(members: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Classify registration requests: 'taken' when a member has the e-mail,
    else 'duplicate' when an earlier request (changed_at, log_id) has it, else
    'accepted'.  Returns (statuses, members with accepted requests added)."""
    taken = members.select(F.col("email").alias("_taken")).filter(F.col("_taken").isNotNull()).distinct()
    first = (
        requests.filter(F.col("email").isNotNull())
        .groupBy(F.col("email").alias("_e"))
        .agg(F.min(F.struct("changed_at", "log_id")).alias("_first"))
    )
    classified = (
        requests.join(spread_keys(taken), F.col("email") == F.col("_taken"), "left")
        .join(spread_keys(first), F.col("email") == F.col("_e"), "left")
        .withColumn(
            "status",
            F.when(F.col("_taken").isNotNull(), "taken")
            .when(F.struct("changed_at", "log_id") != F.col("_first"), "duplicate")
            .otherwise("accepted"),
        )
    )
    statuses = classified.select("log_id", "member_id", "email", "status")
    added = classified.filter(F.col("status") == "accepted").select(
        F.col("member_id").alias("id"), "email", "password", "name", F.col("changed_at").alias("regdate")
    )
    return statuses, members.unionByName(added)


def member_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify a batch of registration requests (taken, duplicate or accepted), write
    the statuses and the register with accepted members added, return the statuses."""
    statuses, _new_members = register_members(_members(spark, data_dir), _log(spark, data_dir, "register"))
    written = write_version(statuses, "member_register_status")
    write_version(_new_members, "members_registered")
    return written


def change_passwords(members: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Classify password changes against the members before the batch:
    'not_found', 'mismatch' (old password differs, NULL never matching) or
    'applied'.  Each member takes the latest applied request's password."""
    m = members.select(F.col("id").alias("_id"), F.col("password").alias("_pw"))
    classified = requests.join(m, F.col("member_id") == F.col("_id"), "left").withColumn(
        "status",
        F.when(F.col("_id").isNull(), "not_found")
        .when(~F.coalesce(F.col("old_password") == F.col("_pw"), F.lit(False)), "mismatch")
        .otherwise("applied"),
    )
    applied = C.latest_per_key(
        classified.filter(F.col("status") == "applied").select(
            F.col("member_id").alias("_mid"), "changed_at", "log_id", F.col("password").alias("_new_pw")
        ),
        ["_mid"],
        [F.col("changed_at"), F.col("log_id")],
    )
    updated = members.join(applied, F.col("id") == F.col("_mid"), "left").withColumn(
        "password", F.coalesce(F.col("_new_pw"), F.col("password"))
    ).select(*members.columns)
    return classified.select("log_id", "member_id", "status"), updated


def member_change_password(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify password-change requests (not found, mismatch or applied), write the
    updated register and return the statuses."""
    statuses, updated = change_passwords(_members(spark, data_dir), _log(spark, data_dir, "change_password"))
    write_version(updated, "members_passwords")
    return statuses


def member_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest register/update image per member into the register."""
    log = _log(spark, data_dir, "register", "update")
    latest = C.latest_per_key(
        log.select("member_id", "changed_at", "log_id", *MEMBER_VALUES),
        ["member_id"],
        [F.col("changed_at"), F.col("log_id")],
    )
    source = latest.select(F.col("member_id").alias("id"), *MEMBER_VALUES, "changed_at")
    merged = C.merge_upsert(
        _members(spark, data_dir),
        source,
        ["id"],
        MEMBER_VALUES,
        insert_values={"regdate": F.col("changed_at")},
    )
    return write_version(merged.select("id", "email", "password", "name", "regdate"), "members_merged")


def member_assign_ids(spark: SparkSession, data_dir: str, start: int | None = None, step: int = 1) -> DataFrame:
    """Sequence numbers for registration requests in (changed_at, log_id) order,
    gap-free and independent of partitioning."""
    requests = _log(spark, data_dir, "register").select("log_id", "changed_at")
    numbered = number_rows(requests, ["changed_at", "log_id"])
    first = (
        F.lit(start)
        if start is not None
        else _members(spark, data_dir).agg(F.coalesce(F.max("id") + 1, F.lit(1)).alias("s")).scalar()
    )
    return numbered.select("log_id", (first + (F.col("_rn") - 1) * F.lit(step)).cast("long").alias("new_id"))


# ------------------------------------------------------------ past states


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.change_events(
        _members(spark, data_dir),
        read_table(spark, data_dir, "member_log"),
        "id",
        "regdate",
        "member_id",
        "changed_at",
        MEMBER_VALUES,
    )


def member_as_of(spark: SparkSession, data_dir: str, ts: str = "2026-01-01 00:00:00") -> DataFrame:
    """The member register as it stood at ``ts``, rebuilt from the base table and
    every logged change up to then."""
    return H.state_at(_events(spark, data_dir), "id", MEMBER_VALUES, _ts(ts))


def member_restore_deleted(spark: SparkSession, data_dir: str, t1: str = "2025-06-01 00:00:00") -> DataFrame:
    """Members now, plus members present at ``t1`` but deleted since, with their
    values at ``t1`` and ``restored`` set; written as a new version."""
    events = _events(spark, data_dir)
    restored = H.restore_deleted(
        H.state_at(events, "id", MEMBER_VALUES), H.state_at(events, "id", MEMBER_VALUES, _ts(t1)), "id"
    )
    return write_version(restored, "members_restored")


def member_snapshot_diff(
    spark: SparkSession, data_dir: str, t1: str = "2025-06-01 00:00:00", t2: str = "2026-01-01 00:00:00"
) -> DataFrame:
    """Members added, removed or changed between ``t1`` and ``t2``, with their
    values at ``t2``."""
    events = _events(spark, data_dir)
    return H.snapshot_diff(
        H.state_at(events, "id", MEMBER_VALUES, _ts(t1)),
        H.state_at(events, "id", MEMBER_VALUES, _ts(t2)),
        "id",
        MEMBER_VALUES,
    )


# Reference SQL (DuckDB dialect) for the member jobs.
_LOG = "(SELECT DISTINCT ON (log_id) * FROM member_log)"
MEMBER_CHECK_NOT_NULL_SQL = """
SELECT id, 'name' AS column_name FROM members WHERE name IS NULL
UNION ALL SELECT id, 'password' FROM members WHERE password IS NULL
"""
MEMBER_CHECK_UNIQUE_SQL = (
    "SELECT email, count(*) AS occurrences FROM members WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1"
)
MEMBER_VALIDATE_SQL = f"""
WITH l AS (SELECT * FROM {_LOG} WHERE op IN ('register', 'change_password')),
b AS (SELECT *, coalesce(regexp_full_match(email, '\\s*'), true) AS be,
             coalesce(regexp_full_match(password, '\\s*'), true) AS bp,
             coalesce(regexp_full_match(name, '\\s*'), true) AS bn,
             coalesce(regexp_full_match(old_password, '\\s*'), true) AS bo FROM l),
e AS (SELECT log_id, op, list_sort(list_filter([
        CASE WHEN be THEN 'email.required' END,
        CASE WHEN NOT be AND NOT regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\\.[A-Za-z0-9-]+)+')
             THEN 'email.bad' END,
        CASE WHEN bp THEN 'password.required' END,
        CASE WHEN op = 'register' AND bn THEN 'name.required' END,
        CASE WHEN op = 'change_password' AND bo THEN 'old_password.required' END,
        CASE WHEN op = 'change_password' AND password = old_password THEN 'password.same' END],
        lambda x: x IS NOT NULL)) AS errors FROM b)
SELECT log_id, op, errors, len(errors) = 0 AS valid FROM e
"""
MEMBER_REGISTER_SQL = f"""
WITH r AS (SELECT * FROM {_LOG} WHERE op = 'register')
SELECT log_id, member_id, email,
       CASE WHEN email IN (SELECT email FROM members WHERE email IS NOT NULL) THEN 'taken'
            WHEN EXISTS (SELECT 1 FROM r p WHERE p.email = r.email
                         AND (p.changed_at < r.changed_at OR (p.changed_at = r.changed_at AND p.log_id < r.log_id)))
            THEN 'duplicate' ELSE 'accepted' END AS status
FROM r
"""
MEMBER_CHANGE_PASSWORD_SQL = f"""
SELECT r.log_id, r.member_id,
       CASE WHEN m.id IS NULL THEN 'not_found'
            WHEN NOT coalesce(r.old_password = m.password, false) THEN 'mismatch' ELSE 'applied' END AS status
FROM (SELECT * FROM {_LOG} WHERE op = 'change_password') r LEFT JOIN members m ON m.id = r.member_id
"""
MEMBER_UPSERT_SQL = f"""
WITH s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY changed_at DESC, log_id DESC)
                                 AS rn FROM {_LOG} WHERE op IN ('register', 'update')) WHERE rn = 1)
SELECT coalesce(m.id, s.member_id) AS id,
       CASE WHEN s.member_id IS NOT NULL THEN s.email ELSE m.email END AS email,
       CASE WHEN s.member_id IS NOT NULL THEN s.password ELSE m.password END AS password,
       CASE WHEN s.member_id IS NOT NULL THEN s.name ELSE m.name END AS name,
       CASE WHEN m.id IS NOT NULL THEN m.regdate ELSE s.changed_at END AS regdate
FROM members m FULL OUTER JOIN s ON m.id = s.member_id
"""
MEMBER_ASSIGN_IDS_SQL = f"""
SELECT log_id, (SELECT coalesce(max(id) + 1, 1) FROM members)
               + row_number() OVER (ORDER BY changed_at, log_id) - 1 AS new_id
FROM {_LOG} WHERE op = 'register'
"""
_EVENTS = f"""
ev AS (
  SELECT id, regdate AS t, 0 AS is_log, CAST(NULL AS BIGINT) AS log_id, 'base' AS op, email, name, password
  FROM members
  UNION ALL
  SELECT member_id, changed_at, 1, log_id, op, email, name, password FROM {_LOG}
)
"""


def _state_sql(name: str, ts: str | None) -> str:
    cond = f"WHERE t <= TIMESTAMP '{ts}'" if ts else ""
    return f"""{name} AS (
  SELECT id, email, name, password FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY t DESC, is_log DESC, log_id DESC) AS rn FROM ev {cond}
  ) WHERE rn = 1 AND op <> 'delete')"""


MEMBER_AS_OF_SQL = f"WITH {_EVENTS}, {_state_sql('s', '2026-01-01 00:00:00')} SELECT * FROM s"
MEMBER_RESTORE_DELETED_SQL = f"""
WITH {_EVENTS}, {_state_sql('now_s', None)}, {_state_sql('past_s', '2025-06-01 00:00:00')}
SELECT id, email, name, password, false AS restored FROM now_s
UNION ALL
SELECT id, email, name, password, true FROM past_s WHERE id NOT IN (SELECT id FROM now_s)
"""
MEMBER_SNAPSHOT_DIFF_SQL = f"""
WITH {_EVENTS}, {_state_sql('b', '2025-06-01 00:00:00')}, {_state_sql('a', '2026-01-01 00:00:00')}
SELECT coalesce(a.id, b.id) AS id,
       CASE WHEN b.id IS NULL THEN 'added' WHEN a.id IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
       a.email, a.name, a.password
FROM b FULL OUTER JOIN a ON a.id = b.id
WHERE b.id IS NULL OR a.id IS NULL OR a.email IS DISTINCT FROM b.email OR a.name IS DISTINCT FROM b.name
   OR a.password IS DISTINCT FROM b.password
"""

"""Contract checks of the cleaned incoming batch against the users table, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signup_analytics.operators import cleaning, contract
from signup_analytics.operators.landing import first_landed_day
from signup_analytics.plans.values import CLEAN_SIGNUPS_SQL
from signup_analytics.sources.folder import read_signup_files, read_signup_lines, read_stored_users
from signup_analytics.sources.key_index import KeyIndex
from signup_analytics.sources.workspace import fresh_location, stored

_WITH_CLEAN = f"WITH clean AS ({CLEAN_SIGNUPS_SQL})"

NOT_NULL_VIOLATIONS_SQL = f"""{_WITH_CLEAN}
SELECT 'user_id' AS column_name, CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS violations FROM clean
UNION ALL SELECT 'name', CAST(count(*) FILTER (WHERE name IS NULL) AS BIGINT) FROM clean
UNION ALL SELECT 'email', CAST(count(*) FILTER (WHERE email IS NULL) AS BIGINT) FROM clean
UNION ALL SELECT 'signup_date', CAST(count(*) FILTER (WHERE signup_date IS NULL) AS BIGINT) FROM clean
"""

LENGTH_VIOLATIONS_SQL = f"""{_WITH_CLEAN}
SELECT 'name' AS column_name,
       CAST(count(*) FILTER (WHERE length(rtrim(name, ' ')) > 255) AS BIGINT) AS violations FROM clean
UNION ALL SELECT 'email', CAST(count(*) FILTER (WHERE length(rtrim(email, ' ')) > 320) AS BIGINT) FROM clean
UNION ALL SELECT 'domain', CAST(count(*) FILTER (WHERE length(rtrim(domain, ' ')) > 255) AS BIGINT) FROM clean
"""

DUPLICATE_KEYS_SQL = f"""{_WITH_CLEAN},
ids AS (SELECT user_id, count(*) AS n FROM clean WHERE user_id IS NOT NULL GROUP BY user_id),
emails AS (SELECT email, count(*) AS n FROM clean WHERE email IS NOT NULL GROUP BY email)
SELECT 'user_id' AS key_column, CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS dup_values,
       CAST(coalesce(sum(n) FILTER (WHERE n >= 2), 0) AS BIGINT) AS dup_rows FROM ids
UNION ALL
SELECT 'email', CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT),
       CAST(coalesce(sum(n) FILTER (WHERE n >= 2), 0) AS BIGINT) FROM emails
"""

APPEND_CONFLICTS_SQL = f"""{_WITH_CLEAN}
SELECT 'user_id' AS key_column, CAST(count(DISTINCT user_id) AS BIGINT) AS conflict_values,
       CAST(count(*) AS BIGINT) AS conflict_rows
FROM clean WHERE user_id IN (SELECT user_id FROM stored_users)
UNION ALL
SELECT 'email', CAST(count(DISTINCT email) AS BIGINT), CAST(count(*) AS BIGINT)
FROM clean WHERE email IN (SELECT email FROM stored_users)
"""

LATEST_DAY_CONFLICTS_SQL = f"""{_WITH_CLEAN},
landed AS (SELECT file_name, CAST(timezone('UTC', min(landed_at)) AS DATE) AS landed_day
           FROM signup_files GROUP BY file_name),
latest AS (SELECT * FROM clean WHERE file_name IN (
             SELECT file_name FROM landed WHERE landed_day = (SELECT max(landed_day) FROM landed)))
SELECT 'user_id' AS key_column, CAST(count(DISTINCT user_id) AS BIGINT) AS conflict_values,
       CAST(count(*) AS BIGINT) AS conflict_rows
FROM latest WHERE user_id IN (SELECT user_id FROM stored_users)
UNION ALL
SELECT 'email', CAST(count(DISTINCT email) AS BIGINT), CAST(count(*) AS BIGINT)
FROM latest WHERE email IN (SELECT email FROM stored_users)
"""

FLAGGED_BATCH_SQL = f"""{_WITH_CLEAN},
counted AS (
  SELECT *,
         CASE WHEN user_id IS NULL THEN 0 ELSE count(*) OVER (PARTITION BY user_id) END AS id_n,
         CASE WHEN email IS NULL THEN 0 ELSE count(*) OVER (PARTITION BY email) END AS email_n
  FROM clean),
flagged AS (
  SELECT c.*, list_filter([
    CASE WHEN email_n >= 2 THEN 'dup_email' END,
    CASE WHEN id_n >= 2 THEN 'dup_user_id' END,
    CASE WHEN length(rtrim(domain, ' ')) > 255 THEN 'long_domain' END,
    CASE WHEN length(rtrim(email, ' ')) > 320 THEN 'long_email' END,
    CASE WHEN length(rtrim(name, ' ')) > 255 THEN 'long_name' END,
    CASE WHEN email IS NULL THEN 'null_email' END,
    CASE WHEN name IS NULL THEN 'null_name' END,
    CASE WHEN signup_date IS NULL THEN 'null_signup_date' END,
    CASE WHEN user_id IS NULL THEN 'null_user_id' END,
    CASE WHEN email IN (SELECT email FROM stored_users) THEN 'stored_email' END,
    CASE WHEN user_id IN (SELECT user_id FROM stored_users) THEN 'stored_user_id' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM counted c)
"""

FLAG_VIOLATIONS_SQL = f"""{FLAGGED_BATCH_SQL}
SELECT file_name, line_no, user_id, email, reasons FROM flagged WHERE len(reasons) > 0
"""

REJECTION_REASONS_SUMMARY_SQL = f"""{FLAGGED_BATCH_SQL},
vocab AS (SELECT unnest(['dup_email', 'dup_user_id', 'long_domain', 'long_email', 'long_name',
                         'null_email', 'null_name', 'null_signup_date', 'null_user_id',
                         'stored_email', 'stored_user_id']) AS reason)
SELECT v.reason, CAST(count(f.reasons) AS BIGINT) AS rows
FROM vocab v LEFT JOIN flagged f ON list_contains(f.reasons, v.reason)
GROUP BY v.reason
"""

ACCEPTED_SIGNUPS_SQL = f"""{FLAGGED_BATCH_SQL}
SELECT CAST(user_id AS BIGINT) AS user_id, substr(name, 1, 255) AS name, substr(email, 1, 320) AS email,
       signup_date, substr(domain, 1, 255) AS domain
FROM flagged WHERE len(reasons) = 0
"""


def _batch(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_signups(read_signup_lines(spark, folder))


def not_null_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned incoming rows breaking each NOT NULL rule."""
    return contract.not_null_violations(_batch(spark, folder))


def length_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned incoming rows exceeding each column length."""
    return contract.length_violations(_batch(spark, folder))


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicated user ids and emails within the cleaned batch."""
    return contract.duplicate_keys(_batch(spark, folder))


def append_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows whose id or email is already stored."""
    return contract.append_conflicts(_batch(spark, folder), read_stored_users(spark, folder))


def latest_day_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Conflicts of the newest day's files with stored users, looked up in an index of their keys.

    The index is built first; a day's lines then read only the partitions their keys fall into.
    """
    index = KeyIndex(f"{folder.rstrip('/')}/stored_users.parquet", fresh_location(spark, "key-index"), buckets=64)
    index.refresh(spark)
    landed = first_landed_day(read_signup_files(spark, folder))
    newest = landed.where(F.col("landed_day") == landed.agg(F.max("landed_day")).scalar())
    batch = stored(_batch(spark, folder).join(newest, on="file_name", how="left_semi"), "newest-day")
    return contract.append_conflicts(batch, index.near(batch))


def _flagged(spark: SparkSession, folder: str) -> DataFrame:
    return contract.flag_rows(stored(_batch(spark, folder), "clean-batch"), read_stored_users(spark, folder))


def flag_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Every cleaned row breaking the contract, with all its reasons."""
    return contract.violations(_flagged(spark, folder)).select(
        "file_name", "line_no", "user_id", "email", "reasons"
    )


def rejection_reasons_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged rows per violation reason, all reasons present."""
    return contract.rejection_summary(_flagged(spark, folder))


def accepted_signups(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows that may be appended: no contract violation, shaped as the users table."""
    return contract.accepted_rows(_flagged(spark, folder))


def next_user_id_base(stored: DataFrame):
    """Largest stored user id (0 for an empty table) as a scalar subquery column."""
    return F.coalesce(stored.agg(F.max("user_id")).scalar(), F.lit(0).cast("bigint"))

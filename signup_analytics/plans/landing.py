"""Queries on the landing feed: per-file quality, redeliveries, late and future-dated lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signup_analytics.operators import landing
from signup_analytics.plans.values import (
    CLEAN_SIGNUPS_SQL,
    LENIENT_INT_SQL,
    UTC_DAY_SQL,
    VALID_EMAIL_SQL,
    WHOLE_NUMBER_SQL,
)
from signup_analytics.sources.folder import read_signup_files, read_signup_lines

REDELIVERED_FILES_SQL = """
SELECT file_name, CAST(count(*) AS BIGINT) AS deliveries,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM signup_files GROUP BY file_name HAVING count(*) >= 2
"""

PER_FILE_LOAD_REPORT_SQL = f"""
WITH lines AS (
  SELECT DISTINCT ON (file_name, line_no) file_name, line_no,
         NOT {VALID_EMAIL_SQL} AS invalid_email,
         {VALID_EMAIL_SQL} AND {LENIENT_INT_SQL.format(v=WHOLE_NUMBER_SQL.format(col='user_id'))} IS NULL AS null_id,
         {VALID_EMAIL_SQL} AND {UTC_DAY_SQL.format(sec=WHOLE_NUMBER_SQL.format(col='signup_date'))} IS NULL
             AS null_date
  FROM signup_lines),
stats AS (
  SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE invalid_email) AS invalid_emails,
         count(*) FILTER (WHERE null_id) AS null_ids, count(*) FILTER (WHERE null_date) AS null_dates
  FROM lines GROUP BY file_name),
files AS (
  SELECT file_name, count(*) AS deliveries, min(landed_at) AS first_landed_at
  FROM signup_files GROUP BY file_name)
SELECT f.file_name, CAST(f.deliveries AS BIGINT) AS deliveries, f.first_landed_at,
       CAST(coalesce(s.lines, 0) AS BIGINT) AS lines,
       CAST(coalesce(s.invalid_emails, 0) AS BIGINT) AS invalid_emails,
       CAST(coalesce(s.null_ids, 0) AS BIGINT) AS null_ids,
       CAST(coalesce(s.null_dates, 0) AS BIGINT) AS null_dates
FROM files f LEFT JOIN stats s USING (file_name)
"""

_DATED_SQL = f"""
WITH clean AS ({CLEAN_SIGNUPS_SQL}),
dated AS (SELECT DISTINCT file_name, line_no, signup_date FROM clean WHERE signup_date IS NOT NULL),
landed AS (SELECT file_name, CAST(timezone('UTC', min(landed_at)) AS DATE) AS landed_day
           FROM signup_files GROUP BY file_name)
"""

LATE_SIGNUP_LINES_SQL = f"""{_DATED_SQL}
SELECT d.file_name, d.line_no, d.signup_date, l.landed_day,
       CAST(l.landed_day - d.signup_date AS INTEGER) AS days_late
FROM dated d JOIN landed l USING (file_name)
WHERE l.landed_day - d.signup_date > 2
"""

FUTURE_DATED_SIGNUPS_SQL = f"""{_DATED_SQL}
SELECT d.file_name, d.line_no, d.signup_date, l.landed_day,
       CAST(d.signup_date - l.landed_day AS INTEGER) AS days_ahead
FROM dated d JOIN landed l USING (file_name)
WHERE d.signup_date > l.landed_day
"""

ARRIVALS_PER_DAY_SQL = """
WITH n AS (SELECT file_name, count(DISTINCT line_no) AS n_lines FROM signup_lines GROUP BY file_name),
a AS (SELECT CAST(timezone('UTC', f.landed_at) AS DATE) AS landed_day, f.file_name, coalesce(n.n_lines, 0) AS n_lines
      FROM signup_files f LEFT JOIN n USING (file_name)),
firsts AS (SELECT CAST(timezone('UTC', min(landed_at)) AS DATE) AS landed_day FROM signup_files GROUP BY file_name),
nf AS (SELECT landed_day, count(*) AS new_files FROM firsts GROUP BY landed_day)
SELECT a.landed_day, CAST(count(*) AS BIGINT) AS arrivals,
       CAST(coalesce(max(nf.new_files), 0) AS BIGINT) AS new_files,
       CAST(sum(a.n_lines) AS BIGINT) AS lines
FROM a LEFT JOIN nf USING (landed_day)
GROUP BY a.landed_day
"""

REPEAT_SIGNUP_EMAILS_SQL = f"""
WITH clean AS ({CLEAN_SIGNUPS_SQL}),
lines AS (SELECT DISTINCT ON (file_name, line_no) * FROM clean)
SELECT email, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT user_id) AS BIGINT) AS distinct_ids
FROM lines GROUP BY email HAVING count(DISTINCT user_id) >= 2
"""

SOURCE_QUALITY_REPORT_SQL = f"""
WITH lines AS (
  SELECT DISTINCT ON (file_name, line_no) file_name, line_no,
         NOT {VALID_EMAIL_SQL} AS invalid_email,
         {VALID_EMAIL_SQL} AND {LENIENT_INT_SQL.format(v=WHOLE_NUMBER_SQL.format(col='user_id'))} IS NULL AS null_id,
         {VALID_EMAIL_SQL} AND {UTC_DAY_SQL.format(sec=WHOLE_NUMBER_SQL.format(col='signup_date'))} IS NULL
             AS null_date
  FROM signup_lines),
stats AS (
  SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE invalid_email) AS invalid_emails,
         count(*) FILTER (WHERE null_id) AS null_ids, count(*) FILTER (WHERE null_date) AS null_dates
  FROM lines GROUP BY file_name),
firsts AS (
  SELECT file_name, arg_min(source, (landed_at, source)) AS source FROM signup_files GROUP BY file_name)
SELECT f.source, CAST(count(*) AS BIGINT) AS files,
       CAST(coalesce(sum(s.lines), 0) AS BIGINT) AS lines,
       CAST(coalesce(sum(s.invalid_emails), 0) AS BIGINT) AS invalid_emails,
       CAST(coalesce(sum(s.null_ids), 0) AS BIGINT) AS null_ids,
       CAST(coalesce(sum(s.null_dates), 0) AS BIGINT) AS null_dates
FROM firsts f LEFT JOIN stats s USING (file_name)
GROUP BY f.source
"""


def per_file_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: deliveries, first landing, lines and what the load would drop or leave empty."""
    return landing.per_file_load_report(read_signup_lines(spark, folder), read_signup_files(spark, folder))


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files that landed more than once."""
    return landing.redelivered_files(read_signup_files(spark, folder))


def late_signup_lines(spark: SparkSession, folder: str, max_lag_days: int = 2) -> DataFrame:
    """Cleaned lines dated more than ``max_lag_days`` before their file first landed."""
    return landing.late_lines(
        read_signup_lines(spark, folder), read_signup_files(spark, folder), max_lag_days
    )


def future_dated_signups(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned lines dated after the day their file first landed."""
    return landing.future_lines(read_signup_lines(spark, folder), read_signup_files(spark, folder))


def arrivals_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """File arrivals, first landings and lines per UTC landing day."""
    return landing.arrivals_per_day(read_signup_lines(spark, folder), read_signup_files(spark, folder))


def repeat_signup_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses that sign up under several ids across the incoming lines."""
    return landing.repeat_signup_emails(read_signup_lines(spark, folder))


def source_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Files, lines and load-quality counts per sending channel."""
    return landing.source_quality_report(read_signup_lines(spark, folder), read_signup_files(spark, folder))

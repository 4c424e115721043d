"""Queries over the raw signup lines: what the load does to each field, and the load's transform.

Each function takes a session and the folder holding the tables. The SQL constants state
the same results in plain SQL over tables registered under their names; the tests run
them on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signup_analytics.operators import cleaning
from signup_analytics.sources.folder import read_signup_lines

# SQL fragments shared by the reference queries below.
VALID_EMAIL_SQL = "coalesce(email LIKE '_%@_%._%' AND email NOT LIKE '%@%@%', false)"
WHOLE_NUMBER_SQL = (
    "TRY_CAST(regexp_extract({col}, '^\\s*([+-]?[0-9]+)(\\.[0-9]*)?\\s*$', 1) AS BIGINT)"
)
UTC_DAY_SQL = (
    "CASE WHEN {sec} BETWEEN -62135596800 AND 253402300799 "
    "THEN DATE '1970-01-01' + CAST(floor({sec} / 86400.0) AS INTEGER) END"
)
LENIENT_INT_SQL = (
    "CASE WHEN {v} BETWEEN -2147483648 AND 2147483647 THEN CAST({v} AS INTEGER) END"
)

CLEAN_SIGNUPS_SQL = f"""
SELECT file_name, line_no,
       {LENIENT_INT_SQL.format(v=WHOLE_NUMBER_SQL.format(col='user_id'))} AS user_id,
       name, email,
       {UTC_DAY_SQL.format(sec=WHOLE_NUMBER_SQL.format(col='signup_date'))} AS signup_date,
       regexp_extract(email, '@([A-Za-z0-9.-]+)', 1) AS domain
FROM signup_lines
WHERE {VALID_EMAIL_SQL}
"""

VALID_EMAIL_FILTER_SQL = f"""
SELECT email, {VALID_EMAIL_SQL} AS is_valid FROM (SELECT DISTINCT email FROM signup_lines)
"""

EMAIL_DOMAIN_SQL = """
SELECT email, regexp_extract(email, '@([A-Za-z0-9.-]+)', 1) AS domain
FROM (SELECT DISTINCT email FROM signup_lines WHERE email IS NOT NULL)
"""

EPOCH_TO_DATE_SQL = f"""
SELECT signup_date, sec AS epoch_seconds, {UTC_DAY_SQL.format(sec='sec')} AS signup_day
FROM (SELECT signup_date, {WHOLE_NUMBER_SQL.format(col='signup_date')} AS sec
      FROM (SELECT DISTINCT signup_date FROM signup_lines))
"""

EPOCH_TO_DATE_IN_ZONE_SQL = """
SELECT signup_date, sec AS epoch_seconds,
       CASE WHEN sec BETWEEN -62135596800 AND 253402300799
            THEN CAST(timezone('{zone}', to_timestamp(sec)) AS DATE) END AS local_day
FROM (SELECT signup_date, {whole} AS sec
      FROM (SELECT DISTINCT signup_date FROM signup_lines))
"""

LENIENT_USER_ID_SQL = f"""
SELECT user_id, {LENIENT_INT_SQL.format(v=WHOLE_NUMBER_SQL.format(col='user_id'))} AS id
FROM (SELECT DISTINCT user_id FROM signup_lines)
"""

DEFAULT_ZONE = "America/New_York"


def epoch_to_date_in_zone_sql(zone: str = DEFAULT_ZONE) -> str:
    """Reference SQL of ``epoch_to_date_in_zone`` for one zone."""
    return EPOCH_TO_DATE_IN_ZONE_SQL.format(zone=zone, whole=WHOLE_NUMBER_SQL.format(col="signup_date"))


def valid_email_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct email text of the raw lines with whether the load keeps it."""
    return cleaning.email_validity(read_signup_lines(spark, folder))


def email_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct non-null email text with the domain the load would store."""
    return cleaning.email_domains(read_signup_lines(spark, folder))


def epoch_to_date(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct signup_date text with its whole epoch seconds and UTC date."""
    return cleaning.epoch_dates(read_signup_lines(spark, folder))


def epoch_to_date_in_zone(spark: SparkSession, folder: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Every distinct signup_date text with its whole epoch seconds and date in ``zone``."""
    return cleaning.epoch_local_dates(read_signup_lines(spark, folder), zone)


def lenient_user_id(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct user_id text with the 32-bit id the load stores."""
    return cleaning.lenient_ids(read_signup_lines(spark, folder))


def clean_signups(spark: SparkSession, folder: str) -> DataFrame:
    """The load's transform over all raw lines: valid emails only, typed id and date, domain."""
    return cleaning.clean_signups(read_signup_lines(spark, folder))

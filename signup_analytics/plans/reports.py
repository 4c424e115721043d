"""Report queries over the users table, with reference SQL for each.

``as_of`` defaults to today's UTC date; pass a fixed date for reproducible output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from signup_analytics.operators import audit, reports, retention
from signup_analytics.sources.folder import read_stored_users

SIGNUPS_PER_DAY_SQL = """
SELECT signup_date, count(*) AS user_count FROM stored_users
GROUP BY signup_date ORDER BY signup_date DESC NULLS FIRST LIMIT 10
"""

SIGNUPS_PER_DAY_ALL_SQL = """
SELECT signup_date, count(*) AS user_count FROM stored_users GROUP BY signup_date
"""

DISTINCT_DOMAINS_SQL = """
SELECT DISTINCT domain FROM stored_users ORDER BY domain ASC NULLS LAST LIMIT 10
"""

DISTINCT_DOMAINS_ALL_SQL = "SELECT DISTINCT domain FROM stored_users"

RECENT_SIGNUPS_SQL = """
SELECT user_id, name, email, signup_date, domain FROM stored_users
WHERE signup_date >= current_date - 7 ORDER BY user_id LIMIT 10
"""

RECENT_SIGNUPS_STRICT_SQL = """
SELECT user_id, name, email, signup_date, domain FROM stored_users
WHERE signup_date > current_date - 7
"""

TOP_DOMAIN_SQL = """
SELECT domain, count(*) AS user_count FROM stored_users
GROUP BY domain ORDER BY user_count DESC, domain ASC NULLS LAST LIMIT 1
"""

USERS_IN_TOP_DOMAIN_SQL = """
SELECT user_id FROM stored_users
WHERE domain = (SELECT domain FROM stored_users GROUP BY domain
                ORDER BY count(user_id) DESC, domain ASC NULLS LAST LIMIT 1)
ORDER BY user_id LIMIT 10
"""

USERS_PER_DOMAIN_SQL = """
SELECT domain, count(user_id) AS user_count FROM stored_users GROUP BY domain
"""

DAILY_SIGNUPS_BY_DOMAIN_SQL = """
SELECT signup_date, domain, count(*) AS user_count FROM stored_users GROUP BY signup_date, domain
"""

_DOOMED_SQL = "coalesce(domain NOT IN ('gmail.com', 'yahoo.com', 'example.com'), false)"

PURGE_DOMAINS_SQL = f"SELECT * FROM stored_users WHERE NOT {_DOOMED_SQL}"

PURGED_ROWS_SQL = f"SELECT * FROM stored_users WHERE {_DOOMED_SQL}"

PURGE_COUNTS_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE NOT {_DOOMED_SQL}) AS BIGINT) AS kept,
       CAST(count(*) FILTER (WHERE {_DOOMED_SQL}) AS BIGINT) AS deleted,
       CAST(count(*) FILTER (WHERE domain IS NULL) AS BIGINT) AS null_domain_kept
FROM stored_users
"""

POST_LOAD_AUDIT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE signup_date IS NULL) AS BIGINT) AS null_dates,
       CAST(count(*) FILTER (WHERE NOT coalesce(email LIKE '_%@_%._%' AND email NOT LIKE '%@%@%', false))
            AS BIGINT) AS invalid_emails,
       CAST(count(*) FILTER (WHERE domain IS NULL) AS BIGINT) AS null_domains,
       CAST(count(*) FILTER (WHERE domain IS NOT NULL
            AND domain IS DISTINCT FROM regexp_extract(email, '@([A-Za-z0-9.-]+)', 1)) AS BIGINT)
            AS domain_mismatches
FROM stored_users
"""

STALE_DOMAINS_SQL = """
SELECT user_id, email, domain, regexp_extract(email, '@([A-Za-z0-9.-]+)', 1) AS derived_domain
FROM stored_users
WHERE domain IS NOT NULL AND domain IS DISTINCT FROM regexp_extract(email, '@([A-Za-z0-9.-]+)', 1)
"""

DOMAIN_CASE_VARIANTS_SQL = """
WITH spellings AS (
  SELECT regexp_replace(lower(domain), '\\.+$', '') AS normalized_domain, domain, count(*) AS users
  FROM stored_users WHERE domain IS NOT NULL GROUP BY 1, 2)
SELECT normalized_domain, domain, CAST(users AS BIGINT) AS users FROM spellings
WHERE normalized_domain IN (SELECT normalized_domain FROM spellings GROUP BY 1 HAVING count(*) >= 2)
"""


def signups_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Users per signup date for the ten latest dates, newest first."""
    return reports.signups_per_day(read_stored_users(spark, folder), limit=10)


def signups_per_day_all(spark: SparkSession, folder: str) -> DataFrame:
    """Users per signup date for every date with signups."""
    return reports.signups_per_day(read_stored_users(spark, folder), limit=None)


def distinct_domains(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten distinct domains by code point, NULL last."""
    return reports.distinct_domains(read_stored_users(spark, folder), limit=10)


def distinct_domains_all(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct domain, NULL and '' included when present."""
    return reports.distinct_domains(read_stored_users(spark, folder), limit=None)


def recent_signups(spark: SparkSession, folder: str, as_of: dt.date | str | None = None) -> DataFrame:
    """The ten smallest user ids dated on or after ``as_of`` minus seven days."""
    return reports.recent_signups(read_stored_users(spark, folder), as_of=as_of, days=7, limit=10)


def recent_signups_strict(
    spark: SparkSession, folder: str, as_of: dt.date | str | None = None
) -> DataFrame:
    """Every user dated strictly after ``as_of`` minus seven days."""
    return reports.recent_signups(
        read_stored_users(spark, folder), as_of=as_of, days=7, inclusive=False, limit=None
    )


def top_domain(spark: SparkSession, folder: str) -> DataFrame:
    """The most common domain and its row count."""
    return reports.top_domain(read_stored_users(spark, folder))


def users_in_top_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Ten smallest user ids at the domain with the most non-null ids."""
    return reports.users_in_top_domain(read_stored_users(spark, folder), limit=10)


def users_per_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Non-null user ids per exact domain."""
    return reports.domain_counts(read_stored_users(spark, folder), count_ids_only=True)


def daily_signups_by_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Users per (signup_date, domain)."""
    return reports.daily_domain_counts(read_stored_users(spark, folder))


def purged_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Users the allow-list purge would remove, for review before deleting."""
    return retention.purge_domains(read_stored_users(spark, folder))[1]


def purge_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Kept, deleted and NULL-domain survivors of the allow-list purge."""
    return retention.purge_counts(read_stored_users(spark, folder))


def post_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit of dates, email validity and domain consistency of the users table."""
    return audit.audit_users(read_stored_users(spark, folder))


def stale_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Stored users whose domain no longer matches their email, with the derived domain."""
    return audit.stale_domains(read_stored_users(spark, folder))


def domain_case_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Domains spelled several ways (case, trailing dots), with users per spelling."""
    return audit.domain_case_variants(read_stored_users(spark, folder))

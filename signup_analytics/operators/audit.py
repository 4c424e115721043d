"""Post-load audit of the users table in one aggregate pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signup_analytics.functions import email_domain, is_valid_email


def audit_users(users: DataFrame) -> DataFrame:
    """Counts of rows, NULL dates, invalid emails, NULL domains and stale domains.

    A domain is stale when it is non-null and differs, case-sensitively, from the domain
    the load derives from the row's email. An empty table gives zeros.
    """
    domain = F.col("domain")
    derived = email_domain("email")
    mismatch = domain.isNotNull() & ~F.coalesce(domain == derived, F.lit(False))
    return users.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("signup_date").isNull()).alias("null_dates"),
        F.count_if(~is_valid_email("email")).alias("invalid_emails"),
        F.count_if(domain.isNull()).alias("null_domains"),
        F.count_if(mismatch).alias("domain_mismatches"),
    )


def stale_domains(users: DataFrame) -> DataFrame:
    """Rows whose non-null domain differs from the domain derived from their email.

    These are the rows behind the audit's ``domain_mismatches`` count, with the value a
    reload would store, so they can be reviewed or corrected.
    """
    derived = email_domain("email")
    domain = F.col("domain")
    return users.where(domain.isNotNull() & ~F.coalesce(domain == derived, F.lit(False))).select(
        "user_id", "email", "domain", derived.alias("derived_domain")
    )


def domain_case_variants(users: DataFrame) -> DataFrame:
    """Stored domains that differ only by letter case or trailing dots, with users per variant.

    Groups domains by their lower-cased form without trailing dots; a group with two or
    more distinct spellings is reported, one row per spelling. The per-form count of
    spellings is a small second aggregate joined back on the form.
    """
    form = F.regexp_replace(F.lower(F.col("domain")), r"\.+$", "")
    spellings = (
        users.where(F.col("domain").isNotNull())
        .groupBy(form.alias("normalized_domain"), F.col("domain"))
        .agg(F.count(F.lit(1)).alias("users"))
    )
    forms = (
        spellings.groupBy("normalized_domain")
        .agg(F.count(F.lit(1)).alias("spellings"))
        .where(F.col("spellings") >= 2)
    )
    return spellings.join(forms, "normalized_domain", "left_semi").select("normalized_domain", "domain", "users")

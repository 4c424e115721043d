"""The load's transform and the per-value views of what it does to each field.

``clean_signups`` is a single narrow stage: one filter and one projection that Catalyst
fuses into the Parquet or CSV scan, with no shuffle. The ``*_values`` operators show the
decision for every distinct input text; they deduplicate first (a partial, map-side
aggregate, so a text repeated on a third of all lines costs one row per task) and
evaluate the expression once per distinct value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signup_analytics.functions import (
    VALID_EMAIL_PATTERN,
    email_domain,
    epoch_text_to_date,
    is_valid_email,
    lenient_int,
    local_day_of_seconds,
    utc_day_of_seconds,
    whole_number,
)


def clean_signups(raw: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Drop lines with an invalid email, cast the id, convert the date, derive the domain.

    Columns other than the four raw fields pass through in place; ``domain`` is appended.
    Nothing is deduplicated and NULL ids or dates are kept: the table contract decides
    about those. With ``keep_raw`` the raw id and date texts are kept as
    ``raw_user_id`` and ``raw_signup_date`` for quarantine records.
    """
    # A bare rlike is NULL for NULL input, so Spark infers IsNotNull(email) and pushes it
    # into the scan; the row set equals filtering on is_valid_email.
    kept = raw.where(F.col("email").rlike(VALID_EMAIL_PATTERN))
    if keep_raw:
        kept = kept.withColumns(
            {"raw_user_id": F.col("user_id"), "raw_signup_date": F.col("signup_date")}
        )
    return kept.withColumns(
        {
            "user_id": lenient_int("user_id"),
            "signup_date": epoch_text_to_date("signup_date"),
            "domain": email_domain("email"),
        }
    )


def email_validity(raw: DataFrame) -> DataFrame:
    """One row per distinct email text (NULL included) with the filter's verdict."""
    return raw.select("email").distinct().select("email", is_valid_email("email").alias("is_valid"))


def email_domains(raw: DataFrame) -> DataFrame:
    """One row per distinct non-null email text with the domain the load would store."""
    return (
        raw.select("email")
        .where(F.col("email").isNotNull())
        .distinct()
        .select("email", email_domain("email").alias("domain"))
    )


def epoch_dates(raw: DataFrame) -> DataFrame:
    """One row per distinct signup_date text: whole epoch seconds and the UTC date."""
    seconds = whole_number("signup_date")
    return (
        raw.select("signup_date")
        .distinct()
        .select(
            "signup_date",
            seconds.alias("epoch_seconds"),
            utc_day_of_seconds(seconds).alias("signup_day"),
        )
    )


def epoch_local_dates(raw: DataFrame, zone: str) -> DataFrame:
    """Like ``epoch_dates`` but the calendar date is taken in the IANA zone ``zone``."""
    seconds = whole_number("signup_date")
    return (
        raw.select("signup_date")
        .distinct()
        .select(
            "signup_date",
            seconds.alias("epoch_seconds"),
            local_day_of_seconds(seconds, zone).alias("local_day"),
        )
    )


def lenient_ids(raw: DataFrame) -> DataFrame:
    """One row per distinct user_id text with the 32-bit id the load stores."""
    return raw.select("user_id").distinct().select("user_id", lenient_int("user_id").alias("id"))

"""Reports on the landing feed: file arrivals, redeliveries, and lines dated far from their file.

A redelivered file repeats its lines exactly, so line-level figures count each
``(file_name, line_no)`` once. Deduplication is a shuffle on that pair, which spreads even
the largest file over all tasks; per-file totals are then partial aggregates. Lines meet
their file's landing day through ``lookup_join``, so one very large file does not load a
single task; as long as there are not too many files, their days are simply broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signup_analytics.functions import (
    epoch_text_to_date,
    is_valid_email,
    lenient_int,
    utc_day_of_timestamp,
)
from signup_analytics.operators.cleaning import clean_signups
from signup_analytics.operators.skew import lookup_join


# File arrivals up to which landing days are broadcast: a few dozen megabytes.
MOST_BROADCAST_FILES = 200_000


def file_deliveries(files: DataFrame) -> DataFrame:
    """One row per file name: deliveries, first and last landing time."""
    return files.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )


def redelivered_files(files: DataFrame) -> DataFrame:
    """Files that landed two or more times."""
    return file_deliveries(files).where(F.col("deliveries") >= 2)


def first_landed_day(files: DataFrame) -> DataFrame:
    """One row per file name with the UTC date of its first landing."""
    return files.groupBy("file_name").agg(
        utc_day_of_timestamp(F.min("landed_at")).alias("landed_day")
    )


def line_quality(lines: DataFrame) -> DataFrame:
    """Per distinct (file_name, line_no): dropped by the email filter, NULL id, NULL date."""
    valid = is_valid_email("email")
    flags = lines.select(
        "file_name",
        "line_no",
        (~valid).alias("invalid_email"),
        (valid & lenient_int("user_id").isNull()).alias("null_id"),
        (valid & epoch_text_to_date("signup_date").isNull()).alias("null_date"),
    )
    return flags.dropDuplicates(["file_name", "line_no"])


def file_quality(lines: DataFrame) -> DataFrame:
    """Per file name: distinct lines, invalid emails, NULL ids and NULL dates among valid lines."""
    return line_quality(lines).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("invalid_email").alias("invalid_emails"),
        F.count_if("null_id").alias("null_ids"),
        F.count_if("null_date").alias("null_dates"),
    )


QUALITY_COLUMNS = ("lines", "invalid_emails", "null_ids", "null_dates")


def per_file_load_report(lines: DataFrame, files: DataFrame) -> DataFrame:
    """One row per landed file name: deliveries, first landing and its line quality counts.

    Both sides are aggregated to one row per file before the join, so the join cannot skew.
    """
    deliveries = file_deliveries(files).drop("last_landed_at")
    joined = deliveries.join(file_quality(lines), on="file_name", how="left")
    return joined.select(
        "file_name",
        "deliveries",
        "first_landed_at",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in QUALITY_COLUMNS],
    )


def dated_lines_with_landing(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Cleaned lines with a signup date, joined to their file's first landing day.

    Lines that were delivered twice are still there twice.
    """
    dated = clean_signups(lines).where(F.col("signup_date").isNotNull())
    dated = dated.select("file_name", "line_no", "signup_date")
    days = first_landed_day(files)
    if files.limit(MOST_BROADCAST_FILES + 1).count() <= MOST_BROADCAST_FILES:
        return dated.join(F.broadcast(days), on="file_name")
    return lookup_join(dated, days, "file_name").where(F.col("landed_day").isNotNull())


def late_lines(lines: DataFrame, files: DataFrame, max_lag_days: int = 2) -> DataFrame:
    """Lines dated more than ``max_lag_days`` before their file first landed."""
    lag = F.datediff("landed_day", "signup_date")
    return (
        dated_lines_with_landing(lines, files)
        .withColumn("days_late", lag)
        .where(F.col("days_late") > max_lag_days)
        .select("file_name", "line_no", "signup_date", "landed_day", "days_late")
        .dropDuplicates(["file_name", "line_no"])
    )


def future_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines dated after the day their file first landed."""
    ahead = F.datediff("signup_date", "landed_day")
    return (
        dated_lines_with_landing(lines, files)
        .withColumn("days_ahead", ahead)
        .where(F.col("days_ahead") >= 1)
        .select("file_name", "line_no", "signup_date", "landed_day", "days_ahead")
        .dropDuplicates(["file_name", "line_no"])
    )


def arrivals_per_day(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per UTC landing day: arrivals, files landing for the first time, and their lines.

    Lines are counted per arrival: a redelivery counts its file's distinct lines again.
    """
    line_counts = lines.groupBy("file_name").agg(F.count_distinct("line_no").alias("n_lines"))
    arrivals = (
        files.select("file_name", utc_day_of_timestamp("landed_at").alias("landed_day"))
        .join(line_counts, on="file_name", how="left")
        .groupBy("landed_day")
        .agg(
            F.count(F.lit(1)).alias("arrivals"),
            F.coalesce(F.sum("n_lines"), F.lit(0)).cast("bigint").alias("lines"),
        )
    )
    new_files = (
        first_landed_day(files).groupBy("landed_day").agg(F.count(F.lit(1)).alias("new_files"))
    )
    return arrivals.join(new_files, on="landed_day", how="left").select(
        "landed_day",
        "arrivals",
        F.coalesce(F.col("new_files"), F.lit(0)).cast("bigint").alias("new_files"),
        "lines",
    )


def repeat_signup_emails(lines: DataFrame, min_ids: int = 2) -> DataFrame:
    """Valid addresses that sign up under ``min_ids`` or more distinct ids across the lines.

    Each (file_name, line_no) counts once. The distinct count is planned as an aggregate
    on (email, id) followed by one on email, both combined map-side, so an address on a
    tenth of all lines does not gather in one task.
    """
    clean = clean_signups(lines).dropDuplicates(["file_name", "line_no"])
    return (
        clean.groupBy("email")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("user_id").alias("distinct_ids"),
        )
        .where(F.col("distinct_ids") >= min_ids)
    )


def source_quality_report(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per sending channel: files, distinct lines and what the load would drop or leave empty.

    A file belongs to the channel of its first arrival. Per-file figures are computed first
    (one row per file), so the final grouping runs over files, not lines.
    """
    first_source = files.groupBy("file_name").agg(
        F.min_by("source", F.struct("landed_at", "source")).alias("source")
    )
    per_file = first_source.join(file_quality(lines), on="file_name", how="left")
    return per_file.groupBy("source").agg(
        F.count(F.lit(1)).alias("files"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in QUALITY_COLUMNS],
    )

"""Every version of every user, so that the users table can be shown as of any past day.

Versions follow the upsert by address (``operators.upsert``), applied day by day as files
land. An address is first reduced to its newest line per landing day, so the window that
orders its versions holds at most one row per day, however often the address signs up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signup_analytics.functions import email_domain
from signup_analytics.operators.contract import assign_ids
from signup_analytics.operators.landing import first_landed_day
from signup_analytics.operators.skew import lookup_join
from signup_analytics.operators.upsert import usable_signups
from signup_analytics.schema import USERS_COLUMNS, USERS_CONTRACT
from signup_analytics.sources.workspace import stored

_VALUES = ("name", "signup_date", "domain")


def newest_by_day(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Per address and day on which lines of it landed, the values of its newest line so far."""
    landed = first_landed_day(files)
    lines = lookup_join(usable_signups(raw), landed, "file_name").where("landed_day is not null")
    line = F.struct("epoch_seconds", "file_name", "line_no", "name", "signup_date")
    days = lines.groupBy("email", "landed_day").agg(F.max(line).alias("newest"))
    so_far = Window.partitionBy("email").orderBy("landed_day").rowsBetween(Window.unboundedPreceding, 0)
    domain = F.substring(email_domain("email"), 1, USERS_CONTRACT.max_length["domain"])
    running = days.withColumn("newest", F.max("newest").over(so_far))
    return running.select("email", "landed_day", "newest.name", "newest.signup_date", domain.alias("domain"))


def user_history(users: DataFrame, raw: DataFrame, files: DataFrame) -> DataFrame:
    """One row per version of a user, from ``valid_from`` to the day before ``valid_to``.

    ``users`` is the table before the first file landed, with unique ids; a version that
    began there has no ``valid_from``, and one that still holds no ``valid_to``. A version
    ends when name, date or domain change. New users have the id that an upsert of all
    landed lines gives them. Only a file's first arrival counts, and lines of files that
    never landed do not.
    """
    days = stored(newest_by_day(raw, files), "newest-by-day")
    before = users.select(F.col("user_id").cast("bigint"), *USERS_COLUMNS[1:], F.lit(None).cast("date").alias("valid_from"))
    sent = days.select("email", F.col("landed_day").alias("valid_from"), F.struct(*_VALUES).alias("sent"))

    own = F.struct(*_VALUES)
    later = F.coalesce(F.col("signup_date") > F.col("sent.signup_date"), F.lit(False))
    refreshed = before.drop("valid_from").join(sent, on="email").withColumn("now", F.when(later, own).otherwise(F.col("sent")))
    largest = F.coalesce(users.agg(F.max("user_id")).scalar(), F.lit(0))
    new = assign_ids(days.select("email").distinct().join(users.select("email"), on="email", how="left_anti"), ["email"], largest)
    added = new.select("user_id", "email").join(sent.withColumnRenamed("sent", "now"), on="email")

    columns = ["user_id", "email", "valid_from", "now"]
    states = before.withColumn("now", own).select(*columns)
    states = states.unionByName(refreshed.select(*columns)).unionByName(added.select(*columns))
    in_time = Window.partitionBy("user_id").orderBy(F.col("valid_from").asc_nulls_first())
    changed = F.row_number().over(in_time).eqNullSafe(1) | ~F.col("now").eqNullSafe(F.lag("now").over(in_time))
    return (
        states.withColumn("changed", changed)
        .where("changed")
        .withColumns({"version": F.row_number().over(in_time), "valid_to": F.lead("valid_from").over(in_time)})
        .select("user_id", "version", "now.name", "email", "now.signup_date", "now.domain", "valid_from", "valid_to")
    )


def table_on(history: DataFrame, day: dt.date) -> DataFrame:
    """The users table as it was at the end of ``day``."""
    began = F.col("valid_from").isNull() | (F.col("valid_from") <= F.lit(day))
    holds = F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day))
    return history.where(began & holds).select(*USERS_COLUMNS)

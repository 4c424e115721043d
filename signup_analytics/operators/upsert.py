"""Keyed upsert of sign-ups: one user per address, refreshed by the newest sign-up.

The newest line of each address is a grouped maximum, combined before the shuffle, so an
address on a tenth of all lines costs one row per task. The users table then meets one row
per address.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signup_analytics.functions import email_domain, whole_number
from signup_analytics.operators.cleaning import clean_signups
from signup_analytics.operators.contract import assign_ids, too_long
from signup_analytics.schema import USERS_COLUMNS, USERS_CONTRACT
from signup_analytics.sources.workspace import stored


def usable_signups(raw: DataFrame) -> DataFrame:
    """Valid lines with a name and a date whose texts fit the users table, cut as it stores them.

    Adds ``epoch_seconds``, the sign-up time to the second.
    """
    limits = USERS_CONTRACT.max_length
    clean = clean_signups(raw, keep_raw=True).where("name is not null and signup_date is not null")
    for column, limit in limits.items():
        clean = clean.where(~too_long(column, limit))
    return clean.withColumn("epoch_seconds", whole_number("raw_signup_date")).withColumns(
        {column: F.substring(column, 1, limit) for column, limit in limits.items()}
    )


def newest_signups(raw: DataFrame) -> DataFrame:
    """Per address its newest line: ``email``, ``name``, ``signup_date`` and ``domain``.

    The greatest sign-up time counts, then the greatest file name and line number.
    """
    newest = F.max_by(F.struct("name", "signup_date"), F.struct("epoch_seconds", "file_name", "line_no")).alias("newest")
    found = usable_signups(raw).groupBy("email").agg(newest)
    domain = F.substring(email_domain("email"), 1, USERS_CONTRACT.max_length["domain"])
    return found.select("email", "newest.name", "newest.signup_date", domain.alias("domain"))


def merge_signups(users: DataFrame, raw: DataFrame) -> DataFrame:
    """The users table after an upsert of the raw lines.

    Every user whose address signed up again takes name, date and domain from the newest
    line, unless the user's own date is later; ids stay. New addresses become users,
    numbered in code point order after the largest id. Repeated lines change nothing, nor
    does a second run on the result.
    """
    newest = stored(newest_signups(raw), "newest-signups")
    renamed = newest.select("email", *[F.col(c).alias(f"new_{c}") for c in ("name", "signup_date", "domain")])
    refreshed = F.col("new_signup_date").isNotNull() & ~F.coalesce(F.col("signup_date") > F.col("new_signup_date"), F.lit(False))
    kept = users.join(renamed, on="email", how="left").select(
        F.col("user_id").cast("bigint").alias("user_id"),
        *[
            c if c == "email" else F.when(refreshed, F.col(f"new_{c}")).otherwise(F.col(c)).alias(c)
            for c in USERS_COLUMNS[1:]
        ],
    )
    largest = F.coalesce(users.agg(F.max("user_id")).scalar(), F.lit(0))
    added = assign_ids(newest.join(users.select("email"), on="email", how="left_anti"), ["email"], largest)
    return kept.unionByName(added.select(*USERS_COLUMNS))


def table_changes(before: DataFrame, after: DataFrame, key: str = "user_id") -> DataFrame:
    """What turns one state of a table into another: ``key``, ``change`` and the row's values.

    ``change`` is ``insert``, ``update`` or ``delete``; deleted rows come with their old
    values, rows that stay the same do not appear. ``key`` is unique in both states.
    """
    values = [c for c in before.columns if c != key]
    old = before.select(key, F.struct(*values).alias("old"))
    new = after.select(key, F.struct(*values).alias("new"))
    change = (
        F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update").alias("change")
    )
    changed = old.join(new, on=key, how="full").where(~F.col("old").eqNullSafe(F.col("new")))
    return changed.select(key, change, F.inline(F.array(F.coalesce("new", "old"))))

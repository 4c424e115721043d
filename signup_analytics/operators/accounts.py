"""Accounts that collide on id or email, grouped into cases.

Two accounts collide if they share a user id or an address. One monitoring address may sign
up under millions of ids, so an address never gathers its accounts: it only points them at
its smallest id, and components are found over those pointers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signup_analytics.operators.cleaning import clean_signups
from signup_analytics.operators.components import connected_components
from signup_analytics.operators.skew import lookup_join
from signup_analytics.sources.workspace import stored


def account_pairs(users: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct ``user_id`` and ``email`` of users and valid lines, and whether users hold the pair.

    Lines and users without an id are left out.
    """
    known = users.select(F.col("user_id").cast("bigint"), "email", F.lit(True).alias("stored"))
    sent = clean_signups(lines).select(F.col("user_id").cast("bigint"), "email", F.lit(False).alias("stored"))
    both = known.unionByName(sent).where("user_id is not null")
    return both.groupBy("user_id", "email").agg(F.bool_or("stored").alias("stored"))


def conflict_cases(users: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per account in a case of two or more: ``user_id``, ``email``, ``case_id``, ``accounts``, ``stored``.

    A case is a largest set of accounts connected by shared ids or addresses, directly or
    over others; ``case_id`` is its smallest user id and ``accounts`` its size. Addresses
    compare exactly, and a missing one is shared with nobody.
    """
    accounts = stored(account_pairs(users, lines), "accounts")
    total = accounts.agg(F.count(F.lit(1))).scalar()
    named = accounts.where("email is not null")
    first = named.groupBy("email").agg(F.min("user_id").alias("first_id"), F.count(F.lit(1)).alias("rows"))
    shared = first.where("rows > 1")
    links = lookup_join(named, shared, "email", rows_column="rows", total=total).where("first_id < user_id")
    found = connected_components(links.select("user_id", "first_id"))

    # An id may itself come with very many addresses.
    ids = accounts.groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"))
    cases = ids.join(found.withColumnRenamed("node", "user_id"), on="user_id", how="left").select(
        "user_id", "rows", F.coalesce("component", "user_id").alias("case_id")
    )
    cases = stored(cases, "cases")
    sizes = cases.groupBy("case_id").agg(F.sum("rows").alias("accounts"), F.count(F.lit(1)).alias("ids"))
    id_total = cases.agg(F.count(F.lit(1))).scalar()
    sized = lookup_join(cases, sizes, "case_id", rows_column="ids", total=id_total).where("accounts > 1")
    placed = lookup_join(accounts, sized, "user_id", rows_column="rows", total=total)
    return placed.where("case_id is not null").select("user_id", "email", "case_id", "accounts", "stored")

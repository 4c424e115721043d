"""Synthetic users as a distributed table source.

Rows are built from ``spark.range``: every value is a function of ``(seed, user_id)``
through ``xxhash64``, so a run is reproducible and independent of partitioning, and no
state (such as a set of emails already used) is kept anywhere.

Names are drawn from a name pool with their weights. The pool is expanded to one row per
unit of weight, and a draw is an equi-join on ``(locale, kind, ticket)`` where the ticket
is the hash modulo the total weight. The expanded pool is broadcast only when its size,
checked first, is below ``BROADCAST_POOL_LIMIT`` rows; a larger pool is joined by shuffle.

Emails are ``first.last<id>@host`` in ASCII. Name parts are folded to the letters a-z, so
they hold no digits and the id that follows them makes every address unique.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Free-mail hosts used for synthetic addresses.
FREE_MAIL_HOSTS = ("gmail.com", "yahoo.com", "hotmail.com")

# Accented lower-case letters and the ASCII letters they fold to, position by position.
ACCENTED = "àáâãäåāçćčèéêëēęìíîïīñńòóôõöøōùúûüūýÿźżž"
FOLDED = "aaaaaaaccceeeeeeiiiiinnooooooouuuuuyyzzz"

BROADCAST_POOL_LIMIT = 2_000_000

MICROS_PER_SECOND = 1_000_000


def _micros(instant: dt.datetime) -> int:
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=dt.timezone.utc)
    delta = instant - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def _draw(seed: int, salt: str, modulus: Column | int) -> Column:
    m = modulus if isinstance(modulus, Column) else F.lit(modulus)
    return F.pmod(F.xxhash64(F.lit(seed), F.col("user_id"), F.lit(salt)), m)


def ascii_letters(text: Column) -> Column:
    """Lower-case ``text`` folded to the letters a-z; everything else is dropped."""
    return F.regexp_replace(F.translate(F.lower(text), ACCENTED, FOLDED), "[^a-z]", "")


def _expanded_pool(pool: DataFrame, locales: Sequence[str]) -> tuple[DataFrame, dict]:
    """One row per unit of weight: (locale, kind, ticket, value), and total weight per part."""
    chosen = pool.where(F.col("locale").isin(*locales) & F.col("kind").isin("first", "last"))
    part = Window.partitionBy("locale", "kind").orderBy("name_id")
    ranged = chosen.select(
        "locale",
        "kind",
        "value",
        "weight",
        (F.sum("weight").over(part) - F.col("weight")).alias("lo"),
    )
    totals = {
        (r["locale"], r["kind"]): int(r["total"])
        for r in chosen.groupBy("locale", "kind").agg(F.sum("weight").alias("total")).collect()
    }
    expanded = ranged.select(
        "locale",
        "kind",
        "value",
        F.explode(F.sequence(F.col("lo"), F.col("lo") + F.col("weight") - 1)).alias("ticket"),
    )
    return expanded, totals


def with_names(rows: DataFrame, name_pool: DataFrame, locales: Sequence[str], seed: int) -> DataFrame:
    """``rows`` with a ``first`` and ``last`` name of one locale, drawn by ``seed`` and ``user_id``.

    Names come up as often as their weights in the pool say.
    """
    locales = list(locales)
    pool, totals = _expanded_pool(name_pool, locales)
    missing = [(loc, k) for loc in locales for k in ("first", "last") if (loc, k) not in totals]
    if missing:
        raise ValueError(f"the name pool has no entries for {missing}")
    if sum(totals.values()) <= BROADCAST_POOL_LIMIT:
        pool = F.broadcast(pool)
    locale = F.element_at(F.array(*[F.lit(x) for x in locales]), (_draw(seed, "locale", len(locales)) + 1).cast("int"))
    named = rows.withColumn("locale", locale)
    for kind in ("first", "last"):
        weights = F.create_map(*[x for loc in locales for x in (F.lit(loc), F.lit(totals[(loc, kind)]))])
        names = pool.where(F.col("kind") == kind).select("locale", F.col("ticket").alias("__ticket"), F.col("value").alias(kind))
        ticket = _draw(seed, kind, F.element_at(weights, F.col("locale")))
        named = named.withColumn("__ticket", ticket).join(names, ["locale", "__ticket"]).drop("__ticket")
    return named.drop("locale")


def generate_users(
    spark: SparkSession,
    name_pool: DataFrame,
    n: int,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
    locales: Sequence[str] = ("en_US",),
    seed: int = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """``n`` synthetic users: ids 1..n, pool names, unique ASCII emails, epoch-seconds text.

    ``signup_date`` is plain decimal text with six fraction digits, between ``start`` and
    ``end`` inclusive. Naive datetimes are taken as UTC. By default ``end`` is now and ``start``
    five years earlier.
    """
    if n < 0:
        raise ValueError("n must be at least 0")
    end = end or dt.datetime.now(dt.timezone.utc)
    start = start or end - dt.timedelta(days=5 * 365.25)
    start_us, end_us = _micros(start), _micros(end)
    if end_us < start_us:
        raise ValueError("end must not be before start")
    ids = spark.range(1, n + 1, numPartitions=num_partitions).withColumnRenamed("id", "user_id")
    hosts = F.array(*[F.lit(h) for h in FREE_MAIL_HOSTS])
    named = with_names(ids, name_pool, locales, seed).withColumns(
        {
            "host": F.element_at(hosts, (_draw(seed, "host", len(FREE_MAIL_HOSTS)) + 1).cast("int")),
            "__us": F.lit(start_us) + _draw(seed, "time", end_us - start_us + 1),
        }
    )

    def letters_or(text: Column, fallback: str) -> Column:
        folded = ascii_letters(text)
        return F.when(F.length(folded) > 0, folded).otherwise(F.lit(fallback))

    # The sign, then the digits of the absolute value: times before 1970 are negative.
    sign = F.when(F.col("__us") < 0, "-").otherwise("")
    seconds = F.expr("abs(__us) div 1000000")
    fraction = F.lpad((F.abs("__us") % MICROS_PER_SECOND).cast("string"), 6, "0")
    return named.select(
        "user_id",
        F.concat_ws(" ", "first", "last").alias("name"),
        F.concat(
            letters_or(F.col("first"), "user"),
            F.lit("."),
            letters_or(F.col("last"), "user"),
            F.col("user_id").cast("string"),
            F.lit("@"),
            F.col("host"),
        ).alias("email"),
        F.concat(sign, seconds.cast("string"), F.lit("."), fraction).alias("signup_date"),
    )

"""Joins that stay balanced when one key carries a large share of the rows.

Signup feeds are skewed by nature: a monitoring address signs up on a tenth of all
lines, and one file can hold a large part of a day. A plain shuffle join sends every
row of such a key to one task. ``lookup_join`` attaches the columns of a lookup table
(one row per key) to a large table and splits the work in two:

* Heavy keys, those carrying more than ``heavy_share`` of the large side's rows, are
  joined map-side from a broadcast. There can be at most ``1 / heavy_share`` of them, so
  the broadcast has a proven size bound whatever the data volume.
* All other rows go through an ordinary shuffle join. Rows of heavy keys are routed
  there too (the shuffle cannot be skipped for part of a scan), but with a salt taken
  from a hash of the row, so they spread over all partitions instead of piling onto one;
  the salted rows match nothing and keep the broadcast values.

The heavy threshold is a scalar subquery over the key counts, evaluated once at run time
inside the same plan; no rows are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys above this share of the large side are joined from a broadcast (at most 10,000 keys).
DEFAULT_HEAVY_SHARE = 1e-4

_SALT = "__lookup_salt"
_HEAVY = "__lookup_heavy"
_JOIN = "__lookup_join_key"


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """Rows per non-null key value, with map-side combine: ``(key, rows)``."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))


def heavy_keys(
    counts: DataFrame,
    key: str,
    heavy_share: float = DEFAULT_HEAVY_SHARE,
    total: Column | None = None,
) -> DataFrame:
    """Keys whose ``rows`` exceed ``heavy_share`` of the total: at most ``1/heavy_share`` rows.

    ``total`` is a scalar column at least the sum of ``rows``; by default that sum.
    """
    if total is None:
        total = counts.agg(F.sum("rows")).scalar()
    return counts.where(F.col("rows") > total * F.lit(heavy_share)).select(key)


def lookup_join(
    big: DataFrame,
    lookup: DataFrame,
    key: str,
    *,
    counts: DataFrame | None = None,
    rows_column: str | None = None,
    total: Column | None = None,
    salt_columns: Sequence[str] | None = None,
    heavy_share: float = DEFAULT_HEAVY_SHARE,
) -> DataFrame:
    """Left-join ``lookup`` (unique on ``key``) onto ``big`` by ``key``, robust to hot keys.

    Returns every ``big`` row once with the lookup's other columns appended; rows without
    a match get NULLs, as in a left outer join. ``counts`` may pass precomputed rows per key
    of ``big`` (``key``, ``rows``) to save a pass. When the lookup itself carries the rows
    of ``big`` per key in ``rows_column``, heavy keys are taken from it directly and that
    column is not attached; the caller then guarantees that every heavy key of ``big`` is
    in the lookup (in the contract check a heavy key is always a duplicated key, so it is).
    ``total`` is a scalar row count of ``big`` to measure shares against.
    ``salt_columns`` (default: all of ``big``'s columns) feed the hash that spreads rows of
    heavy keys.
    """
    value_cols = [c for c in lookup.columns if c not in (key, rows_column)]
    if rows_column is not None:
        if total is None:
            total = big.agg(F.count(F.lit(1))).scalar()
        heavy = lookup.where(F.col(rows_column) > total * F.lit(heavy_share))
    else:
        if counts is None:
            counts = key_counts(big, key)
        heavy = lookup.join(heavy_keys(counts, key, heavy_share, total), on=key, how="left_semi")
    heavy_side = heavy.select(
        key,
        F.lit(True).alias(_HEAVY),
        *[F.col(c).alias(f"__heavy_{c}") for c in value_cols],
    )
    salt_cols = list(salt_columns) if salt_columns is not None else list(big.columns)
    # NULL keys match nothing; they are salted too so they do not gather in one task.
    spread = F.col(_HEAVY).isNotNull() | F.col(key).isNull()
    marked = big.join(F.broadcast(heavy_side), on=key, how="left").withColumn(
        _SALT,
        F.when(spread, F.xxhash64(*[F.col(c) for c in salt_cols])).otherwise(F.lit(0)),
    )
    # The join key is the struct (key, salt). Joining on the two columns separately would let
    # the optimizer fold the lookup side's constant salt into a filter, partition on the key
    # alone and send every row of a heavy key to one task again.
    # The struct holds the key, so the rows are moved without a second copy of it.
    marked = marked.withColumn(_JOIN, F.struct(F.col(key).alias("k"), F.col(_SALT).alias("s"))).drop(key)
    cold = lookup.where(F.col(key).isNotNull()).select(
        F.struct(F.col(key).alias("k"), F.lit(0).cast("bigint").alias("s")).alias(_JOIN),
        *[F.col(c).alias(f"__cold_{c}") for c in value_cols],
    )
    joined = marked.join(cold, on=_JOIN, how="left")
    return joined.select(
        *[F.col(_JOIN)["k"].alias(key) if c == key else F.col(c) for c in big.columns],
        *[
            F.when(F.col(_HEAVY).isNotNull(), F.col(f"__heavy_{c}")).otherwise(F.col(f"__cold_{c}")).alias(c)
            for c in value_cols
        ],
    )

"""Running totals over ordered rows without one task per group.

A window over a whole group would put a source with a third of all rows into one task.
Here the rows are range-partitioned by group and order, so a large group spans many
partitions; totals per group and partition (a small table) give each partition its start,
and a window inside the partition does the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signup_analytics.sources.workspace import fresh_location

_PART = "__part"


def stored(df: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """``df`` written as Parquet below the shared checkpoint folder and read back.

    ``compression`` is a Parquet codec; by default the session's.
    """
    path = fresh_location(df.sparkSession, label)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_totals(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    totals: dict[str, Column],
    group_facts: DataFrame | None = None,
) -> DataFrame:
    """Add ``{name}_before`` and ``{name}_total`` for every entry of ``totals``.

    ``_before`` sums the expression over the rows of the same group that come earlier in
    ``order`` (0 for the first), ``_total`` over the whole group. With no ``group``, all
    rows are one group. Group columns must not be null; ``order`` should tell rows apart,
    as rows that tie are put in any order. ``group_facts`` has one row per group, and its
    other columns are added to the group's rows.

    The range-partitioned rows are written to the checkpoint folder, since the partition
    totals and the positions must come from one and the same partitioning.
    """
    values = {f"__value_{name}": expression for name, expression in totals.items()}
    placed = rows.withColumns(values).repartitionByRange(*group, *order)
    placed = stored(placed.withColumn(_PART, F.spark_partition_id()), "ordered")

    keys = [*group, _PART]
    parts = placed.groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values])
    whole = Window.partitionBy(*group)
    earlier = whole.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        *keys,
        *[F.coalesce(F.sum(f"__value_{n}").over(earlier), F.lit(0)).alias(f"__start_{n}") for n in totals],
        *[F.sum(f"__value_{n}").over(whole).alias(f"{n}_total") for n in totals],
    )
    if group_facts is not None:
        starts = starts.join(group_facts, on=list(group))

    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    joined = placed.join(starts, on=keys)
    before = {
        f"{n}_before": F.col(f"__start_{n}") + F.coalesce(F.sum(f"__value_{n}").over(inside), F.lit(0))
        for n in totals
    }
    return joined.withColumns(before).drop(_PART, *values, *[f"__start_{n}" for n in totals])

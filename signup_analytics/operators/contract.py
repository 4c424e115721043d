"""The users-table contract as data-quality operators.

The users table is declared with NOT NULL columns, VARCHAR lengths, a primary key, a
unique email and a column default. Parquet tables enforce none of that, so a batch is
checked before anything is written, as a constrained database table would reject it.

Every check is an aggregate or a join on one key at a time (an ``OR`` of two keys would
force a nested-loop join). Key statistics are grouped counts with map-side combine, and
per-row flags come from ``lookup_join``, which keeps a key shared by a tenth of all
lines from landing in a single task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signup_analytics.functions.numbers import today_utc
from signup_analytics.operators.skew import key_counts, lookup_join
from signup_analytics.schema import USERS_COLUMNS, USERS_CONTRACT, TableContract
from signup_analytics.sources.workspace import stored


# The users table, or per unique key a table with the stored keys that matter for a batch.
StoredKeys = DataFrame | Mapping[str, DataFrame]


def reason_vocabulary(contract: TableContract = USERS_CONTRACT) -> list[str]:
    """All violation reasons the contract can report, sorted alphabetically."""
    reasons = [f"null_{c}" for c in contract.not_null]
    reasons += [f"long_{c}" for c in contract.max_length]
    reasons += [f"dup_{k}" for k in contract.unique]
    reasons += [f"stored_{k}" for k in contract.unique]
    return sorted(reasons)


def too_long(col: Column | str, limit: int) -> Column:
    """True when the text, without trailing U+0020 spaces, has more than ``limit`` code points.

    Values that are longer only through trailing spaces pass; they are stored cut to the
    limit, as a VARCHAR(n) column does. NULL never violates.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.char_length(F.rtrim(c)) > limit, F.lit(False))


def not_null_violations(batch: DataFrame, contract: TableContract = USERS_CONTRACT) -> DataFrame:
    """One row per NOT NULL column: ``(column_name, violations)``, from a single pass."""
    cols = list(contract.not_null)
    wide = batch.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return wide.unpivot([], cols, "column_name", "violations")


def length_violations(batch: DataFrame, contract: TableContract = USERS_CONTRACT) -> DataFrame:
    """One row per length-limited column: ``(column_name, violations)``, from a single pass."""
    cols = list(contract.max_length)
    wide = batch.agg(*[F.count_if(too_long(c, n)).alias(c) for c, n in contract.max_length.items()])
    return wide.unpivot([], cols, "column_name", "violations")


def duplicate_keys(batch: DataFrame, contract: TableContract = USERS_CONTRACT) -> DataFrame:
    """Per unique key: distinct values seen on two or more rows, and the rows carrying them."""
    parts = []
    for key in contract.unique:
        dup = F.col("rows") >= 2
        parts.append(
            key_counts(batch, key).agg(
                F.lit(key).alias("key_column"),
                F.count_if(dup).alias("dup_values"),
                F.coalesce(F.sum(F.when(dup, F.col("rows"))), F.lit(0)).cast("bigint").alias("dup_rows"),
            )
        )
    return _union_all(parts)


def _stored_hits(stored: StoredKeys, batch: DataFrame, key: str, batch_keys: DataFrame) -> DataFrame:
    """Distinct values of ``key`` that are both stored and among ``batch_keys``.

    The users table is only semi-joined against the batch's distinct keys, never
    aggregated as a whole: when the batch's keys are small enough Spark broadcasts them and
    filters the table's key column map-side, so the table is not shuffled at all. Stored
    ids outside the batch type's range cannot equal a batch id and drop out.
    """
    batch_type = batch.schema[key].dataType
    table = stored[key] if isinstance(stored, Mapping) else stored
    return (
        table.select(F.col(key).try_cast(batch_type).alias(key))
        .where(F.col(key).isNotNull())
        .join(batch_keys.select(key), on=key, how="left_semi")
        .distinct()
    )


def append_conflicts(
    batch: DataFrame, stored: StoredKeys, contract: TableContract = USERS_CONTRACT
) -> DataFrame:
    """Per unique key: batch values already stored, and the batch rows carrying them.

    The batch is reduced to distinct keys with their row counts and the stored table to
    the keys it shares with the batch, so the final join is between two tables with one
    row per key and no key can skew it.
    """
    parts = []
    for key in contract.unique:
        counts = key_counts(batch, key)
        hits = counts.join(_stored_hits(stored, batch, key, counts), on=key, how="left_semi")
        parts.append(
            hits.agg(
                F.lit(key).alias("key_column"),
                F.count(F.lit(1)).alias("conflict_values"),
                F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("conflict_rows"),
            )
        )
    return _union_all(parts)


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_facts(batch: DataFrame, stored_rows: StoredKeys, key: str) -> DataFrame:
    """The values of ``key`` that break a rule: ``key``, ``rows`` in the batch, ``dup`` and ``stored``."""
    counts = key_counts(batch, key)
    hits = _stored_hits(stored_rows, batch, key, counts).withColumn("stored", F.lit(True))
    facts = counts.join(hits, on=key, how="left").where("rows >= 2 or stored")
    return facts.select(key, "rows", (F.col("rows") >= 2).alias("dup"), F.coalesce("stored", F.lit(False)).alias("stored"))


def row_reasons(contract: TableContract = USERS_CONTRACT) -> dict[str, Column]:
    """The rules a row can break by itself, each with its condition."""
    checks = {f"null_{c}": F.col(c).isNull() for c in contract.not_null}
    return checks | {f"long_{c}": too_long(c, n) for c, n in contract.max_length.items()}


def reason_list(checks: dict[str, Column]) -> Column:
    """The names of the conditions that hold, sorted."""
    return F.array_compact(F.array(*[F.when(checks[r], F.lit(r)) for r in sorted(checks)]))


def attach_reasons(
    batch: DataFrame, facts: dict[str, DataFrame], contract: TableContract = USERS_CONTRACT
) -> DataFrame:
    """The batch with its ``reasons``, given the ``key_facts`` of every unique key."""
    flagged, checks = batch, row_reasons(contract)
    total = batch.agg(F.count(F.lit(1))).scalar()
    for key, found in facts.items():
        lookup = found.select(key, "rows", F.col("dup").alias(f"__dup_{key}"), F.col("stored").alias(f"__stored_{key}"))
        flagged = lookup_join(flagged, lookup, key, rows_column="rows", total=total, salt_columns=batch.columns)
        for rule in ("dup", "stored"):
            checks[f"{rule}_{key}"] = F.coalesce(F.col(f"__{rule}_{key}"), F.lit(False))
    return flagged.select(*batch.columns, reason_list(checks).alias("reasons"))


def flag_rows(
    batch: DataFrame, stored_rows: StoredKeys, contract: TableContract = USERS_CONTRACT
) -> DataFrame:
    """The batch with a ``reasons`` array: every contract rule the row breaks, sorted.

    Rows that pass get an empty array. Per unique key, the values that are duplicated in the
    batch or already stored are found once and written down; ``lookup_join`` then attaches
    them to the rows.
    """
    facts = {key: stored(key_facts(batch, stored_rows, key), f"{key}-facts") for key in contract.unique}
    return attach_reasons(batch, facts, contract)


def violations(flagged: DataFrame) -> DataFrame:
    """Flagged rows that break at least one rule."""
    return flagged.where(F.size("reasons") > 0)


def rejection_summary(flagged: DataFrame, contract: TableContract = USERS_CONTRACT) -> DataFrame:
    """Rows per violation reason, every reason of the vocabulary present, in one pass."""
    vocab = reason_vocabulary(contract)
    wide = flagged.agg(
        *[F.count_if(F.array_contains("reasons", r)).alias(r) for r in vocab]
    )
    return wide.unpivot([], vocab, "reason", "rows")


def quarantine_summary(quarantine: DataFrame) -> DataFrame:
    """Quarantined rows per file and reason: ``(file_name, reason, rows)``.

    A row with several reasons counts under each. Exploding the reason array multiplies
    rows by at most the size of the vocabulary, and the grouped count combines map-side.
    """
    return (
        quarantine.select("file_name", F.explode("reasons").alias("reason"))
        .groupBy("file_name", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def accepted_rows(flagged: DataFrame, contract: TableContract = USERS_CONTRACT) -> DataFrame:
    """Rows without violations, shaped as the users table.

    Values longer than their limit only through trailing spaces are cut to the limit.
    """
    clean = flagged.where(F.size("reasons") == 0)
    cols = []
    for c in USERS_COLUMNS:
        col = F.col(c)
        if c in contract.max_length:
            col = F.substring(col, 1, contract.max_length[c])
        if c == "user_id":
            col = col.cast("bigint")
        cols.append(col.alias(c))
    return clean.select(*cols)


def apply_default(
    df: DataFrame, column: str, value: Column | dt.date | str | None = None
) -> DataFrame:
    """Fill ``column`` with ``value`` (default today's date) only when the column is absent.

    A present column holding NULL is left alone; the not-null rule reports it.
    """
    if column in df.columns:
        return df
    if value is None:
        fill = today_utc()
    elif isinstance(value, Column):
        fill = value
    else:
        fill = F.lit(value).cast("date")
    return df.withColumn(column, fill)


def assign_ids(
    rows: DataFrame,
    order_by: list[str],
    start_after: Column | int,
    id_column: str = "user_id",
) -> DataFrame:
    """Number rows 1, 2, ... in ``order_by`` order and add ``start_after`` to the number.

    A global ``row_number()`` would move every row into one task. Instead the rows are
    range-partitioned and sorted (``orderBy``), then numbered inside each partition by
    ``monotonically_increasing_id`` (partition index in the high bits, position in the
    low 33 bits). Per-partition row counts, one row per partition and so bounded by the
    partition count, are turned into running offsets and broadcast back.

    The sorted rows are checkpointed first: the range boundaries come from sampling, so the
    counts and the positions must be taken from one materialisation.
    """
    start = start_after if isinstance(start_after, Column) else F.lit(start_after)
    ordered = rows.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).withColumn(
        "__pos", F.monotonically_increasing_id()
    )
    ordered = ordered.checkpoint(eager=True).withColumns(
        {
            "__part": F.shiftrightunsigned("__pos", 33),
            "__row": F.col("__pos").bitwiseAND(F.lit((1 << 33) - 1)),
        }
    )
    sizes = ordered.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    running = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__part", F.coalesce(F.sum("__n").over(running), F.lit(0)).alias("__offset"))
    numbered = ordered.join(F.broadcast(offsets), on="__part")
    return numbered.select(
        *rows.columns if id_column not in rows.columns else [c for c in rows.columns if c != id_column],
        (start.cast("bigint") + F.col("__offset") + F.col("__row") + 1).alias(id_column),
    )

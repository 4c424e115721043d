"""Shards that all hold the same mixture of sources.

The rows of each source are shuffled by a seeded hash and ranked; a row's fractional rank
is its place on a scale from 0 to 1 within its source. Sorting all rows by fractional rank
interleaves the sources in proportion to their sizes, so equal cuts of that order give
shards with the mixture of the whole and with row counts at most one apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signup_analytics.llm.ordered import running_totals
from signup_analytics.llm.texts import source_key


def assign_shards(
    docs: DataFrame,
    shards: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    seed: int = 7,
) -> DataFrame:
    """Per document: ``id_column``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the UTF-8 length of the text plus 1, ``slot`` the place in the shard,
    gapless from 0. A null text counts as empty; null sources form a source of their own;
    repeated rows each get a place; an empty table gives no rows. With fewer rows than
    shards, some shards stay empty. Other columns are ignored.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    text = F.coalesce(F.col(text_column), F.lit(""))
    facts = docs.select(
        F.col(id_column).alias("__id"),
        source_key(F.col(source_column)).alias("__source"),
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    ).withColumn("__shuffled", F.xxhash64(F.lit(seed), "__id", "text_crc32"))

    one = {"rows": F.lit(1).cast("bigint")}
    ranked = running_totals(facts, ["__source"], ["__shuffled", "__id"], one)
    fraction = (F.col("rows_before") + 0.5) / F.col("rows_total")
    ranked = ranked.withColumn("__fraction", fraction).drop("rows_before", "rows_total")

    placed = running_totals(ranked, [], ["__fraction", "__source", "__shuffled", "__id"], one)
    shard = F.expr(f"(rows_before * {shards}) div rows_total")
    first = F.expr(f"(__shard * rows_total + {shards - 1}) div {shards}")
    return placed.withColumn("__shard", shard).select(
        F.col("__id").alias(id_column),
        "size",
        "text_crc32",
        F.col("__shard").cast("int").alias("shard"),
        (F.col("rows_before") - first).alias("slot"),
    )


def write_shards(docs: DataFrame, placement: DataFrame, path: str, id_column: str = "doc_id") -> None:
    """Write every document below ``path``/shard=N, in slot order within a shard's files.

    Ids must be unique. An existing ``path`` is refused.
    """
    placed = docs.join(placement.select(id_column, "shard", "slot"), on=id_column)
    (
        placed.repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(path)
    )

"""Relational tables over JDBC: parallel append and range-partitioned read.

Credentials travel only in the connection properties the caller passes; they are never
logged or put into a DataFrame. The caller supplies the JDBC driver on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def append_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    num_partitions: int | None = None,
    batch_size: int = 1000,
) -> None:
    """Append ``df`` to an existing table. Each task inserts its partition in one transaction.

    ``num_partitions`` caps the concurrent connections; rows whose keys the database
    rejects fail their task, as a constrained table would.
    """
    writer_df = df if num_partitions is None else df.coalesce(num_partitions)
    (
        writer_df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
        .option("isolationLevel", "READ_COMMITTED")
        .options(**properties)
        .mode("append")
        .save()
    )


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str = "user_id",
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Read ``table`` split into ``num_partitions`` ranges of ``partition_column``.

    Without bounds, they are taken from the table with one ``MIN``/``MAX`` query that
    the database answers.
    """
    if lower_bound is None or upper_bound is None:
        bounds = (
            spark.read.format("jdbc")
            .option("url", url)
            .option("query", f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}")
            .options(**properties)
            .load()
            .first()
        )
        found = {k.lower(): v for k, v in bounds.asDict().items()}
        lower_bound = int(found["lo"] or 0)
        upper_bound = int(found["hi"] or 0)
    return (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lower_bound))
        .option("upperBound", str(upper_bound + 1))
        .option("numPartitions", str(num_partitions))
        .options(**properties)
        .load()
    )

"""Path-based Parquet tables: create if absent, append, read.

A table is a folder of Parquet files. Appends add files through Spark's commit
protocol, so a failed job leaves no partial output, and rows already stored are never
rewritten. Changing or deleting rows means writing the new rows to a new folder and making
that folder the table's contents: a log inside the table's folder names it, and every read
and append through this module follows the log. Rows appended later go to a folder of their
own, so folders that became contents, and earlier states of a table, stay as they were.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from signup_analytics.schema import USERS_SCHEMA

CONTENTS_SCHEMA = "version bigint, folders array<string>, note string"


def contents_log(spark: SparkSession, path: str) -> DataFrame:
    """Every change of the table's contents: ``version`` (from 1), ``folders`` and ``note``."""
    try:
        return spark.read.schema(CONTENTS_SCHEMA).parquet(f"{path.rstrip('/')}/_contents")
    except AnalysisException:
        return spark.createDataFrame([], CONTENTS_SCHEMA)


def table_folders(spark: SparkSession, path: str) -> list[str]:
    """The folders that hold the table's rows now; appended rows go to the last."""
    latest = contents_log(spark, path).orderBy(F.desc("version")).first()
    return list(latest["folders"]) if latest else [path]


def replace_contents(
    spark: SparkSession,
    path: str,
    new_contents: str | Sequence[str],
    schema: T.StructType = USERS_SCHEMA,
    note: str | None = None,
) -> None:
    """Make one or more finished folders what the table at ``path`` holds from now on.

    The change takes effect all at once, when its entry in the log is complete; ``note`` is
    kept with it.
    """
    folders = [new_contents] if isinstance(new_contents, str) else list(new_contents)
    added = f"{path.rstrip('/')}/_added/{uuid.uuid4().hex}"
    spark.createDataFrame([], schema).write.parquet(added)
    version = contents_log(spark, path).agg(F.max("version")).first()[0] or 0
    entry = spark.createDataFrame([(version + 1, [*folders, added], note)], CONTENTS_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(f"{path.rstrip('/')}/_contents")


def rewrite_table(
    spark: SparkSession, path: str, rows: DataFrame, schema: T.StructType = USERS_SCHEMA, note: str | None = None
) -> DataFrame:
    """Write ``rows`` to a new folder and make it the table's contents; return the table.

    ``rows`` may be computed from the table itself, as the data being read stays in place.
    """
    written = f"{path.rstrip('/')}/_rewritten/{uuid.uuid4().hex}"
    as_table_rows(rows, schema).write.parquet(written)
    replace_contents(spark, path, written, schema, note)
    return read_table_at(spark, path, schema)


def ensure_table(spark: SparkSession, path: str, schema: T.StructType = USERS_SCHEMA) -> DataFrame:
    """Create an empty table with ``schema`` at ``path`` unless one exists; return the table.

    Save mode ``ignore`` is CREATE TABLE IF NOT EXISTS: an existing table keeps its rows.
    """
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return read_table_at(spark, path, schema)


def read_table_at(spark: SparkSession, path: str, schema: T.StructType = USERS_SCHEMA) -> DataFrame:
    """Read the table at ``path`` with its declared schema."""
    return spark.read.schema(schema).parquet(*table_folders(spark, path))


def as_table_rows(df: DataFrame, schema: T.StructType = USERS_SCHEMA) -> DataFrame:
    """The table's columns of ``df``, taken by name, in the table's order and types."""
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def append_rows(df: DataFrame, path: str, schema: T.StructType = USERS_SCHEMA) -> None:
    """Append ``df`` to the table at ``path``, columns taken by name in the table's order."""
    as_table_rows(df, schema).write.mode("append").parquet(table_folders(df.sparkSession, path)[-1])

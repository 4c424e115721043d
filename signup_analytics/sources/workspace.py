"""Fresh folders for job output, under the shared folder the cluster names for checkpoints.

Every executor and the driver can reach ``spark.checkpoint.dir``, so intermediate tables
and job output written there survive the loss of any one machine.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; raises when the session names none."""
    root = spark.sparkContext.getCheckpointDir()
    if root is None:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a folder shared by the cluster"
        )
    return root.rstrip("/")


def fresh_location(spark: SparkSession, label: str) -> str:
    """A new, unused folder path below the checkpoint folder, named after ``label``."""
    return f"{checkpoint_root(spark)}/signup-analytics/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet below the checkpoint folder and read back.

    Later steps then read only the columns they need, and see the same rows each time. The
    texts of a large batch take much less room with zstd than with the usual codec.
    """
    path = fresh_location(df.sparkSession, label)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)

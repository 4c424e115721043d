"""Readers for the tables of a data folder: one Parquet dataset per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet``; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_signup_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of landed signup files: file_name, line_no and the four text fields."""
    return read_table(spark, folder, "signup_lines")


def read_signup_files(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of file arrivals: file_name, landed_at, source."""
    return read_table(spark, folder, "signup_files")


def read_stored_users(spark: SparkSession, folder: str) -> DataFrame:
    """The users table as it stands."""
    return read_table(spark, folder, "stored_users")


def read_name_pool(spark: SparkSession, folder: str) -> DataFrame:
    """Name parts for synthetic users, by locale and kind, with draw weights."""
    return read_table(spark, folder, "name_pool")

"""Small behavioural cases of the reports, the purge and the contract on hand-made users.

All users, addresses and domains below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from signup_analytics.operators import contract
from signup_analytics.operators.skew import heavy_keys, key_counts, lookup_join
from signup_analytics.schema import USERS_SCHEMA
from signup_analytics.sources.workspace import stored
from tests.oracle import normalised

D = dt.date


def users(spark, rows):
    return spark.createDataFrame(rows, USERS_SCHEMA)


def batch_of(spark, rows):
    return spark.createDataFrame(
        rows, "file_name string, line_no int, user_id int, name string, email string, signup_date date, domain string"
    )


def test_length_rule_ignores_trailing_spaces_only(spark):
    names = ["a" * 255, "a" * 256, "a" * 255 + "   ", "a" * 255 + "\t", "é" * 128]
    b = batch_of(spark, [("f", i, i, n, f"u{i}@a.com", D(2024, 1, 1), "a.com") for i, n in enumerate(names)])
    flagged = contract.flag_rows(b, users(spark, []))
    got = {r.line_no: r.reasons for r in flagged.collect()}
    assert got == {0: [], 1: ["long_name"], 2: [], 3: ["long_name"], 4: ["long_name"]}
    accepted = {r.user_id: r.name for r in contract.accepted_rows(flagged).collect()}
    assert accepted[2] == "a" * 255


def test_email_uniqueness_is_case_sensitive_and_stored_keys_conflict(spark):
    b = batch_of(spark, [("f", 1, 1, "n", "a@x.com", D(2024, 1, 1), "x.com"),
                         ("f", 2, 2, "n", "A@x.com", D(2024, 1, 1), "x.com"),
                         ("f", 3, 3, "n", "s@x.com", D(2024, 1, 1), "x.com"),
                         ("f", 4, 7, "n", "q@x.com", None, "x.com"),
                         ("f", 5, 7, None, "q@x.com", D(2024, 1, 1), "x.com"),
                         ("f", 6, None, "n", "z@x.com", D(2024, 1, 1), "x.com")])
    stored = users(spark, [(3, "n", "other@x.com", D(2020, 1, 1), "x.com"), (99, "n", "s@x.com", D(2020, 1, 1), "x.com"),
                           (5_000_000_000, "n", "big@x.com", D(2020, 1, 1), "x.com")])
    got = {r.line_no: r.reasons for r in contract.flag_rows(b, stored).collect()}
    assert got[1] == [] and got[2] == []
    assert got[3] == ["stored_email", "stored_user_id"]
    assert got[4] == ["dup_email", "dup_user_id", "null_signup_date"]
    assert got[5] == ["dup_email", "dup_user_id", "null_name"]
    assert got[6] == ["null_user_id"]
    summary = {r.reason: r.rows for r in contract.rejection_summary(contract.flag_rows(b, stored)).collect()}
    assert len(summary) == 11 and summary["dup_email"] == 2 and summary["long_name"] == 0


def test_default_applies_only_to_absent_column(spark):
    b = batch_of(spark, [("f", 1, 1, "n", "a@x.com", None, "x.com")])
    assert contract.apply_default(b, "signup_date", D(2024, 1, 30)).first().signup_date is None
    filled = contract.apply_default(b.drop("signup_date"), "signup_date", D(2024, 1, 30))
    assert filled.first().signup_date == D(2024, 1, 30)


def test_assign_ids_equals_global_row_number(spark):
    rows = [(f"f{i % 7}", (i * 37) % 101) for i in range(300)]
    df = spark.createDataFrame(rows, "file_name string, line_no int").distinct().repartition(5)
    got = {(r.file_name, r.line_no): r.user_id for r in contract.assign_ids(df, ["file_name", "line_no"], 1000).collect()}
    expected = {k: 1000 + i + 1 for i, k in enumerate(sorted(set(rows)))}
    assert got == expected


def test_lookup_join_matches_plain_join_with_a_hot_key(spark):
    big = spark.createDataFrame(
        [("hot", i) for i in range(500)] + [(f"k{i}", i) for i in range(200)] + [(None, i) for i in range(50)],
        "key string, n int",
    )
    lookup = spark.createDataFrame([("hot", "H")] + [(f"k{i}", f"V{i}") for i in range(0, 200, 2)], "key string, v string")
    counts = key_counts(big, "key")
    assert [r.key for r in heavy_keys(counts, "key", heavy_share=0.1).collect()] == ["hot"]
    got = normalised([tuple(r) for r in lookup_join(big, lookup, "key", heavy_share=0.1).collect()])
    want = normalised([tuple(r) for r in big.join(lookup, "key", "left").select("key", "n", "v").collect()])
    assert got == want



def test_lookup_join_with_rows_carried_by_the_lookup(spark):
    big = spark.createDataFrame(
        [("hot", i) for i in range(500)] + [(f"k{i}", i) for i in range(200)] + [(None, i) for i in range(50)],
        "key string, n int",
    )
    counts = key_counts(big, "key")
    lookup = counts.where((F.col("rows") >= 2) | (F.col("key") < "k5")).select(
        "key", "rows", F.concat(F.lit("V"), F.col("key")).alias("v")
    )
    got = normalised([tuple(r) for r in lookup_join(big, lookup, "key", rows_column="rows", heavy_share=0.1).collect()])
    want = normalised([tuple(r) for r in big.join(lookup.drop("rows"), "key", "left").select("key", "n", "v").collect()])
    assert got == want


def test_quarantine_summary_counts_each_reason(spark):
    q = spark.createDataFrame(
        [("f1", 2, ["dup_email", "null_name"]), ("f1", 3, ["dup_email"]), ("f2", 2, ["stored_user_id"])],
        "file_name string, line_no int, reasons array<string>",
    )
    got = sorted(tuple(r) for r in contract.quarantine_summary(q).collect())
    assert got == [("f1", "dup_email", 2), ("f1", "null_name", 1), ("f2", "stored_user_id", 1)]


def test_lookup_join_spreads_a_hot_key_over_shuffle_partitions(spark):
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        big = spark.createDataFrame([("hot", i) for i in range(4000)] + [("cold", i) for i in range(10)], "key string, n int")
        lookup = spark.createDataFrame([("hot", "H"), ("cold", "C")], "key string, v string")
        joined = lookup_join(big, lookup, "key", heavy_share=0.1).withColumn("p", F.spark_partition_id())
        hot_parts = joined.where(F.col("key") == "hot").select("p").distinct().count()
        assert hot_parts > 1
        assert joined.where(F.col("v").isNull()).count() == 0
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


def test_lookup_join_moves_each_key_once(spark):
    big = spark.createDataFrame([("a", 1)], "key string, v int")
    joined = lookup_join(big, spark.createDataFrame([("a", 2)], "key string, w int"), "key")
    assert joined.columns == ["key", "v", "w"] and [tuple(r) for r in joined.collect()] == [("a", 1, 2)]
    moved = joined._jdf.queryExecution().optimizedPlan().child().left().output().toString()
    assert "__lookup_join_key#" in moved and not re.search(r"\bkey#", moved), moved


def test_intermediate_tables_are_stored_with_zstd(spark):
    (path,) = stored(spark.range(1).coalesce(1), "small").inputFiles()
    assert path.endswith(".zstd.parquet")

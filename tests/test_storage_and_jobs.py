"""CSV and table round trips, the generator, and the load jobs on small hand-made input.

All names and addresses below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from signup_analytics.functions import is_valid_email
from signup_analytics.operators.synthetic import FREE_MAIL_HOSTS, generate_users
from signup_analytics.plans.jobs import ContractViolation, ingest, purge_to
from signup_analytics.schema import USERS_SCHEMA
from signup_analytics.sources.folder import read_name_pool
from signup_analytics.sources.tables import append_rows, ensure_table, read_table_at
from tests.oracle import normalised

ODD_USERS = [
    (1, 'Moss, "Ada"', "ada@x.com", dt.date(2024, 1, 1), "x.com"),
    (2, "  padded  ", "b@x.com", dt.date(1969, 12, 31), None),
    (3, "tab\tended\t", "c@x.com", dt.date(2000, 2, 29), "x.com"),
    (4, "Zoé Müller", "d@x.com", dt.date(2024, 6, 30), "X.COM."),
    (5, "O'Brien", "e@x.com", dt.date(2024, 6, 30), ""),
]


def test_create_if_absent_keeps_rows_and_appends_add(spark, scratch):
    path = f"{scratch}/users"
    ensure_table(spark, path)
    df = spark.createDataFrame(ODD_USERS, USERS_SCHEMA)
    append_rows(df.where(F.col("user_id") % 2 == 0), path)
    ensure_table(spark, path)
    append_rows(df.where(F.col("user_id") % 2 == 1), path)
    assert normalised([tuple(r) for r in read_table_at(spark, path).collect()]) == normalised(ODD_USERS)


START = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
END = dt.datetime(2020, 12, 31, 23, 59, 59, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("n", [0, 1, 9, 1000])
def test_generator_invariants(spark, data_root, n):
    pool = read_name_pool(spark, f"{data_root}/sf0.001")
    one = generate_users(spark, pool, n, START, END, locales=("en_US", "fr_FR"), seed=7, num_partitions=1)
    eight = generate_users(spark, pool, n, START, END, locales=("en_US", "fr_FR"), seed=7, num_partitions=8)
    rows = sorted(tuple(r) for r in one.collect())
    assert rows == sorted(tuple(r) for r in eight.collect())
    assert [r[0] for r in rows] == list(range(1, n + 1))
    emails = [r[2] for r in rows]
    assert len(set(emails)) == n and all(e.isascii() and e.split("@")[1] in FREE_MAIL_HOSTS for e in emails)
    assert one.where(~is_valid_email("email")).count() == 0
    for _, _, _, text in rows:
        assert "e" not in text.lower()
        assert START.timestamp() <= float(text) <= END.timestamp()
    pool_values = {r.value for r in pool.select("value").collect()}
    assert all(len(r[1].split(" ")) == 2 and set(r[1].split(" ")) <= pool_values for r in rows)


def raw_lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no int, user_id string, name string, email string, signup_date string")


def test_fail_mode_writes_nothing_and_quarantine_mode_splits(spark, scratch):
    table = f"{scratch}/users"
    ensure_table(spark, table)
    append_rows(spark.createDataFrame([(1, "Old", "old@x.com", dt.date(2020, 1, 1), "x.com")], USERS_SCHEMA), table)
    lines = raw_lines(spark, [
        ("f", 2, "2", "Ann", "ann@x.com", "1704067200.5"),
        ("f", 3, "1", "Dup", "dup@x.com", "1704067200"),
        ("f", 4, "4", None, "nn@x.com", "1704067200"),
        ("f", 5, "5", "Bad", "not-an-email", "1704067200"),
    ])
    with pytest.raises(ContractViolation) as info:
        ingest(spark, lines, table, on_violation="fail")
    assert info.value.reason_rows["stored_user_id"] == 1 and info.value.reason_rows["null_name"] == 1
    assert read_table_at(spark, table).count() == 1

    quarantine = f"{scratch}/quarantine"
    first = ingest(spark, lines, table, on_violation="quarantine", quarantine_path=quarantine)
    assert (first.appended, first.quarantined) == (1, 2)
    assert sorted(r.user_id for r in read_table_at(spark, table).collect()) == [1, 2]
    q = {r.line_no: r.reasons for r in spark.read.parquet(quarantine).collect()}
    assert q == {3: ["stored_user_id"], 4: ["null_name"]}

    second = ingest(spark, lines, table, on_violation="quarantine", quarantine_path=quarantine)
    assert (second.appended, second.quarantined) == (0, 3)
    assert read_table_at(spark, table).count() == 2


def test_purge_writes_to_a_new_folder_and_is_idempotent(spark, scratch):
    table = f"{scratch}/users"
    append_rows(spark.createDataFrame(ODD_USERS, USERS_SCHEMA), table)
    with pytest.raises(ValueError):
        purge_to(spark, table, table)
    kept, deleted = purge_to(spark, table, f"{scratch}/v2")
    assert (kept, deleted) == (1, 4)
    assert purge_to(spark, f"{scratch}/v2", f"{scratch}/v3") == (1, 0)
    assert read_table_at(spark, table).count() == 5

"""Jobs that keep the users table up: upserts, corrections, replays, monthly runs, masks. All people are made up."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import os

import pytest
from pyspark.sql import functions as F
from signup_analytics.operators.masking import keyed_hash, mask_users
from signup_analytics.operators.upsert import table_changes
from signup_analytics.plans import jobs
from signup_analytics.schema import LINES_SCHEMA, QUARANTINE_SCHEMA, USERS_SCHEMA
from signup_analytics.sources.folder import read_name_pool, read_stored_users
from signup_analytics.sources.tables import append_rows, ensure_table, read_table_at

DAY = 1_704_067_200  # 2024-01-01 in UTC


def raw_lines(spark, rows):
    schema = "file_name string, line_no int, user_id string, name string, email string, signup_date string"
    return spark.createDataFrame(rows, schema)


def seeded(spark, path, rows):
    ensure_table(spark, path)
    append_rows(spark.createDataFrame(rows, USERS_SCHEMA), path)
    return path


def users_of(spark, path):
    return sorted(tuple(r) for r in read_table_at(spark, path).collect())


OLD = [
    (3, "Ann", "ann@x.com", dt.date(2020, 1, 1), None),
    (5, "Bo", "bo@x.com", dt.date(2030, 1, 1), "x.com"),
    (6, "Cy", None, dt.date(2020, 1, 1), "x.com"),
]


def test_an_upsert_takes_the_newest_line_and_is_stable(spark, scratch):
    table = seeded(spark, f"{scratch}/users", OLD)
    raw = raw_lines(spark, [
        ("a", 2, None, "Ann A", "ann@x.com", str(DAY)), ("a", 3, "9", "Ann B", "ann@x.com", str(DAY)),
        ("b", 1, "9", "Ann C", "ann@x.com", str(DAY - 1)), ("a", 4, "1", "Bo B", "bo@x.com", str(DAY)),
        ("a", 5, "1", "Zed", "z@x.com", str(DAY)), ("a", 6, "1", "Yan", "Y@x.com", str(DAY)), ("a", 6, "1", "Yan", "Y@x.com", str(DAY)),
        ("a", 7, "1", None, "none@x.com", str(DAY)), ("a", 8, "1", "Q" * 256, "long@x.com", str(DAY)),
    ])
    want = sorted([
        (3, "Ann B", "ann@x.com", dt.date(2024, 1, 1), "x.com"), *OLD[1:],
        (7, "Yan", "Y@x.com", dt.date(2024, 1, 1), "x.com"), (8, "Zed", "z@x.com", dt.date(2024, 1, 1), "x.com"),
    ], key=lambda r: r[0])
    before = read_table_at(spark, table)
    for _ in range(2):
        assert sorted((tuple(r) for r in jobs.merge_into(spark, raw, table).collect()), key=lambda r: r[0]) == want
    changes = {r.user_id: (r.change, r.name) for r in table_changes(before, read_table_at(spark, table)).collect()}
    assert changes == {3: ("update", "Ann B"), 7: ("insert", "Yan"), 8: ("insert", "Zed")}
    back = {r.user_id: (r.change, r.name) for r in table_changes(read_table_at(spark, table), before).collect()}
    assert back == {3: ("update", "Ann"), 7: ("delete", "Yan"), 8: ("delete", "Zed")}


def test_a_purged_copy_never_changes(spark, scratch):
    table = seeded(spark, f"{scratch}/users", [(1, "A", "a@gmail.com", dt.date(2020, 1, 1), "gmail.com")])
    none = raw_lines(spark, [])
    jobs.ingest_report_purge(spark, none, table, f"{scratch}/purged", f"{scratch}/quarantine")
    jobs.ingest(spark, raw_lines(spark, [("f", 2, "3", "C", "c@unlisted.example", str(DAY))]), table)
    assert [r[0] for r in users_of(spark, table)] == [1, 3]
    assert [r[0] for r in users_of(spark, f"{scratch}/purged")] == [1]
    assert jobs.purge_table(spark, table) == (1, 1) and jobs.purge_table(spark, table) == (1, 0)
    assert [r[0] for r in users_of(spark, table)] == [1]


def test_a_correction_replaces_its_file_and_frees_other_lines(spark, scratch):
    table, ledger = seeded(spark, f"{scratch}/users", OLD[:1]), f"{scratch}/ledger"
    first = [
        ("a", 2, "10", "P", "p@x.com", str(DAY)), ("a", 3, "11", "Q", "q@x.com", str(DAY)), ("a", 4, "3", "R", "r@x.com", str(DAY)),
        ("b", 2, "12", "S", "q@x.com", str(DAY)), ("b", 3, "13", "T", "t@x.com", str(DAY)),
    ]
    files = spark.createDataFrame([("a",), ("b",), ("empty",)], "file_name string")

    def load(rows, names=files):
        return jobs.load_deliveries(spark, raw_lines(spark, rows), names, table, ledger)

    assert load(first) == 3 and [r[0] for r in users_of(spark, table)] == [3, 10, 13]
    assert load(list(reversed(first)) + first[:2]) == 0
    only_a = files.where("file_name = 'a'")
    corrected = [("a", 2, "14", "P", "p@x.com", str(DAY)), ("a", 5, "13", "U", "u@x.com", str(DAY))]
    assert load(corrected, only_a) == 1 and load(corrected, only_a) == 0
    # Line b:2 comes in as its address is unique now; b:3 goes, as its id no longer is.
    assert [r[0] for r in users_of(spark, table)] == [3, 12, 14]
    assert load([], only_a) == 1 and [r[0] for r in users_of(spark, table)] == [3, 12, 13]


def test_a_replay_rescues_users_once(spark, scratch):
    table, held = seeded(spark, f"{scratch}/users", OLD[:1]), f"{scratch}/quarantine"
    raw = raw_lines(spark, [
        ("a", 2, "10", "P", "p@x.com", "2024-01-01 10:00:00"), ("a", 3, "11", "Q", "q@x.com", str(DAY)), ("b", 3, "11", "Q2", "q@x.com", str(DAY)),
        ("a", 4, "3", "R", "r@x.com", str(DAY)), ("a", 5, "12", None, "s@x.com", str(DAY)), ("a", 6, "13", "T", "t@x.com", "n/a"),
    ])
    jobs.ingest(spark, raw, table, on_violation="quarantine", quarantine_path=held)
    assert [jobs.replay_quarantine(spark, table, held) for _ in range(2)] == [2, 0]
    assert [r[:2] for r in users_of(spark, table)] == [(3, "Ann"), (10, "P"), (11, "Q")]
    left = {r.line_no: r.reasons for r in read_table_at(spark, held, QUARANTINE_SCHEMA).collect()}
    assert left == {4: ["stored_user_id"], 5: ["null_name"], 6: ["null_signup_date"]}


def test_monthly_runs_go_on_where_they_stopped(spark, scratch, monkeypatch):
    table = seeded(spark, f"{scratch}/users", [(1, "A", "a@gmail.com", dt.date(2020, 1, 1), "gmail.com")])
    landed = [("jan", dt.datetime(2024, 1, 5)), ("feb", dt.datetime(2024, 2, 5)), ("jan", dt.datetime(2024, 3, 5)), ("none", dt.datetime(2024, 2, 6))]
    files = spark.createDataFrame(landed, "file_name string, landed_at timestamp")
    raw = raw_lines(spark, [
        ("jan", 2, "2", "B", "b@other.example", str(DAY)), ("jan", 2, "2", "B", "b@other.example", str(DAY)), ("jan", 3, "1", "C", "c@gmail.com", str(DAY)),
        ("feb", 2, "2", "B", "b@other.example", str(DAY)), ("feb", 3, "4", "D", "d@gmail.com", str(DAY)),
    ])
    purge, purges = jobs.purge_to, []

    def stops_once(*args):
        purges.append(args)
        if len(purges) == 2:
            raise RuntimeError("stopped")
        return purge(*args)

    monkeypatch.setattr(jobs, "purge_to", stops_once)
    with pytest.raises(RuntimeError):
        jobs.monthly_runs(spark, raw, files, table, f"{scratch}/quarantine")
    runs = jobs.monthly_runs(spark, raw, files, table, f"{scratch}/quarantine").orderBy("run_month").collect()
    assert [tuple(r) for r in runs] == [(dt.date(2024, 1, 1), 1, 1, 1, 1, 1), (dt.date(2024, 2, 1), 2, 2, 0, 1, 2)]
    assert len(purges) == 3 and [r[0] for r in users_of(spark, table)] == [1, 4]


def test_masks_hide_people_and_keep_addresses_apart(spark, data_root):
    folder = f"{data_root}/odd"
    pool, users = read_name_pool(spark, folder), read_stored_users(spark, folder)
    odd = [(-1, "N", "@x.com", None, None), (-2, "N", "no-at", None, None), (-3, "N", "a@b@x.com", None, "x.com"), (-4, "N", None, None, None)]
    users = users.unionByName(spark.createDataFrame(odd, USERS_SCHEMA))
    masked = mask_users(users, pool, "s1").withColumnsRenamed({"email": "mask", "name": "alias"})
    rows = masked.join(users, on=["user_id", "signup_date", "domain"]).collect()
    values = {r.value for r in pool.collect()}
    assert masked.count() == users.count()
    assert all(set(r.alias.split(" ")) <= values for r in rows)
    emails = dict({r.email: r["mask"] for r in rows})
    assert len(set(emails.values())) == len(emails) and not set(emails) & set(emails.values())
    by_id = {r.user_id: r["mask"] for r in masked.collect()}
    assert by_id[-1] == "@x.com" and by_id[-2].isalnum() and by_id[-3].endswith("@b@x.com") and by_id[-4] is None
    again, other = ({r.email for r in mask_users(users, pool, s).collect()} for s in ("s1", "s2"))
    assert again == set(by_id.values()) and again & other <= {"@x.com", None}
    found = spark.range(1).select(keyed_hash(F.lit("é@x.com"), "key")).first()[0]
    # The secret is hashed to a key of fixed length first.
    assert found == hmac.new(hashlib.sha256(b"key").digest(), "é@x.com".encode(), "sha256").hexdigest()


def test_a_table_with_its_own_masks_gets_new_ones(spark, data_root):
    pool = read_name_pool(spark, f"{data_root}/odd")
    users = spark.createDataFrame(OLD[:1], USERS_SCHEMA)
    both = users.unionByName(mask_users(users, pool, "s").withColumn("user_id", F.lit(4).cast("bigint")))
    assert not {r.email for r in mask_users(both, pool, "s").collect()} & {r.email for r in both.collect()}


def test_erased_people_do_not_come_back(spark, scratch):
    table = seeded(spark, f"{scratch}/users", [(1, "Ann", "ann@x.com", dt.date(2020, 1, 1), "x.com"), (2, "An", "ANN@x.com.", dt.date(2020, 1, 1), "x.com"), (3, "Bo", None, dt.date(2020, 1, 1), None)])
    rows = [
        ("a", 2, "9", "Kim", " Ann@x.com", str(DAY)), ("a", 3, "1", "Ann", "not-an-email", str(DAY)), ("a", 4, " 1", "Ann", "new@x.com", str(DAY)),
        ("a", 5, "1", "ann", "other@x.com", str(DAY)), ("a", 6, None, "Ann", "null@x.com", str(DAY)), ("b", 2, "7", "Cy", "cy@x.com", str(DAY)),
    ]
    lines, held = f"{scratch}/lines", f"{scratch}/quarantine"
    ensure_table(spark, lines, LINES_SCHEMA)
    ensure_table(spark, held, QUARANTINE_SCHEMA)
    append_rows(raw_lines(spark, rows), lines, LINES_SCHEMA)
    jobs.ingest(spark, read_table_at(spark, lines, LINES_SCHEMA), table, on_violation="quarantine", quarantine_path=held)
    assert {r.line_no for r in read_table_at(spark, held, QUARANTINE_SCHEMA).collect()} == {4, 5, 6}
    # A later request from an id that nobody has changes nothing.
    for asked in ([(1,), (1,), (None,)], [(50,)]):
        jobs.erase_people(spark, spark.createDataFrame(asked, "user_id bigint"), table, lines, held)
        # Line 5 was only rejected because user 1 and line 4 had its id.
        assert [r[:3] for r in users_of(spark, table)] == [(1, "ann", "other@x.com"), (3, "Bo", None), (7, "Cy", "cy@x.com")]
        assert sorted((r.file_name, r.line_no) for r in read_table_at(spark, lines, LINES_SCHEMA).collect()) == [("a", 5), ("a", 6), ("b", 2)]
        assert [r.line_no for r in read_table_at(spark, held, QUARANTINE_SCHEMA).collect()] == [6]

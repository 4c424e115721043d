"""User versions against repeated upserts, and typing slips against brute force. All people are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest

from signup_analytics.operators.cleaning import clean_signups
from signup_analytics.operators.history import user_history
from signup_analytics.operators.upsert import merge_signups
from signup_analytics.schema import USERS_SCHEMA

LINES = "file_name string, line_no int, user_id string, name string, email string, signup_date string"
DAY = 1_704_067_200  # 2024-01-01 in UTC


def one_slip(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) + 1 == len(b):
        return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))
    differ = [i for i in range(len(a)) if a[i] != b[i]] if len(a) == len(b) else []
    if len(differ) == 2:
        i, j = differ
        return j == i + 1 and (a[i], a[j]) == (b[j], b[i])
    return len(differ) == 1


def slips_model(users, sent) -> list[tuple]:
    held = {(n, e) for n, e in users if n is not None and e is not None}
    names: dict = {}
    for name, email in held | {(n, e) for n, e in sent if n is not None}:
        names.setdefault(name, []).append(email)
    return sorted(
        (name, a, b, (name, a) in held, (name, b) in held)
        for name, emails in names.items() for a, b in itertools.combinations(sorted(emails), 2) if one_slip(a, b)
    )


def test_versions_of_users(spark):
    users = spark.createDataFrame([(3, "Ann", "ann@x.com", dt.date(2020, 1, 1), "x.com"), (5, "Bo", "bo@x.com", dt.date(2030, 1, 1), None)], USERS_SCHEMA)
    lines = spark.createDataFrame([
        ("a", 2, None, "Ann A", "ann@x.com", str(DAY)), ("b", 2, None, "Old", "ann@x.com", str(DAY - 9)),
        ("c", 2, None, "Ann", "ann@x.com", str(DAY + 5)), ("a", 3, None, "Bo B", "bo@x.com", str(DAY)),
        ("c", 3, None, "Zed", "z@x.com", str(DAY)), ("b", 3, None, "Zed", "z@x.com", str(DAY)), ("never", 2, None, "No", "no@x.com", str(DAY)),
    ], LINES)
    landed = [("a", 2), ("b", 3), ("c", 4), ("a", 9)]
    files = spark.createDataFrame([(f, dt.datetime(2024, 1, d, 12), "web") for f, d in landed], "file_name string, landed_at timestamp, source string")
    day = [dt.date(2024, 1, d) for d in range(1, 6)]
    new_year = dt.date(2024, 1, 1)
    assert sorted(tuple(r) for r in user_history(users, lines, files).collect()) == [
        (3, 1, "Ann", "ann@x.com", dt.date(2020, 1, 1), "x.com", None, day[1]),
        (3, 2, "Ann A", "ann@x.com", new_year, "x.com", day[1], day[3]),
        (3, 3, "Ann", "ann@x.com", new_year, "x.com", day[3], None),
        (5, 1, "Bo", "bo@x.com", dt.date(2030, 1, 1), None, None, None),
        (6, 1, "Zed", "z@x.com", new_year, "x.com", day[2], None),
    ]
    assert user_history(users.limit(0), lines.limit(0), files).count() == 0

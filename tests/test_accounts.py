"""Conflict cases against a union-find model. Names and addresses are made up."""

from __future__ import annotations

import random

import pytest

from signup_analytics.operators import components
from signup_analytics.operators.accounts import conflict_cases
from signup_analytics.operators.components import connected_components
from signup_analytics.operators.cleaning import clean_signups
from signup_analytics.schema import USERS_SCHEMA


def model(stored: set[tuple], sent: set[tuple]) -> set[tuple]:
    accounts = stored | sent
    parent: dict = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for user_id, email in accounts:
        ends = [root(("id", user_id)), root(("email", email) if email is not None else ("none", user_id))]
        parent[ends[0]] = ends[1]
    cases: dict = {}
    for account in accounts:
        cases.setdefault(root(("id", account[0])), []).append(account)
    return {
        (user_id, email, min(i for i, _ in case), len(case), (user_id, email) in stored)
        for case in cases.values() if len(case) > 1 for user_id, email in case
    }


def lines(spark, rows):
    schema = "file_name string, line_no int, user_id string, name string, email string, signup_date string"
    return spark.createDataFrame([("f", n, i, "N", e, "1704067200") for n, (i, e) in enumerate(rows)], schema)


def test_cases_equal_union_find_with_a_hub_and_chains(spark):
    draw = random.Random(4)
    users = [(i, "N", f"u{i}@x.com", None, None) for i in range(1, 60)] + [(60, "N", None, None, None), (60, "N", "s@x.com", None, None)]
    sent = [(str(1_000 + i), "probe@x.com") for i in range(400)]
    sent += [(str(2_000 + i // 2), f"chain{(i + 1) // 2}@x.com") for i in range(80)]
    sent += [(str(draw.randrange(1, 3_000)), f"u{draw.randrange(1, 300)}@x.com") for _ in range(150)]
    sent += [(None, "probe@x.com"), ("7", "not-an-email"), ("5", "U5@x.com"), ("5", "U5@x.com")]
    found = conflict_cases(spark.createDataFrame(users, USERS_SCHEMA), lines(spark, sent)).collect()
    pairs = {(int(i), e) for i, e in sent if i is not None and "@" in e}
    assert {tuple(r) for r in found} == model({(u[0], u[2]) for u in users}, pairs)
    assert len(found) == len(set(found))


@pytest.mark.parametrize("n", [0, 1, 60])
def test_components_of_a_long_chain(spark, n):
    links = spark.createDataFrame([(i + 1, i) for i in range(n)] + [(100, 101), (7, 7), (3, None)], "a bigint, b bigint")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(1, n + 1)}, 101: 100}


def test_stars_need_no_round(spark, monkeypatch):
    monkeypatch.setattr(components, "_contract", lambda links: pytest.fail("a round over links that are stars"))
    links = spark.createDataFrame([(1, 5), (1, 7), (9, 1), (20, 30)], "a bigint, b bigint")
    assert {r.node: r.component for r in connected_components(links).collect()} == {5: 1, 7: 1, 9: 1, 30: 20}

"""Loads and purges that must neither lose nor double rows. All signups here are made up."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from signup_analytics.operators.synthetic import generate_users
from signup_analytics.plans.jobs import ingest_report_purge
from signup_analytics.sources.folder import read_name_pool

HEADER = "user_id,name,email,signup_date\n"


def _land(root: str, name: str, text: str, at: int | None = None) -> None:
    os.makedirs(root, exist_ok=True)
    with open(f"{root}/{name}", "w", encoding="utf-8") as file:
        file.write(text)
    if at is not None:
        os.utime(f"{root}/{name}", (at, at))


def _line(i: int) -> str:
    return f"{i},Name {i},u{i}@example.com,1700000000\n"


def test_generated_times_before_and_across_1970_lie_in_the_period(spark, data_root):
    pool = read_name_pool(spark, f"{data_root}/sf0.001")
    for start, end in (((1960, 1, 1), (1960, 1, 2)), ((1969, 12, 31), (1970, 1, 2))):
        first, last = (dt.datetime(*day, tzinfo=dt.timezone.utc) for day in (start, end))
        users = generate_users(spark, pool, 200, first, last).select(F.col("signup_date").cast("double")).collect()
        assert all(first.timestamp() <= s <= last.timestamp() for (s,) in users)
    recent = generate_users(spark, pool, 50).select(F.col("signup_date").cast("double")).collect()
    now = dt.datetime.now().timestamp()
    assert all(now - 5.01 * 365.25 * 86_400 < s <= now for (s,) in recent)

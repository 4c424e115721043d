"""JDBC helpers fail cleanly without a reachable database and keep credentials out of errors.

No database is started; the URL names a driver that is not installed.
"""

from __future__ import annotations

import datetime as dt

import pytest

from signup_analytics.schema import USERS_SCHEMA
from signup_analytics.sources.jdbc import append_jdbc, read_jdbc

URL = "jdbc:nosuchdb://db.invalid:5432/signups"
# Made-up credentials for the test.
PROPS = {"user": "loader", "password": "made-up-secret-5d1e", "driver": "org.nosuchdb.Driver"}


def test_append_fails_without_leaking_the_password(spark):
    df = spark.createDataFrame([(1, "Ann", "ann@x.com", dt.date(2024, 1, 1), "x.com")], USERS_SCHEMA)
    with pytest.raises(Exception) as info:
        append_jdbc(df, URL, "users", PROPS, num_partitions=2)
    assert PROPS["password"] not in str(info.value)


def test_partitioned_read_fails_without_leaking_the_password(spark):
    with pytest.raises(Exception) as info:
        read_jdbc(spark, URL, "users", PROPS, lower_bound=1, upper_bound=100, num_partitions=4).count()
    assert PROPS["password"] not in str(info.value)

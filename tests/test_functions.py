"""Edge cases of the column functions, evaluated by Spark on small hand-made rows.

All addresses and values below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from signup_analytics.functions import (
    email_domain,
    epoch_text_to_date,
    is_valid_email,
    lenient_int,
    local_day_of_seconds,
    whole_number,
)

EMAILS = [
    ("ada@gmail.com", True, "gmail.com"),
    ("a+b@mail.ex-1.co.uk", True, "mail.ex-1.co.uk"),
    ("ada@Gmail.COM", True, "Gmail.COM"),
    ("a b@gmail.com ", True, "gmail.com"),
    ("ada@gmail.com\n", True, "gmail.com"),
    ("ada@my_host.com", True, "my"),
    ("ada@_corp.com", True, ""),
    ("ada@münchen.de", True, "m"),
    ("ada@gmail.com.", True, "gmail.com."),
    ("a@...", True, "..."),
    ("ada@localhost", False, "localhost"),
    ("ada@.com", False, ".com"),
    ("ada@com.", False, "com."),
    ("@gmail.com", False, "gmail.com"),
    ("a@b@gmail.com", False, "b"),
    ("ada@@x.example", False, "x.example"),
    ("ada.example.com", False, ""),
    ("", False, ""),
    (None, False, None),
]


def test_email_validity_and_domain(spark):
    df = spark.createDataFrame([(e,) for e, _, _ in EMAILS], "email string")
    got = {r[0]: (r[1], r[2]) for r in df.select("email", is_valid_email("email"), email_domain("email")).collect()}
    for email, valid, domain in EMAILS:
        assert got[email] == (valid, domain), email


NUMBERS = [
    ("1704067200.0", 1704067200, 1704067200, dt.date(2024, 1, 1)),
    ("1704067199.9999999", 1704067199, 1704067199, dt.date(2023, 12, 31)),
    (" 42 ", 42, 42, dt.date(1970, 1, 1)),
    ("+7", 7, 7, dt.date(1970, 1, 1)),
    ("-0.5", 0, 0, dt.date(1970, 1, 1)),
    ("-1.5", -1, -1, dt.date(1969, 12, 31)),
    ("123.0", 123, 123, dt.date(1970, 1, 1)),
    ("2147483648", 2147483648, None, dt.date(2038, 1, 19)),
    ("99999999999", 99999999999, None, dt.date(5138, 11, 16)),
    ("1e9", None, None, None),
    ("1.7e9", None, None, None),
    ("2024-01-01 00:00:00", None, None, None),
    ("abc", None, None, None),
    ("u123", None, None, None),
    ("", None, None, None),
    (None, None, None, None),
    ("1700000000000", 1700000000000, None, None),
    (".5", None, None, None),
    ("99999999999999999999", None, None, None),
]


def test_numeric_text(spark):
    df = spark.createDataFrame([(t,) for t, *_ in NUMBERS], "t string")
    rows = df.select("t", whole_number("t"), lenient_int("t"), epoch_text_to_date("t")).collect()
    got = {r[0]: (r[1], r[2], r[3]) for r in rows}
    for text, seconds, ident, day in NUMBERS:
        assert got[text] == (seconds, ident, day), text


@pytest.mark.parametrize(
    "zone, seconds, expected",
    [
        ("UTC", 1704067200, dt.date(2024, 1, 1)),
        ("America/New_York", 1704067200, dt.date(2023, 12, 31)),
        ("Asia/Tokyo", 1704038400, dt.date(2024, 1, 1)),
        ("America/New_York", 1710054000, dt.date(2024, 3, 10)),
        ("America/New_York", -62135596800, None),
    ],
)
def test_local_day_follows_zone_rules(spark, zone, seconds, expected):
    df = spark.createDataFrame([(seconds,)], "s long")
    assert df.select(local_day_of_seconds("s", zone)).first()[0] == expected


def test_dates_do_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("1704067199.5",), ("1704067200",)], "t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append([r[0] for r in df.select(epoch_text_to_date("t")).collect()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2] == [dt.date(2023, 12, 31), dt.date(2024, 1, 1)]

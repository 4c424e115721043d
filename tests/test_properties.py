"""Property tests: Spark expressions agree with small Python models on generated input."""

from __future__ import annotations

import datetime as dt
import re
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from signup_analytics.functions import email_domain, epoch_text_to_date, is_valid_email, whole_number

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

EMAIL_CHARS = st.sampled_from(list("ab@.-_ Zé\t1"))
emails = st.one_of(st.none(), st.text(EMAIL_CHARS, max_size=12))


def valid_model(email):
    if email is None or email.count("@") != 1:
        return False
    local, host = email.split("@")
    return bool(local) and any(host[:i] and host[i + 1:] for i, ch in enumerate(host) if ch == ".")


def domain_model(email):
    if email is None:
        return None
    m = re.search(r"@([A-Za-z0-9.-]+)", email)
    return m.group(1) if m else ""


@SETTINGS
@given(st.lists(emails, min_size=1, max_size=30))
def test_email_rules_match_model(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "email string")
    for email, valid, domain in df.select("email", is_valid_email("email"), email_domain("email")).collect():
        assert valid == valid_model(email), email
        assert domain == domain_model(email), email


NUM_CHARS = st.sampled_from(list("0123456789.-+ e"))
numbers = st.one_of(st.none(), st.text(NUM_CHARS, max_size=14))


def whole_model(text):
    if text is None:
        return None
    m = re.fullmatch(r"[ \t\n\x0b\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0b\f\r]*", text)
    if not m:
        return None
    value = int(m.group(1))
    return value if -(2**63) <= value < 2**63 else None


@SETTINGS
@given(st.lists(numbers, min_size=1, max_size=30))
def test_numeric_text_matches_model(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    for text, seconds, day in df.select("t", whole_number("t"), epoch_text_to_date("t")).collect():
        expected = whole_model(text)
        assert seconds == expected, text
        if expected is None or not (-62135596800 <= expected <= 253402300799):
            assert day is None
        else:
            assert day == dt.date(1970, 1, 1) + dt.timedelta(days=expected // 86400)


domains = st.one_of(st.none(), st.sampled_from(["gmail.com", "Gmail.com", "yahoo.com", "", "example.com.", "x.org"]))


# Any text without line breaks or the NUL character: quotes, commas, spaces, tabs, accents.
csv_text = st.one_of(st.none(), st.text(st.characters(blacklist_characters="\n\r\x00", blacklist_categories=("Cs",)), max_size=12))

"""Lenient parsing of numeric text and conversion of epoch seconds to calendar dates.

Signup files carry ids and epoch times as text, usually printed as floats
(``1722341758.464929``). The load truncates such text toward zero and turns
everything else into NULL. Going through DOUBLE would accept exponents and can
round ``...199.9999999`` up across midnight, so the integer part is cut out with a
regular expression and cast with ``try_cast``: exact, ANSI-safe and JVM-side.

Dates are computed from whole seconds with integer arithmetic, so the result does
not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from signup_analytics.functions.common import as_column

# Optional white space, optional sign, digits, optionally '.' and digits, optional white space.
NUMERIC_TEXT_PATTERN = r"^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$"

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z: the range of dates kept.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799

SECONDS_PER_DAY = 86400
MICROS_PER_DAY = 86_400_000_000

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def whole_number(text: Column | str) -> Column:
    """Integer part of numeric text as BIGINT, truncated toward zero; NULL for anything else.

    ``' 42 '`` gives 42, ``'+7'`` 7, ``'-0.5'`` 0, ``'-1.5'`` -1. Exponents, ISO dates,
    ``'.5'``, junk, empty text and values outside 64 bits give NULL.
    """
    return F.regexp_extract(as_column(text), NUMERIC_TEXT_PATTERN, 1).try_cast("bigint")


def lenient_int(text: Column | str) -> Column:
    """The 32-bit id the load stores: ``whole_number`` when it fits in INT, else NULL."""
    value = whole_number(text)
    return F.when(value.between(INT32_MIN, INT32_MAX), value.cast("int"))


def utc_day_of_seconds(seconds: Column | str) -> Column:
    """UTC calendar date of whole epoch seconds; NULL outside years 1 to 9999."""
    sec = as_column(seconds)
    day_number = F.floor(sec / SECONDS_PER_DAY).cast("int")
    return F.when(sec.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.date_from_unix_date(day_number))


def local_day_of_seconds(seconds: Column | str, zone: str) -> Column:
    """Calendar date of whole epoch seconds in an IANA zone, with that zone's DST rules.

    ``from_utc_timestamp`` shifts the instant by the zone's offset at that instant; the
    shifted microseconds are then split into days with integer arithmetic, which keeps
    the session time zone out of the result.
    """
    sec = as_column(seconds)
    shifted = F.from_utc_timestamp(F.timestamp_seconds(sec), zone)
    day = F.date_from_unix_date(F.floor(F.unix_micros(shifted) / MICROS_PER_DAY).cast("int"))
    in_range = sec.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    return F.when(in_range & F.year(day).between(1, 9999), day)


def epoch_text_to_date(text: Column | str) -> Column:
    """The load's signup date: UTC date of the epoch-seconds text, NULL when unreadable."""
    return utc_day_of_seconds(whole_number(text))


def utc_day_of_timestamp(ts: Column | str) -> Column:
    """UTC calendar date of a TIMESTAMP, whatever the session time zone."""
    micros = F.unix_micros(as_column(ts))
    return F.date_from_unix_date(F.floor(micros / MICROS_PER_DAY).cast("int"))


def today_utc() -> Column:
    """Today's date in UTC, whatever the session time zone."""
    return utc_day_of_timestamp(F.current_timestamp())

"""Column -> Column expressions used by every job: e-mail checks, lenient numbers, dates."""

from signup_analytics.functions.emails import (
    DOMAIN_PATTERN,
    VALID_EMAIL_PATTERN,
    email_domain,
    is_valid_email,
)
from signup_analytics.functions.numbers import (
    epoch_text_to_date,
    lenient_int,
    local_day_of_seconds,
    today_utc,
    utc_day_of_seconds,
    utc_day_of_timestamp,
    whole_number,
)

__all__ = [
    "DOMAIN_PATTERN",
    "VALID_EMAIL_PATTERN",
    "email_domain",
    "epoch_text_to_date",
    "is_valid_email",
    "lenient_int",
    "local_day_of_seconds",
    "today_utc",
    "utc_day_of_seconds",
    "utc_day_of_timestamp",
    "whole_number",
]

"""Column expressions for e-mail addresses.

Both are built-in regular-expression functions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from signup_analytics.functions.common import as_column

# The load's validity rule: exactly one '@', at least one character before it, and after
# it a '.' with at least one non-'@' character on each side. No trimming, no case folding.
VALID_EMAIL_PATTERN = r"^[^@]+@[^@]+\.[^@]+$"

# The stored domain: the run of ASCII letters, digits, '.' and '-' right after the first
# '@' that is immediately followed by one of them.
DOMAIN_PATTERN = r"@([A-Za-z0-9.-]+)"


def is_valid_email(email: Column | str) -> Column:
    """True when the address passes the load's filter; NULL gives false, never NULL."""
    return F.coalesce(as_column(email).rlike(VALID_EMAIL_PATTERN), F.lit(False))


def email_domain(email: Column | str) -> Column:
    """Host part as the load stores it: case kept, '' when there is none, NULL only for NULL."""
    return F.regexp_extract(as_column(email), DOMAIN_PATTERN, 1)

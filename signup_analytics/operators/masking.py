"""A users table for development and tests: no real name or address, but the same reports.

What stands before the ``@`` becomes a keyed hash of the whole address (HMAC with SHA-256 in
built-in expressions), so equal addresses stay equal and different ones different, and
only the secret leads from an address to its mask. Keys derived from the secret are part
of the query plan; treat plans and event logs of such a run as confidential.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signup_analytics.operators.synthetic import with_names
from signup_analytics.schema import USERS_COLUMNS


def keyed_hash(text: Column, secret: str) -> Column:
    """HMAC-SHA-256 of ``text`` under ``secret``, as 64 hexadecimal digits."""
    key = hashlib.sha256(secret.encode()).digest().ljust(64, b"\0")
    inner, outer = (F.unhex(F.lit(bytes(b ^ pad for b in key).hex())) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)


def masked_email(email: Column, secret: str) -> Column:
    """``email`` with a keyed hash before the first ``@``, unless nothing stands there."""
    name = F.substring_index(email, "@", 1)
    return F.when(name == "", email).otherwise(F.concat(keyed_hash(email, secret), F.substr(email, F.char_length(name) + 1)))


def mask_users(users: DataFrame, name_pool: DataFrame, secret: str, locales: Sequence[str] = ("en_US",)) -> DataFrame:
    """The users table with names drawn from the pool and masked addresses; the rest unchanged.

    No masked address equals a stored one: should that ever happen, as in a table that holds
    a masked copy of itself, all addresses are hashed anew under a changed key.
    """
    turn = 0
    while True:
        key = secret if not turn else f"{secret}\0{turn}"
        renamed = users.select(masked_email(F.col("email"), key).alias("masked"), "email").where("masked != email")
        stored_emails = users.select(F.col("email").alias("masked"))
        if renamed.select("masked").join(stored_emails, on="masked", how="left_semi").isEmpty():
            break
        turn += 1
    seed = int.from_bytes(hashlib.sha256(f"names\0{secret}".encode()).digest()[:4])
    named = with_names(users.withColumn("email", masked_email(F.col("email"), key)), name_pool, locales, seed)
    return named.withColumn("name", F.concat_ws(" ", "first", "last")).select(*USERS_COLUMNS)

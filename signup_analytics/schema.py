"""Schemas of the tables the jobs read and write, and the users-table contract."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The four text columns of a landed signup CSV file, in the header order the sender writes.
RAW_COLUMNS = ("user_id", "name", "email", "signup_date")

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

USERS_COLUMNS = ("user_id", "name", "email", "signup_date", "domain")

USERS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("email", T.StringType(), True),
        T.StructField("signup_date", T.DateType(), True),
        T.StructField("domain", T.StringType(), True),
    ]
)

# Landed lines as they are archived: where each came from, and its fields as text.
LINES_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType(), True), T.StructField("line_no", T.IntegerType(), True), *RAW_SCHEMA.fields]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("raw_user_id", T.StringType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("email", T.StringType(), True),
        T.StructField("raw_signup_date", T.StringType(), True),
        T.StructField("reasons", T.ArrayType(T.StringType()), True),
    ]
)


@dataclass(frozen=True)
class TableContract:
    """Rules a batch must satisfy before it may be appended to a table.

    Spark's Parquet tables enforce none of these, so the jobs check them as data-quality
    operators before any row is written.
    """

    not_null: tuple[str, ...]
    max_length: dict[str, int] = field(default_factory=dict)
    unique: tuple[str, ...] = ()
    defaults: tuple[str, ...] = ()


# The users table: user_id primary key, name NOT NULL VARCHAR(255), email UNIQUE NOT NULL
# VARCHAR(320), signup_date NOT NULL DEFAULT today, domain nullable VARCHAR(255).
USERS_CONTRACT = TableContract(
    not_null=("user_id", "name", "email", "signup_date"),
    max_length={"name": 255, "email": 320, "domain": 255},
    unique=("user_id", "email"),
    defaults=("signup_date",),
)

# Domains the retention purge keeps (case-sensitive); rows with a NULL domain are kept too.
DEFAULT_ALLOWED_DOMAINS = ("gmail.com", "yahoo.com", "example.com")

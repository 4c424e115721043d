"""Load jobs: clean a batch of signup lines, check the users-table contract, append.

The contract is checked before anything is written. The flagged batch is stored as Parquet
below the session's checkpoint folder first, so the check, the quarantine write and the
append all see the same rows, and none of them re-reads the table being appended to.

``on_violation="fail"`` raises and writes nothing when any row breaks the contract, as a
constrained database table would reject the load. ``"quarantine"`` appends the rows that
pass and writes the others, with their reasons, to a quarantine table.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from signup_analytics.functions import utc_day_of_timestamp
from signup_analytics.operators import contract, reports, retention
from signup_analytics.operators import quarantine as quarantined
from signup_analytics.operators.cleaning import clean_signups
from signup_analytics.operators.deliveries import (
    DELIVERIES_SCHEMA,
    LEDGER_SCHEMA,
    fingerprints,
    of_files,
    replace_deliveries,
)
from signup_analytics.operators.erasure import people_to_erase, without_people
from signup_analytics.operators.mailboxes import one_per_mailbox
from signup_analytics.operators.skew import lookup_join
from signup_analytics.operators.synthetic import generate_users
from signup_analytics.operators.upsert import merge_signups, table_changes
from signup_analytics.schema import DEFAULT_ALLOWED_DOMAINS, LINES_SCHEMA, QUARANTINE_SCHEMA, USERS_CONTRACT, USERS_SCHEMA
from signup_analytics.sources import workspace
from signup_analytics.sources.csv_files import read_landed_csv, write_csv
from signup_analytics.sources.key_index import KeyIndex
from signup_analytics.sources.tables import (
    append_rows,
    as_table_rows,
    contents_log,
    ensure_table,
    read_table_at,
    replace_contents,
    rewrite_table,
    table_folders,
)


class ContractViolation(Exception):
    """A batch broke the users-table contract and nothing was written."""

    def __init__(self, reason_rows: dict[str, int]):
        self.reason_rows = reason_rows
        broken = ", ".join(f"{r} ({n} rows)" for r, n in sorted(reason_rows.items()) if n)
        super().__init__(f"load rejected, rules violated: {broken}")


@dataclass
class LoadResult:
    """What a load did: rows appended and quarantined, and rows per violation reason."""

    appended: int
    quarantined: int
    reason_rows: dict[str, int] = field(default_factory=dict)


def _quarantine_rows(flagged: DataFrame) -> DataFrame:
    cols = []
    for f in QUARANTINE_SCHEMA.fields:
        if f.name in flagged.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return contract.violations(flagged).select(*cols)


def flag_batch(
    spark: SparkSession, raw: DataFrame, stored: DataFrame, key_index: KeyIndex | None = None
) -> DataFrame:
    """Clean ``raw`` lines and flag them against ``stored``, or the table's index of keys.

    The cleaned batch is stored before flagging: the per-key counts read only its key columns,
    and nothing parses the raw lines again. The flagged result is stored too, so the check, the
    quarantine write and the append see the same rows and never re-read the target table.
    """
    batch = workspace.stored(clean_signups(raw, keep_raw=True), "clean-batch")
    known = stored if key_index is None else key_index.near(batch)
    return workspace.stored(contract.flag_rows(batch, known, USERS_CONTRACT), "flagged-batch")


def _reason_counts(flagged: DataFrame) -> tuple[int, int, dict[str, int]]:
    vocab = contract.reason_vocabulary(USERS_CONTRACT)
    row = flagged.agg(
        F.count_if(F.size("reasons") == 0).alias("__good"),
        F.count_if(F.size("reasons") > 0).alias("__bad"),
        *[F.count_if(F.array_contains("reasons", r)).alias(r) for r in vocab],
    ).first()
    return row["__good"], row["__bad"], {r: row[r] for r in vocab}


def load_flagged(
    spark: SparkSession,
    flagged: DataFrame,
    table_path: str,
    *,
    on_violation: str = "fail",
    quarantine_path: str | None = None,
    quarantine_mode: str = "append",
) -> LoadResult:
    """Write an already flagged batch: raise, or quarantine the violations and append the rest."""
    if on_violation not in ("fail", "quarantine"):
        raise ValueError("on_violation must be 'fail' or 'quarantine'")
    if on_violation == "quarantine" and quarantine_path is None:
        raise ValueError("quarantine mode needs a quarantine_path")
    good, bad, reason_rows = _reason_counts(flagged)
    if bad and on_violation == "fail":
        raise ContractViolation(reason_rows)
    if bad:
        rows = _quarantine_rows(flagged)
        if quarantine_mode == "append":
            append_rows(rows, quarantine_path, QUARANTINE_SCHEMA)
        else:
            rows.write.mode(quarantine_mode).parquet(quarantine_path)
    if good:
        append_rows(contract.accepted_rows(flagged, USERS_CONTRACT), table_path)
    return LoadResult(appended=good, quarantined=bad, reason_rows=reason_rows)


def ingest(
    spark: SparkSession,
    raw: DataFrame,
    table_path: str,
    *,
    on_violation: str = "fail",
    quarantine_path: str | None = None,
    key_index: KeyIndex | None = None,
) -> LoadResult:
    """Load raw signup lines into the users table at ``table_path``.

    ``raw`` holds the four text fields (and, optionally, ``file_name`` and ``line_no``).
    The table is created if absent. Returns the counts; raises ``ContractViolation`` in
    fail mode when any row breaks the contract, before writing anything. With ``key_index``,
    a small batch reads only the stored keys near its own.
    """
    stored = ensure_table(spark, table_path)
    flagged = flag_batch(spark, raw, stored, key_index)
    return load_flagged(
        spark, flagged, table_path, on_violation=on_violation, quarantine_path=quarantine_path
    )


@dataclass
class RunResult:
    """The entry-point run: the load, the reports on the loaded table, and the purge."""

    load: LoadResult
    reports: dict[str, list[Row]]
    deleted: int
    kept: int
    final_path: str


def purge_to(
    spark: SparkSession,
    table_path: str,
    new_path: str,
    allowed=DEFAULT_ALLOWED_DOMAINS,
) -> tuple[int, int]:
    """Write the survivors of the allow-list purge of ``table_path`` to ``new_path``.

    Returns ``(kept, deleted)``. An existing ``new_path`` is refused, and the table being read
    stays as it is; ``replace_contents`` can then make the new folder its contents.
    """
    if new_path.rstrip("/") == table_path.rstrip("/"):
        raise ValueError("the purged table must be written to a new folder")
    users = read_table_at(spark, table_path)
    counts = retention.purge_counts(users, allowed).first()
    survivors, _ = retention.purge_domains(users, allowed)
    as_table_rows(survivors).write.mode("errorifexists").parquet(new_path)
    return counts["kept"], counts["deleted"]


def purge_table(spark: SparkSession, table_path: str, allowed=DEFAULT_ALLOWED_DOMAINS) -> tuple[int, int]:
    """Purge the users table by the allow-list: its survivors become its contents.

    Returns ``(kept, deleted)``.
    """
    survivors = f"{table_path.rstrip('/')}/_purged/{uuid.uuid4().hex}"
    counts = purge_to(spark, table_path, survivors, allowed)
    replace_contents(spark, table_path, survivors)
    return counts


def merge_into(spark: SparkSession, raw: DataFrame, table_path: str) -> DataFrame:
    """Upsert raw signup lines into the users table (see ``operators.upsert``); returns the table."""
    users = ensure_table(spark, table_path)
    return rewrite_table(spark, table_path, merge_signups(users, raw))


def replay_quarantine(spark: SparkSession, table_path: str, quarantine_path: str) -> int:
    """Append quarantined users that pass a second look (see ``operators.quarantine``).

    Their lines leave the quarantine, the others stay with their current reasons. Returns how
    many users were appended; a second run appends none.
    """
    quarantine = read_table_at(spark, quarantine_path, QUARANTINE_SCHEMA)
    rescued, left = quarantined.replay(quarantine, read_table_at(spark, table_path))
    rescued, left = workspace.stored(rescued, "rescued"), workspace.stored(left, "quarantine")
    append_rows(rescued, table_path)
    rewrite_table(spark, quarantine_path, left, QUARANTINE_SCHEMA)
    return rescued.count()


def normalize_users(spark: SparkSession, table_path: str, merged_path: str) -> DataFrame:
    """Bring the users table to one user per mailbox; returns the users with their ``merged_ids``.

    ``merged_path`` gets a row per id given up: ``merged_id`` and the ``user_id`` that remains.
    """
    users = workspace.stored(one_per_mailbox(read_table_at(spark, table_path)), "mailboxes")
    users.select(F.explode("merged_ids").alias("merged_id"), "user_id").write.parquet(merged_path)
    rewrite_table(spark, table_path, users)
    return users


def erase_people(spark: SparkSession, requests: DataFrame, table_path: str, lines_path: str, quarantine_path: str) -> LoadResult:
    """Erase the users in ``requests`` so that loading the landed lines again does not bring them back.

    They and all who share their mailbox leave the users table, the archived lines at
    ``lines_path`` and the quarantine. The remaining lines are then loaded again, since some
    were only rejected for lines or users now gone; these leave the quarantine. The users
    table changes last, so a job that stopped can be run again. Once it has finished, an erased
    id may belong to someone else. Earlier states of the three tables stay in their folders,
    for their owner to delete.
    """
    users = read_table_at(spark, table_path)
    people = workspace.stored(people_to_erase(users, requests), "people-to-erase")
    archive = read_table_at(spark, lines_path, LINES_SCHEMA)
    lines = rewrite_table(spark, lines_path, without_people(archive, people), LINES_SCHEMA)

    branch, rejected_path = (workspace.fresh_location(spark, name) for name in ("remaining-users", "rejected"))
    as_table_rows(users.join(people, on="user_id", how="left_anti")).write.parquet(branch)
    ensure_table(spark, rejected_path, QUARANTINE_SCHEMA)
    load = ingest(spark, lines, branch, on_violation="quarantine", quarantine_path=rejected_path)

    place = ["file_name", "line_no"]
    passed = lines.select(*place).join(read_table_at(spark, rejected_path, QUARANTINE_SCHEMA), on=place, how="left_anti")
    quarantine = without_people(read_table_at(spark, quarantine_path, QUARANTINE_SCHEMA), people, "raw_user_id")
    rewrite_table(spark, quarantine_path, quarantine.join(passed, on=place, how="left_anti"), QUARANTINE_SCHEMA)
    replace_contents(spark, table_path, branch)
    return load


def monthly_runs(
    spark: SparkSession, raw: DataFrame, files: DataFrame, table_path: str, quarantine_path: str, allowed=DEFAULT_ALLOWED_DOMAINS
) -> DataFrame:
    """Load, report and purge month by month, each run on the table the last one left.

    A run loads the files that first landed in its UTC month. Returns one row per run with
    its counts. A run works on a branch of the users table and takes effect in one step
    together with its counts, so a job that stops can be started again: finished months are
    skipped, and an unfinished one begins anew.
    """
    month = F.trunc(utc_day_of_timestamp(F.min("landed_at")), "month").alias("run_month")
    landed = workspace.stored(files.groupBy("file_name").agg(month), "landing-months")
    lines_path = workspace.fresh_location(spark, "lines-by-month")
    lines = raw.dropDuplicates(["file_name", "line_no"])
    lookup_join(lines, landed, "file_name").where("run_month is not null").write.partitionBy("run_month").parquet(lines_path)
    by_month = spark.read.schema(lines.schema.add("run_month", "date")).parquet(lines_path)
    done = {json.loads(r["note"])["run_month"] for r in contents_log(spark, table_path).where("note is not null").collect()}
    ensure_table(spark, table_path)
    for row in landed.groupBy("run_month").count().orderBy("run_month").collect():
        first = row["run_month"]
        if first.isoformat() in done:
            continue
        branch, survivors = (workspace.fresh_location(spark, name) for name in ("run", "survivors"))
        replace_contents(spark, branch, table_folders(spark, table_path))
        held = f"{quarantine_path.rstrip('/')}/{first.isoformat()}-{uuid.uuid4().hex}"
        load = ingest(spark, by_month.where(F.col("run_month") == first).drop("run_month"), branch, on_violation="quarantine", quarantine_path=held)
        last = (first + dt.timedelta(days=31)).replace(day=1) - dt.timedelta(days=1)
        reported = report(read_table_at(spark, branch), last)
        kept, deleted = purge_to(spark, branch, survivors, allowed)
        run = {
            "run_month": first.isoformat(), "files": row["count"], "appended": load.appended, "quarantined": load.quarantined,
            "deleted": deleted, "users_after": kept, "quarantine": held, "reports": reported,
        }
        replace_contents(spark, table_path, survivors, note=json.dumps(run, default=str))
    counts = "run_month date, files bigint, appended bigint, quarantined bigint, deleted bigint, users_after bigint"
    return contents_log(spark, table_path).where("note is not null").select(F.from_json("note", counts).alias("run")).select("run.*")


def rehearse(
    spark: SparkSession, name_pool: DataFrame, n: int, folder: str, as_of: dt.datetime | None = None,
    locales=("en_US",), seed: int = 0, allowed=DEFAULT_ALLOWED_DOMAINS,
) -> DataFrame:
    """The whole workflow on ``n`` synthetic users, in a new ``folder``: generate, load, report, purge.

    Users sign up in the five years up to ``as_of`` (default now). They are written as CSV and
    loaded into a new table, which must reject nobody. Returns the users as loaded and
    whether the purge ``kept`` them. The same arguments give the same rows.
    """
    as_of = as_of or dt.datetime.now(dt.timezone.utc)
    data, table = f"{folder.rstrip('/')}/csv", f"{folder.rstrip('/')}/users"
    write_csv(generate_users(spark, name_pool, n, end=as_of, locales=locales, seed=seed), data)
    ingest(spark, read_landed_csv(spark, data), table, on_violation="fail")
    loaded = read_table_at(spark, table)
    report(loaded, as_of.astimezone(dt.timezone.utc).date())
    purge_table(spark, table, allowed)
    left = read_table_at(spark, table).select("user_id", F.lit(True).alias("kept"))
    return loaded.join(left, on="user_id", how="left").select(*loaded.columns, F.coalesce("kept", F.lit(False)).alias("kept"))


def export_changes(spark: SparkSession, before: DataFrame, after: DataFrame, path: str) -> DataFrame:
    """Write what changed between two states of the users table as JSON files; returns the changes.

    Applying them to a copy of ``before`` by ``user_id`` gives ``after``. Each row is one line;
    nulls are written out, so that they differ from missing fields.
    """
    changes = table_changes(as_table_rows(before), as_table_rows(after))
    changes.write.option("ignoreNullFields", "false").json(path)
    return spark.read.schema(changes.schema).json(path)


def load_deliveries(spark: SparkSession, raw: DataFrame, files: DataFrame, table_path: str, ledger_path: str) -> int:
    """Load landed files; one that was loaded before is replaced if its content has changed.

    ``files`` names the files delivered, also those without a line. The users table ends as if
    every file had held only its last delivery. ``ledger_path`` keeps the lines in force with
    the reasons against them, and the content of each file. Returns how many files were new
    or changed; an identical delivery changes nothing.
    """
    lines_path, known_path = (f"{ledger_path.rstrip('/')}/{name}" for name in ("lines", "deliveries"))
    _finish_deliveries(spark, table_path, lines_path, known_path)
    deliveries_schema, ledger_schema = (T.StructType.fromDDL(d) for d in (DELIVERIES_SCHEMA, LEDGER_SCHEMA))
    users = ensure_table(spark, table_path)
    ledger = ensure_table(spark, lines_path, ledger_schema)
    known = ensure_table(spark, known_path, deliveries_schema)
    lines = raw.dropDuplicates(["file_name", "line_no"])
    seen = fingerprints(lines, files)
    changed = workspace.stored(seen.join(known, on=["file_name", "fingerprint"], how="left_anti"), "changed-files")
    count = changed.count()
    if count:
        new_users, new_ledger = replace_deliveries(users, ledger, of_files(lines, changed)[0], changed)
        others = known.join(changed.select("file_name"), on="file_name", how="left_anti")
        written = {name: workspace.fresh_location(spark, name) for name in ("users", "deliveries")}
        as_table_rows(new_users).write.parquet(written["users"])
        as_table_rows(others.unionByName(changed), deliveries_schema).write.parquet(written["deliveries"])
        # The ledger's entry decides: the other tables follow it, if need be in the next run.
        rewrite_table(spark, lines_path, new_ledger, ledger_schema, note=json.dumps(written))
        _finish_deliveries(spark, table_path, lines_path, known_path)
    return count


def _finish_deliveries(spark: SparkSession, table_path: str, lines_path: str, known_path: str) -> None:
    """Bring users and deliveries to the state that the ledger's last entry names, once."""
    latest = contents_log(spark, lines_path).orderBy(F.desc("version")).first()
    if latest is None:
        return
    written = json.loads(latest["note"])
    targets = ((table_path, "users", USERS_SCHEMA), (known_path, "deliveries", T.StructType.fromDDL(DELIVERIES_SCHEMA)))
    for path, name, schema in targets:
        if contents_log(spark, path).where(F.array_contains("folders", written[name])).isEmpty():
            replace_contents(spark, path, written[name], schema)


def report(users: DataFrame, as_of: dt.date | str | None = None) -> dict[str, list[Row]]:
    """The four reports of a run, at most ten rows each."""
    return {
        "signups_per_day": reports.signups_per_day(users, limit=10).collect(),
        "distinct_domains": reports.distinct_domains(users, limit=10).collect(),
        "recent_signups": reports.recent_signups(users, as_of=as_of, limit=10).collect(),
        "users_in_top_domain": reports.users_in_top_domain(users, limit=10).collect(),
    }


def ingest_report_purge(
    spark: SparkSession,
    raw: DataFrame,
    table_path: str,
    purged_path: str,
    quarantine_path: str,
    as_of: dt.date | str | None = None,
    allowed=DEFAULT_ALLOWED_DOMAINS,
) -> RunResult:
    """Quarantine load, the four reports on the loaded table, then the allow-list purge.

    The survivors are written to a new folder below ``purged_path`` and become the contents of
    the users table, and of ``purged_path`` read as a table. The same call can so be repeated:
    each run works on what the last one left. Later loads do not change ``purged_path``.

    A failed load raises before any report or purge runs. Reports are at most ten rows
    each and are collected before the purge, so they describe the table as loaded.
    """
    load = ingest(spark, raw, table_path, on_violation="quarantine", quarantine_path=quarantine_path)
    report_rows = report(read_table_at(spark, table_path), as_of)
    survivors = f"{purged_path.rstrip('/')}/{uuid.uuid4().hex}"
    kept, deleted = purge_to(spark, table_path, survivors, allowed)
    for table in (purged_path, table_path):
        replace_contents(spark, table, survivors)
    return RunResult(load=load, reports=report_rows, deleted=deleted, kept=kept, final_path=survivors)

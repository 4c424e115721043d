"""Command line for the jobs: ``python -m signup_analytics <command> ...``, or
``spark-submit --py-files signup_analytics.zip signup_analytics/__main__.py <command> ...``.

Commands:

* ``load`` reads landed CSV files and appends them to the users table (fail or quarantine).
* ``run`` is the scheduled run: quarantine load, four reports, allow-list purge of the users table.
* ``generate`` writes synthetic users as a CSV data set.
* ``stream-load`` loads every file now in the landing folder, one file per micro-batch.

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster settings (and
``spark.checkpoint.dir``, which must name a shared folder) come from ``spark-submit``.
Credentials are never taken on the command line.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json

from pyspark.sql import SparkSession

from signup_analytics.operators.synthetic import generate_users
from signup_analytics.plans import jobs
from signup_analytics.sources.csv_files import files_missing_columns, read_landed_csv, write_csv
from signup_analytics.sources.key_index import KeyIndex
from signup_analytics.streaming.ingest import run_stream_ingest


def _instant(text: str) -> dt.datetime:
    value = dt.datetime.fromisoformat(text)
    return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="signup_analytics", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)

    load = sub.add_parser("load", help="append landed CSV files to the users table")
    load.add_argument("--landing", required=True, help="folder of landed CSV files")
    load.add_argument("--table", required=True, help="users table folder (created if absent)")
    load.add_argument("--on-violation", choices=["fail", "quarantine"], default="fail")
    load.add_argument("--quarantine", help="quarantine table folder (quarantine mode)")
    load.add_argument("--key-index", help="index of the table's keys, made by index-keys")

    index = sub.add_parser("index-keys", help="bring the index of the users table's keys up to date")
    index.add_argument("--table", required=True, help="users table folder")
    index.add_argument("--key-index", required=True, help="folder of the index (created if absent)")

    run = sub.add_parser("run", help="quarantine load, reports, then the allow-list purge")
    run.add_argument("--landing", required=True)
    run.add_argument("--table", required=True)
    run.add_argument("--quarantine", required=True)
    run.add_argument("--purged-table", required=True, help="folder that gets a new purged version per run")
    run.add_argument("--as-of", help="report date (default: today, UTC)")
    run.add_argument("--allow", nargs="+", default=None, help="domains the purge keeps")

    gen = sub.add_parser("generate", help="write synthetic users as CSV")
    gen.add_argument("--name-pool", required=True, help="Parquet name pool")
    gen.add_argument("--out", required=True)
    gen.add_argument("-n", type=int, required=True)
    gen.add_argument("--start", type=_instant, help="ISO instant, UTC if no zone (default: five years before --end)")
    gen.add_argument("--end", type=_instant, help="default: now")
    gen.add_argument("--locale", nargs="+", default=["en_US"])
    gen.add_argument("--seed", type=int, default=0)
    gen.add_argument("--overwrite", action="store_true")

    stream = sub.add_parser("stream-load", help="load the landing folder as a stream, then stop")
    stream.add_argument("--landing", required=True)
    stream.add_argument("--table", required=True)
    stream.add_argument("--quarantine", required=True)
    stream.add_argument("--state", required=True, help="folder for stream progress")
    stream.add_argument("--files-per-batch", type=int, help="most files loaded together; all by default")
    return parser


def _require_headers(spark: SparkSession, landing: str) -> None:
    """Refuse to load when a landed file's header lacks a column; name up to ten such files."""
    bad = files_missing_columns(spark, landing).limit(10).collect()
    if bad:
        listed = "; ".join(f"{r.file_name} lacks {', '.join(r.missing)}" for r in bad)
        raise ValueError(f"landed files with incomplete headers, nothing loaded: {listed}")


def main(argv: list[str] | None = None) -> dict:
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"signup-analytics-{args.command}").getOrCreate()
    if args.command in ("load", "run"):
        _require_headers(spark, args.landing)
    if args.command == "load":
        result = jobs.ingest(
            spark,
            read_landed_csv(spark, args.landing),
            args.table,
            on_violation=args.on_violation,
            quarantine_path=args.quarantine,
            key_index=KeyIndex(args.table, args.key_index) if args.key_index else None,
        )
        summary = {"appended": result.appended, "quarantined": result.quarantined, "reasons": result.reason_rows}
    elif args.command == "run":
        kwargs = {"allowed": tuple(args.allow)} if args.allow else {}
        result = jobs.ingest_report_purge(
            spark,
            read_landed_csv(spark, args.landing),
            args.table,
            purged_path=args.purged_table,
            quarantine_path=args.quarantine,
            as_of=args.as_of,
            **kwargs,
        )
        summary = {
            "appended": result.load.appended,
            "quarantined": result.load.quarantined,
            "reports": {k: [r.asDict() for r in v] for k, v in result.reports.items()},
            "kept": result.kept,
            "deleted": result.deleted,
            "table": result.final_path,
        }
    elif args.command == "index-keys":
        summary = {"new_files": KeyIndex(args.table, args.key_index).refresh(spark)}
    elif args.command == "generate":
        pool = spark.read.parquet(args.name_pool)
        users = generate_users(spark, pool, args.n, args.start, args.end, args.locale, args.seed)
        write_csv(users, args.out, overwrite=args.overwrite)
        summary = {"written": args.n, "out": args.out}
    else:
        run_stream_ingest(spark, args.landing, args.table, args.quarantine, args.state, args.files_per_batch)
        summary = {"table": args.table}
    print(json.dumps(summary, default=str))
    return summary


if __name__ == "__main__":
    main()

"""Command-line interface with one subcommand per job, for use by a scheduler. Results are printed as JSON lines."""

from __future__ import annotations

import json
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from hearthfeed.audit.integrity import count_constraint_violations
from hearthfeed.catalog import discover_queries
from hearthfeed.dashboard.refresh import refresh_dashboard
from hearthfeed.defaults import PROVIDER
from hearthfeed.functions.addresses import AddressRule
from hearthfeed.functions.times import as_utc
from hearthfeed.ingest.admission import Gate
from hearthfeed.ingest.merge import LISTING_TABLES
from hearthfeed.plans import migration
from hearthfeed.plans.compaction import compact_tables
from hearthfeed.plans.cycle import run_cycle
from hearthfeed.plans.ingest import (
    INGESTED_TABLES,
    backfill_snapshots,
    ingest_deliveries,
)
from hearthfeed.plans.repair import repair_store
from hearthfeed.plans.retention import enforce_payload_budget, run_retention
from hearthfeed.plans.spool import ingest_spool
from hearthfeed.retention.rules import RetentionPolicy
from hearthfeed.schema.tables import DELIVERIES, SNAPSHOTS, STORED_TABLES
from hearthfeed.session import build_session
from hearthfeed.sources import jdbc
from hearthfeed.sources.json_lines import read_json_lines
from hearthfeed.sources.landed import read_table, stream_in_batches
from hearthfeed.sources.store import Store
from hearthfeed.sources.views import fetch_listings, run_sql
from hearthfeed.streaming.service import full_service


def init(spark: SparkSession, args: Namespace) -> dict:
    """Initialize a store from the four landed tables without copying them."""
    return {
        "version": Store.from_landed(spark, args.store, args.data, STORED_TABLES)
        .snapshot()
        .version
    }


def ingest(spark: SparkSession, args: Namespace) -> dict:
    """Append landed deliveries to the event log and upsert their listings."""
    store = Store(spark, args.store)
    admission_filter = Gate(address_rule=args.allow)
    if args.format == "spool":
        status_counts = (
            ingest_spool(store, args.data, admission_filter, args.provider)
            .groupBy("status")
            .count()
            .collect()
        )
        return {
            "version": store.snapshot().version,
            "files": dict(sorted(status_counts)),
        }
    if args.format == "json-lines":
        deliveries = read_json_lines(spark, args.data).quarantine(
            f"{store.root}/_quarantine"
        )
    else:
        deliveries = read_table(spark, args.data, DELIVERIES)
    return {
        "version": ingest_deliveries(
            store, deliveries, admission_filter, args.provider, args.batch_rows
        ).version
    }


def backfill(spark: SparkSession, args: Namespace) -> dict:
    """Merge landed listing snapshots week by week; resumes after an interruption."""
    snapshots = read_table(spark, args.data, SNAPSHOTS)
    return {
        "version": backfill_snapshots(
            Store(spark, args.store), snapshots, args.provider
        ).version
    }


def follow(spark: SparkSession, args: Namespace) -> dict:
    """Ingest deliveries as a stream, applying retention as it runs."""
    store = Store(spark, args.store)
    deliveries = stream_in_batches(spark, args.data, DELIVERIES)
    job = full_service(
        deliveries, Gate(address_rule=args.allow), args.policy, args.provider
    )
    job.start(store, args.every).awaitTermination()
    return {"version": store.snapshot().version}


def retain(spark: SparkSession, args: Namespace) -> DataFrame:
    """Delete listings and events by age and row count."""
    return run_retention(Store(spark, args.store), args.now, args.policy)


def trim_payloads(spark: SparkSession, args: Namespace) -> dict:
    """Clear the oldest payloads until the event log fits its byte budget."""
    return {"cleared": enforce_payload_budget(Store(spark, args.store), args.policy)}


def cycle(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest, then run all retention steps; resumes when rerun with the same --now."""
    deliveries = read_table(spark, args.data, DELIVERIES)
    admission_filter = Gate(address_rule=args.allow)
    return run_cycle(
        Store(spark, args.store),
        deliveries,
        args.now,
        admission_filter,
        args.policy,
        args.provider,
    )


def refresh(spark: SparkSession, args: Namespace) -> dict:
    """Refresh all dashboard cards."""
    cards = refresh_dashboard(
        Store(spark, args.store).snapshot(), Store(spark, args.dashboard), args.now
    )
    return {"cards": list(cards)}


def check(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the store's constraint violations."""
    snapshot = Store(spark, args.store).snapshot()
    return count_constraint_violations(
        {table: snapshot.read(table) for table in STORED_TABLES}
    )


def repair(spark: SparkSession, args: Namespace) -> DataFrame:
    """Quarantine rows that violate a constraint, and replay logged listing versions that were never applied."""
    report = repair_store(Store(spark, args.store), args.provider)
    return report.selectExpr(
        "zeroifnull(sum(quarantined)) AS quarantined", "count_if(replayed) AS replayed"
    )


def migrate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add columns to the listing tables and backfill them from the payloads retained in the event log."""
    state = migration.migrate(Store(spark, args.store), args.migration, args.refill)
    return (
        state.read(args.migration.outcomes).groupBy("status").count().orderBy("status")
    )


def compact(spark: SparkSession, args: Namespace) -> dict:
    """Compact the event log's small files and bucket the landed listing tables."""
    return {
        "version": compact_tables(Store(spark, args.store), INGESTED_TABLES).version
    }


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run SQL on the store's tables."""
    return run_sql(Store(spark, args.store).snapshot(), args.text, dict(args.param))


def show(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fetch listings by id, with their images and price points."""
    return fetch_listings(
        Store(spark, args.store).snapshot(),
        spark.sql("SELECT explode(?) AS id", [args.ids]),
    )


def publish(spark: SparkSession, args: Namespace) -> dict:
    """Publish the four tables over JDBC, authenticating with HEARTHFEED_JDBC_USER and HEARTHFEED_JDBC_PASSWORD."""
    credentials = {
        name: os.environ.get(f"HEARTHFEED_JDBC_{name.upper()}")
        for name in ("user", "password")
    }
    snapshot = Store(spark, args.store).snapshot()
    jdbc.publish(
        snapshot,
        jdbc.Database(
            args.url, {name: value for name, value in credentials.items() if value}
        ),
    )
    return {"version": snapshot.version}


def unused(spark: SparkSession, args: Namespace) -> dict:
    """List the data directories that recent commits no longer reference."""
    return {"folders": Store(spark, args.store).unused_folders(args.keep_commits)}


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a built-in query on a directory of landed tables."""
    query_kwargs = {"root": args.root} if args.root else {}
    return discover_queries()[args.name](spark, args.data, **query_kwargs)


def _utc_time(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def _new_column(text: str) -> migration.NewColumn:
    table_name, column_name, ddl, field = text.split(":")
    (table,) = (table for table in LISTING_TABLES if table.name == table_name)
    return migration.NewColumn(table, column_name, ddl, field)


def _positive(text: str) -> int:
    if int(text) < 1:
        raise ValueError(text)
    return int(text)


_ARGUMENTS = {
    "--store": {"required": True, "help": "root folder of the store"},
    "--data": {"required": True, "help": "folder of the landed input"},
    "--format": {"choices": ("parquet", "json-lines", "spool"), "default": "parquet"},
    "--batch-rows": {
        "type": _positive,
        "help": "deliveries to parse at a time (default 200,000 a core)",
    },
    "--allow": {
        "type": AddressRule.parse,
        "help": "the one address or CIDR block to admit",
    },
    "--provider": {
        "default": PROVIDER,
        "help": "the sender's name in the listing table",
    },
    "--every": {
        "help": "an interval such as '1 minute'; without it, catch up and stop"
    },
    "--now": {
        "type": _utc_time,
        "required": True,
        "help": "ISO time, in UTC unless it has an offset",
    },
    "--listing-days": {
        "type": int,
        "help": "days since last seen (default 7, 0 is off)",
    },
    "--event-hours": {
        "type": int,
        "help": "hours since received (default 24, 0 is off)",
    },
    "--max-listings": {"type": int, "help": "row cap for listings (default 0, off)"},
    "--max-events": {
        "type": int,
        "help": "row cap for unreferenced events (default 0, off)",
    },
    "--marker-days": {
        "type": int,
        "help": "days that a deleted listing's old versions stay out (default 0, for ever)",
    },
    "--payload-bytes": {"type": int, "help": "budget for all payloads (default 8 GiB)"},
    "--name": {
        "required": True,
        "help": "the name under which the store records the migration",
    },
    "--add": {
        "type": _new_column,
        "action": "append",
        "required": True,
        "metavar": "TABLE:COLUMN:TYPE:FIELD",
    },
    "--refill": {
        "action": "store_true",
        "help": "fill the columns again, from the events logged since",
    },
    "--dashboard": {"required": True, "help": "root folder of the cards"},
    "--url": {"required": True, "help": "JDBC URL"},
    "--keep-commits": {"type": int, "default": 100},
    "--param": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("NAME", "VALUE"),
    },
    "--output": {
        "help": "write the result to this new Parquet folder instead of printing it"
    },
    "--root": {
        "help": "the store that a job resumes on, or that a dashboard card reads"
    },
    "ids": {"nargs": "+", "type": str.lower, "metavar": "id"},
    "text": {"help": "SQL, with :name for parameters"},
    "name": {
        "choices": list(discover_queries()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
}
_INGEST_ARGS = ("--store", "--data", "--allow", "--provider")
_RETENTION_ARGS = (
    "--listing-days",
    "--event-hours",
    "--max-listings",
    "--max-events",
    "--marker-days",
)
_COMMANDS: dict[
    Callable[[SparkSession, Namespace], DataFrame | dict], tuple[str, ...]
] = {
    init: ("--store", "--data"),
    ingest: (*_INGEST_ARGS, "--format", "--batch-rows"),
    backfill: ("--store", "--data", "--provider"),
    follow: (*_INGEST_ARGS, "--every", *_RETENTION_ARGS, "--payload-bytes"),
    retain: ("--store", "--now", *_RETENTION_ARGS),
    trim_payloads: ("--store", "--payload-bytes"),
    cycle: (*_INGEST_ARGS, "--now", *_RETENTION_ARGS, "--payload-bytes"),
    refresh: ("--store", "--dashboard", "--now"),
    check: ("--store",),
    repair: ("--store", "--provider"),
    migrate: ("--store", "--name", "--add", "--refill"),
    compact: ("--store",),
    sql: ("text", "--store", "--param", "--output"),
    show: ("ids", "--store"),
    publish: ("--store", "--url"),
    unused: ("--store", "--keep-commits"),
    query: ("name", "--data", "--root", "--output"),
}


def parse_arguments(argv: Sequence[str] | None) -> Namespace:
    """Parse and validate all arguments before starting a session or reading any data."""
    parser = ArgumentParser(prog="hearthfeed", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arguments in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler, output=None)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])

    args = parser.parse_args(argv)
    if (
        args.run is query
        and args.root
        and "root" not in signature(discover_queries()[args.name]).parameters
    ):
        parser.error(f"{args.name} keeps no store, so it takes no --root")
    retention_limits = {
        field.name: getattr(args, field.name, None) for field in fields(RetentionPolicy)
    }
    try:
        args.policy = RetentionPolicy(
            **{
                name: value
                for name, value in retention_limits.items()
                if value is not None
            }
        )
        if args.run is migrate:
            args.migration = migration.Migration(args.name, tuple(args.add))
    except ValueError as exc:
        parser.error(str(exc))
    return args


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and print or write its result."""
    args = parse_arguments(argv)
    result = args.run(SparkSession.getActiveSession() or build_session(), args)
    if isinstance(result, dict):
        print(json.dumps(result))
    elif args.output:
        result.write.parquet(args.output)
    else:
        for line in result.toJSON().toLocalIterator():
            print(line)
    return 0

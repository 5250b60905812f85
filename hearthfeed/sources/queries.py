"""Predefined source and sink queries over a directory of landed tables."""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from hearthfeed.ingest.admission import Gate
from hearthfeed.ingest.bodies import apply_to_parsed_bodies
from hearthfeed.ingest.classify import classify, to_log_rows, outcome
from hearthfeed.ingest.feeds import EXPORTS, NOTIFICATIONS
from hearthfeed.operators.rows import spread, union_by_name
from hearthfeed.schema.tables import DELIVERIES, EVENTS, SPOOL_FILES, STORED_TABLES
from hearthfeed.sources.body_files import files_to_deliveries
from hearthfeed.sources.json_lines import count_delivery_copies
from hearthfeed.sources.landed import read_table
from hearthfeed.sources.periods import repartition_by_period
from hearthfeed.sources.store import open_working_store
from hearthfeed.sources.views import LISTING_DETAIL_SQL, run_sql
from hearthfeed.workspace import materialize


def source_notifications(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the envelope, body hash and copy count of each admitted notification awaiting ingestion."""
    return count_delivery_copies(
        Gate((NOTIFICATIONS,)).admit(read_table(spark, sf_dir, DELIVERIES))
    )


def source_exports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the envelope, body hash and copy count of each admitted export awaiting ingestion."""
    return count_delivery_copies(
        Gate((EXPORTS,)).admit(read_table(spark, sf_dir, DELIVERIES))
    )


def source_body_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append spooled body files to the event log and return each file's outcome."""
    deliveries = files_to_deliveries(read_table(spark, sf_dir, SPOOL_FILES))
    txn = open_working_store(spark).begin()

    def append_events(parsed_df: DataFrame) -> None:
        txn.append(
            EVENTS, repartition_by_period(to_log_rows(classify(parsed_df)), EVENTS)
        )

    apply_to_parsed_bodies(spread(deliveries), append_events)
    events_df = (
        txn.commit()
        .read(EVENTS)
        .join(deliveries.selectExpr("delivery_id AS id", "file_name", "repaired"), "id")
    )
    return events_df.select(
        "file_name", "event_type", "received_at", "repaired", "body_sha256", outcome()
    )


def table_scan(
    spark: SparkSession, sf_dir: str, listing_id: str | None = None
) -> DataFrame:
    """Query the four stored tables for all listings, or just `listing_id`, with event, cover image and latest price."""
    return run_sql(
        open_working_store(spark, sf_dir, STORED_TABLES).snapshot(),
        LISTING_DETAIL_SQL,
        {"listing_id": listing_id},
    )

"""Entry points for the streaming jobs: each processes all available rows of a landed table and returns its output.

Output, state and checkpoint are kept in the store at `root`, which defaults to a new store. Rerunning with
the same `root` resumes from the checkpoint and processes only the files that have landed since.
A backlog is processed in micro-batches of bounded size, and its rows may be out of order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthfeed.defaults import SENDER_NETWORK
from hearthfeed.functions.addresses import AddressRule
from hearthfeed.ingest.admission import Gate
from hearthfeed.ingest.classify import outcome
from hearthfeed.ingest.merge import LISTING_TABLES, listings_with_child_counts
from hearthfeed.operators.rows import count_table_rows
from hearthfeed.schema.tables import (
    DELIVERIES,
    EVENTS,
    LISTINGS,
    SNAPSHOTS,
    STORED_TABLES,
)
from hearthfeed.sources.landed import stream_in_batches
from hearthfeed.sources.store import open_working_store
from hearthfeed.streaming import (
    alerts,
    expiry,
    ingest,
    retries,
    service,
    summary,
    traffic,
)


def stream_event_log(
    spark: SparkSession,
    sf_dir: str,
    address_rule: str = SENDER_NETWORK,
    root: str | None = None,
) -> DataFrame:
    """Filter the delivery stream with an IP address rule, classify it, and return the event log."""
    job = ingest.event_log(
        stream_in_batches(spark, sf_dir, DELIVERIES),
        Gate(address_rule=AddressRule.parse(address_rule)),
    )
    event_log = job.catch_up(open_working_store(spark, root=root)).read(EVENTS)
    return event_log.select(
        "id",
        "event_type",
        "received_at",
        "request_ip",
        "body_sha256",
        outcome(),
        F.isnotnull("payload").alias("has_payload"),
    )


def stream_listing_state(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Apply the delivery stream and return the stored listings with their child row counts."""
    job = ingest.listing_state(stream_in_batches(spark, sf_dir, DELIVERIES))
    return listings_with_child_counts(
        job.catch_up(open_working_store(spark, sf_dir, LISTING_TABLES, root))
    ).select(
        "id",
        "notification_type",
        "last_webhook_event_id",
        "last_received_at",
        "property_id",
        "status_current",
        "meta_last_modified_at",
        "transaction_price_current",
        "images",
        "price_points",
    )


def stream_full_service(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest the delivery stream with event-time retention and return each stored table's row count."""
    job = service.full_service(stream_in_batches(spark, sf_dir, DELIVERIES))
    snapshot = job.catch_up(open_working_store(spark, sf_dir, STORED_TABLES, root))
    return count_table_rows(
        {table.name: snapshot.read(table) for table in STORED_TABLES}
    )


def stream_events_per_minute(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Return event counts per minute over the whole event log."""
    job = traffic.minute_counts(stream_in_batches(spark, sf_dir, EVENTS))
    return job.catch_up(open_working_store(spark, root=root)).read(
        traffic.MINUTE_COUNTS
    )


def stream_error_rate(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Return each feed's invalid event rate over a 15-minute sliding window."""
    job = traffic.error_rates(stream_in_batches(spark, sf_dir, EVENTS))
    return job.catch_up(open_working_store(spark, root=root)).read(traffic.ERROR_RATES)


def stream_sender_sessions(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Return the activity sessions of each sender IP address."""
    job = traffic.sender_sessions(stream_in_batches(spark, sf_dir, EVENTS))
    return job.catch_up(open_working_store(spark, root=root)).read(traffic.SESSIONS)


def stream_live_dashboard(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Return listing counts and average prices by transaction type, department and status."""
    job = summary.market_summary(stream_in_batches(spark, sf_dir, SNAPSHOTS))
    totals = job.catch_up(open_working_store(spark, root=root)).read(
        summary.MARKET_SUMMARY
    )
    return totals.select(*summary.GROUP_COLUMNS, "classifieds", "avg_price")


def stream_first_deliveries(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Return the admitted deliveries, excluding retries."""
    job = retries.first_deliveries(stream_in_batches(spark, sf_dir, DELIVERIES))
    return job.catch_up(open_working_store(spark, root=root)).read(
        retries.FIRST_DELIVERIES
    )


def stream_price_alerts(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Return the snapshots in which a listing's price drops."""
    job = alerts.price_alerts(stream_in_batches(spark, sf_dir, SNAPSHOTS))
    return job.catch_up(open_working_store(spark, sf_dir, [LISTINGS], root)).read(
        alerts.PRICE_ALERTS
    )


def stream_state_with_retention(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Return each listing's lifecycle under upserts and hourly expiry, through the sweep after the last snapshot."""
    store = open_working_store(spark, root=root)
    expiry.expiring_state(stream_in_batches(spark, sf_dir, SNAPSHOTS)).catch_up(store)
    return expiry.summarize_listing_lifecycles(expiry.close_last_hour(store))

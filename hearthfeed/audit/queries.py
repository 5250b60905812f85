"""Built-in audit queries over a directory of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthfeed.audit.differences import (
    listing_changes,
    reconcile_exports,
    find_unapplied_events,
)
from hearthfeed.audit.feed_health import find_duplicate_bodies, find_feed_gaps
from hearthfeed.audit.integrity import count_constraint_violations
from hearthfeed.audit.schema_drift import profile_payload_fields
from hearthfeed.schema.tables import DELIVERIES, EVENTS, LISTINGS, STORED_TABLES
from hearthfeed.sources.landed import read_table
from hearthfeed.workspace import new_output_path, write_table


def integrity_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the violations of each of the store's twelve constraints."""
    return count_constraint_violations(
        {table: read_table(spark, sf_dir, table) for table in STORED_TABLES}
    )


def listing_change_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a change feed for downstream consumers: the listings the deliveries insert or update, and the changed columns."""
    changes = listing_changes(
        read_table(spark, sf_dir, DELIVERIES), read_table(spark, sf_dir, LISTINGS)
    )
    return write_table(changes, new_output_path(spark, "listing-changes"))


def log_replay_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find valid logged events that were never applied to the listings table."""
    return find_unapplied_events(
        read_table(spark, sf_dir, EVENTS), read_table(spark, sf_dir, LISTINGS)
    )


def export_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile the bulk exports with the store, classifying each listing as new, missing, different or matching."""
    return reconcile_exports(
        read_table(spark, sf_dir, DELIVERIES), read_table(spark, sf_dir, LISTINGS)
    )


def redelivered_bodies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find bodies that appear more than once in the event log."""
    return find_duplicate_bodies(read_table(spark, sf_dir, EVENTS))


def feed_outages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find periods of more than five minutes in which a feed delivered no events."""
    return find_feed_gaps(read_table(spark, sf_dir, EVENTS))


def payload_schema_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each JSON path and type in the delivered bodies: counts, first and last seen, and whether it is in the ingest schema."""
    return profile_payload_fields(read_table(spark, sf_dir, DELIVERIES))

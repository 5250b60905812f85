"""Predefined queries that run individual retention rules against a directory of landed tables."""

from __future__ import annotations

import math
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthfeed.defaults import AS_OF
from hearthfeed.operators.rows import union_by_name
from hearthfeed.retention.planning import simulate_ttl_policies, forecast_payload_usage
from hearthfeed.retention.rules import (
    RetentionPolicy,
    filter_children_by_listings,
    evaluate_event_retention,
    evaluate_listing_retention,
)
from hearthfeed.schema.tables import DELIVERIES, EVENTS, IMAGES, LISTINGS, PRICE_POINTS
from hearthfeed.sources.landed import read_table
from hearthfeed.sources.store import open_working_store
from hearthfeed.workspace import new_output_path, run_concurrently, write_table


def retention_listing_ttl(
    spark: SparkSession, sf_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Classify each listing as kept or expired using only the default TTL."""
    return evaluate_listing_retention(
        read_table(spark, sf_dir, LISTINGS), now, RetentionPolicy()
    ).fates


def retention_listing_cap(
    spark: SparkSession, sf_dir: str, now: datetime = AS_OF, cap: int | None = None
) -> DataFrame:
    """Apply the TTL, then a row cap (default: a third of the table), and return each listing's retention status."""
    listings = read_table(spark, sf_dir, LISTINGS)
    policy = RetentionPolicy(
        max_listings=math.ceil(listings.count() / 3) if cap is None else cap
    )
    result = evaluate_listing_retention(listings, now, policy)
    write_table(result.survivors, new_output_path(spark, "kept-listings"))
    return result.fates


def retention_event_ttl(
    spark: SparkSession, sf_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Classify each event as referenced, kept or expired using only the default TTL."""
    events, listings = (
        read_table(spark, sf_dir, table) for table in (EVENTS, LISTINGS)
    )
    return evaluate_event_retention(events, listings, now, RetentionPolicy()).fates


def retention_event_cap(
    spark: SparkSession, sf_dir: str, now: datetime = AS_OF, cap: int | None = None
) -> DataFrame:
    """Apply the TTL and a row cap (default: 1/30 of the log) to unreferenced events; return every event's status."""
    events, listings = (
        read_table(spark, sf_dir, table) for table in (EVENTS, LISTINGS)
    )
    policy = RetentionPolicy(
        max_events=math.ceil(events.count() / 30) if cap is None else cap
    )
    result = evaluate_event_retention(events, listings, now, policy)
    write_table(result.survivors, new_output_path(spark, "kept-events"))
    return result.fates


def retention_cascade(
    spark: SparkSession, sf_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Cascade-delete the child rows of expired and missing listings; return before and after counts per listing."""
    result = evaluate_listing_retention(
        read_table(spark, sf_dir, LISTINGS), now, RetentionPolicy()
    )
    child_tables = {"images": IMAGES, "price_points": PRICE_POINTS}
    store = open_working_store(spark, sf_dir, child_tables.values())
    before, txn = store.snapshot(), store.begin()
    retained = {
        table: filter_children_by_listings(before.read(table), result.survivors)
        for table in child_tables.values()
    }
    run_concurrently(
        spark, *(partial(txn.replace, table, df) for table, df in retained.items())
    )
    snapshots = {"before": before, "after": txn.commit()}

    dfs_by_metric = {
        f"{name}_{stage}": snapshots[stage].read(table)
        for name, table in child_tables.items()
        for stage in snapshots
    }
    combined = union_by_name(
        df.selectExpr("classified_id", f"true AS {metric}")
        for metric, df in dfs_by_metric.items()
    )
    counts = combined.groupBy("classified_id").agg(
        *(F.count(metric).alias(metric) for metric in dfs_by_metric)
    )
    with_parent = counts.join(
        result.fates.withColumnRenamed("id", "classified_id"), "classified_id", "left"
    )
    return with_parent.selectExpr(
        "classified_id", "coalesce(fate, 'missing') AS parent", *dfs_by_metric
    )


def payload_bytes_total(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the payload bytes stored in the event log and the bytes that pending deliveries would add."""
    return forecast_payload_usage(
        read_table(spark, sf_dir, EVENTS), read_table(spark, sf_dir, DELIVERIES)
    )


def retention_what_if(
    spark: SparkSession, sf_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Simulate retention for 16 combinations of listing TTL and event TTL."""
    listings, events = (
        read_table(spark, sf_dir, table) for table in (LISTINGS, EVENTS)
    )
    return simulate_ttl_policies(
        listings, events, now, listing_days=(0, 1, 3, 7), event_hours=(0, 6, 24, 72)
    )

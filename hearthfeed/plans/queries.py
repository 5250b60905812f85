"""Preconfigured entry points that run the batch jobs on a folder of landed tables.

Each uses the store at `root` (a new one by default) and reads its result back from the tables it wrote.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthfeed.defaults import AS_OF, CYCLE_END
from hearthfeed.ingest.admission import Gate
from hearthfeed.ingest.classify import error_kind, outcome
from hearthfeed.ingest.feeds import (
    EXPORTS,
    LISTING_FEEDS,
    NOTIFICATIONS,
    PUBLISHER_UPDATES,
)
from hearthfeed.ingest.merge import listings_with_child_counts
from hearthfeed.operators.skew import join_skewed
from hearthfeed.plans.cycle import run_cycle
from hearthfeed.plans.ingest import (
    backfill_snapshots,
    build_export_report,
    ingest_deliveries,
    log_deliveries,
)
from hearthfeed.plans.migration import Migration, NewColumn, migrate
from hearthfeed.plans.repair import repair_store
from hearthfeed.plans.retention import enforce_payload_budget, run_retention
from hearthfeed.retention.rules import RetentionPolicy, payload_size, get_payload_sizes
from hearthfeed.schema.tables import (
    ARRIVALS,
    DELIVERIES,
    EVENTS,
    LISTINGS,
    PRICE_POINTS,
    SNAPSHOTS,
    STORED_TABLES,
)
from hearthfeed.sources.landed import read_table
from hearthfeed.sources.store import open_working_store
from hearthfeed.workspace import materialize

log = logging.getLogger(__name__)


def ingest_notifications(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest the notification feed into an empty store and return the resulting listings."""
    snapshot = ingest_deliveries(
        open_working_store(spark, root=root),
        read_table(spark, sf_dir, DELIVERIES),
        Gate((NOTIFICATIONS,)),
    )
    return listings_with_child_counts(snapshot).select(
        "id",
        "notification_type",
        "last_webhook_event_id",
        "last_received_at",
        "property_id",
        "title",
        "status_current",
        "meta_last_seen_at",
        "transaction_price_current",
        "images",
        "price_points",
    )


def ingest_exports(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest the export feed into an empty store and report the outcome of each export."""
    snapshot = ingest_deliveries(
        open_working_store(spark, root=root),
        read_table(spark, sf_dir, DELIVERIES),
        Gate((EXPORTS,)),
    )
    return build_export_report(snapshot)


def event_log_append(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Append every admitted delivery to the event log and return the updated log."""
    snapshot = log_deliveries(
        open_working_store(spark, sf_dir, [EVENTS], root),
        read_table(spark, sf_dir, DELIVERIES),
    )
    return snapshot.read(EVENTS).select(
        "id",
        "event_type",
        "received_at",
        "request_ip",
        "body_sha256",
        F.isnotnull("payload").alias("has_payload"),
        error_kind().alias("error_kind"),
        "error",
    )


def custom_feed(spark: SparkSession, sf_dir: str, root: str | None = None) -> DataFrame:
    """Write both listing feeds and a third feed with a custom validator to one event log, and return it."""
    admission_filter = Gate((*LISTING_FEEDS, PUBLISHER_UPDATES))
    snapshot = log_deliveries(
        open_working_store(spark, root=root),
        read_table(spark, sf_dir, DELIVERIES),
        admission_filter,
    )
    return snapshot.read(EVENTS).select("id", "event_type", "body_sha256", outcome())


def listing_upsert(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert the snapshots into the listings week by week, labeling each row inserted, updated or untouched."""
    store = open_working_store(spark, sf_dir, [LISTINGS], root)
    existing_df = read_table(spark, sf_dir, LISTINGS).selectExpr(
        "id", "true AS was_stored"
    )
    merged_snapshot = backfill_snapshots(
        store, read_table(spark, sf_dir, SNAPSHOTS), tables=[LISTINGS]
    )
    upserted_df = merged_snapshot.read(ARRIVALS).join(existing_df, "id", "left")
    origins_df = upserted_df.selectExpr(
        "id", "if(was_stored, 'updated', 'inserted') AS origin"
    )
    return merged_snapshot.join_by_key(LISTINGS, origins_df, "left").selectExpr(
        "id",
        "coalesce(origin, 'untouched') AS origin",
        "notification_type",
        "last_webhook_event_id",
        "last_received_at",
        "property_id",
        "title",
        "status_current",
        "meta_last_modified_at",
        "transaction_price_current",
        "energy_dpe_label",
    )


def retention_report(
    spark: SparkSession,
    sf_dir: str,
    now: datetime = AS_OF,
    policy: RetentionPolicy = RetentionPolicy(),
    root: str | None = None,
) -> DataFrame:
    """Run the hourly retention job on the stored tables and return the deleted and retained row counts."""
    return run_retention(
        open_working_store(spark, sf_dir, STORED_TABLES, root), now, policy
    )


def retention_payload_budget(
    spark: SparkSession, sf_dir: str, budget: int | None = None, root: str | None = None
) -> DataFrame:
    """Enforce a byte budget on the log (half its size by default) and return each payload's size before and after."""
    store = open_working_store(spark, sf_dir, [EVENTS], root)
    sizes_df = materialize(get_payload_sizes(store.snapshot().read(EVENTS)))
    if budget is None:
        budget = max(1, sizes_df.selectExpr("zeroifnull(sum(bytes))").first()[0] // 2)
    cleared_count = enforce_payload_budget(
        store, RetentionPolicy(payload_bytes=budget), sizes_df
    )
    log.info("cleared %d payloads to fit %d bytes", cleared_count, budget)

    events_df = store.snapshot().read(EVENTS).withColumn("bytes_after", payload_size())
    return events_df.join(
        sizes_df.selectExpr("id", "bytes AS bytes_before"), "id", "left"
    ).selectExpr(
        "id",
        "received_at",
        "body_sha256",
        "bytes_before",
        "bytes_after",
        "bytes_before IS NOT NULL AND bytes_after IS NULL AS cleared",
    )


def store_repair(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Quarantine rows that violate a constraint, replay missing or stale listings from the log, and report per listing."""
    return repair_store(open_working_store(spark, sf_dir, STORED_TABLES, root))


def schema_backfill(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Backfill listing export ids and price point entry ids, and return both tables' rows with the new values."""
    export_id = NewColumn(LISTINGS, "export_id", "string", "$.exportId")
    migration = Migration(
        "sender_ids", (export_id, NewColumn(PRICE_POINTS, "entry_id", "string", "id"))
    )
    snapshot = migrate(
        open_working_store(spark, sf_dir, [EVENTS, LISTINGS, PRICE_POINTS], root),
        migration,
    )
    columns_by_table = {
        LISTINGS: ("id", F.lit(None), "transaction_price_current", "export_id"),
        PRICE_POINTS: ("classified_id", "timestamp", "value", "entry_id"),
    }
    listings_df, price_points_df = (
        snapshot.read(table).select(F.lit(table.name), *columns)
        for table, columns in columns_by_table.items()
    )
    combined_df = listings_df.union(price_points_df).toDF(
        "table_name", "listing_id", "timestamp", "price", "new_value"
    )
    outcomes_df = snapshot.read(migration.outcomes).withColumnRenamed(
        "id", "listing_id"
    )
    joined_df = join_skewed(
        combined_df, outcomes_df, ["listing_id"], "left", spread_by=["timestamp"]
    )
    return joined_df.selectExpr(
        *combined_df.columns, "coalesce(status, 'no_listing') AS status"
    )


def service_cycle(
    spark: SparkSession, sf_dir: str, now: datetime = CYCLE_END, root: str | None = None
) -> DataFrame:
    """Ingest both feeds into the stored tables, run retention, and return each table's row count per stage."""
    return run_cycle(
        open_working_store(spark, sf_dir, STORED_TABLES, root),
        read_table(spark, sf_dir, DELIVERIES),
        now,
    )

"""Retention jobs: delete rows by age and row count, and evict payloads by size."""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import nullcontext
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthfeed.functions.times import (
    DAY,
    HOUR,
    as_utc,
    date_from_micros,
    epoch_hour,
    micros,
)
from hearthfeed.operators.rows import count_table_rows
from hearthfeed.retention.rules import (
    RetentionPolicy,
    is_expired,
    get_payload_sizes,
    build_payload_eviction_filter,
    evaluate_event_retention,
    evaluate_listing_retention,
)
from hearthfeed.schema.tables import (
    ARRIVALS,
    EVENTS,
    EXPORT_SIZES,
    IMAGES,
    LISTINGS,
    PRICE_POINTS,
    REJECTS,
    Table,
)
from hearthfeed.sources.store import Transaction, Store
from hearthfeed.workspace import run_concurrently, staged

_RETAINED_COUNT_TABLES = {
    "kept_classifieds": LISTINGS,
    "kept_images": IMAGES,
    "kept_price_points": PRICE_POINTS,
    "kept_webhook_events": EVENTS,
}


def run_retention(
    store: Store, now: datetime, policy: RetentionPolicy = RetentionPolicy()
) -> DataFrame:
    """Apply the age and row count limits to all tables in one commit, and return a single row of counts."""
    draft = store.begin()
    num_deleted_listings, num_deleted_events = stage_retention(draft, now, policy)
    snapshot = draft.commit()
    retained_counts_df = count_table_rows(
        {name: snapshot.read(table) for name, table in _RETAINED_COUNT_TABLES.items()}
    )
    return retained_counts_df.selectExpr(
        f"{num_deleted_listings}L AS deleted_classifieds",
        f"{num_deleted_events}L AS deleted_webhook_events",
        *_RETAINED_COUNT_TABLES,
    )


def stage_retention(
    draft: Transaction,
    now: datetime,
    policy: RetentionPolicy,
    prior_versions_df: DataFrame | None = None,
) -> tuple[int, int]:
    """Stage the writes for `run_retention` and return the numbers of deleted listings and events.

    Listings are evaluated first, so events they no longer reference can be deleted in the same run. Their arrival
    markers are kept for the policy's `marker_days`, so a redelivered old version cannot restore a deleted listing.
    Only buckets and hourly partitions with deleted rows are rewritten. Days before the age cutoff hold little
    besides events that listings still reference, so their hourly partitions are compacted into daily ones.

    Rows in `prior_versions_df` are evaluated in place of listings written after `now`, which are always retained.
    """
    listings_df = draft.read(LISTINGS)
    if prior_versions_df is None:
        listing_retention = evaluate_listing_retention(listings_df, now, policy)
        expired_df, retained_df = (
            listing_retention.deleted.select("id"),
            listing_retention.survivors,
        )
    else:
        point_in_time_df = listings_df.join(
            prior_versions_df, "id", "left_anti"
        ).unionByName(prior_versions_df, allowMissingColumns=True)
        listing_retention = evaluate_listing_retention(
            point_in_time_df.filter("last_webhook_event_id IS NOT NULL"), now, policy
        )
        expired_df = listing_retention.deleted.select("id").join(
            prior_versions_df, "id", "left_anti"
        )
        retained_df = listings_df.join(expired_df, "id", "left_anti")

    def delete_listings() -> int:
        return draft.delete(LISTINGS, expired_df)

    def delete_events() -> int:
        event_retention = evaluate_event_retention(
            draft.read(EVENTS), listing_retention.survivors, now, policy
        )
        deleted_count, affected_hours = _get_count_and_hours(event_retention.deleted)
        if deleted_count:
            cutoff_date = (
                as_utc(now - policy.event_hours * HOUR).date()
                if policy.event_hours
                else date.min
            )
            run_concurrently(
                draft.store.spark,
                partial(
                    draft.update_hours,
                    EVENTS,
                    affected_hours,
                    event_retention.spare,
                    hourly_from=cutoff_date,
                ),
                partial(
                    _delete_orphans,
                    draft,
                    (REJECTS, EXPORT_SIZES),
                    event_retention.survivors.selectExpr("id AS delivery_id"),
                ),
            )
        return deleted_count

    def delete_children() -> None:
        _delete_orphans(
            draft, (IMAGES, PRICE_POINTS), retained_df.selectExpr("id AS classified_id")
        )

    def delete_markers() -> None:
        if policy.marker_days and draft.has(ARRIVALS):
            expired_markers_df = draft.read(ARRIVALS).filter(
                is_expired("arrival.received_at", now, policy.marker_days * DAY)
            )
            with staged(
                expired_markers_df.select("id").join(retained_df, "id", "left_anti")
            ) as orphaned_markers_df:
                draft.delete(ARRIVALS, orphaned_markers_df)

    delete_tasks = delete_listings, delete_events, delete_children, delete_markers
    num_deleted_listings, num_deleted_events, *_ = run_concurrently(
        draft.store.spark, *delete_tasks
    )
    return num_deleted_listings, num_deleted_events


def _delete_orphans(
    draft: Transaction, tables: Iterable[Table], owners: DataFrame
) -> None:
    """Delete rows with no parent in `owners`. Keys are deduplicated first, so a large group joins as one row."""

    def delete_from_table(table: Table) -> None:
        keys_df = draft.read(table).select(*table.merge_key).distinct()
        with staged(keys_df.join(owners, owners.columns, "left_anti")) as orphans_df:
            draft.delete(table, orphans_df)

    run_concurrently(
        draft.store.spark,
        *(partial(delete_from_table, table) for table in tables if draft.has(table)),
    )


def enforce_payload_budget(
    store: Store,
    policy: RetentionPolicy = RetentionPolicy(),
    sizes_df: DataFrame | None = None,
) -> int:
    """Clear the oldest payloads until the log fits its byte budget, and return how many were cleared.

    Pass a materialized result of `get_payload_sizes` as `sizes_df` to avoid computing the sizes again.
    """
    draft = store.begin()
    cleared_count = stage_payload_budget(draft, policy, sizes_df)
    if cleared_count:
        draft.commit()
    return cleared_count


def stage_payload_budget(
    draft: Transaction, policy: RetentionPolicy, sizes_df: DataFrame | None = None
) -> int:
    """Stage the write for `enforce_payload_budget`. Only hourly partitions with evicted payloads are rewritten."""
    with (
        staged(get_payload_sizes(draft.read(EVENTS)))
        if sizes_df is None
        else nullcontext(sizes_df)
    ) as payload_sizes_df:
        eviction_filter = build_payload_eviction_filter(payload_sizes_df, policy)
        if eviction_filter is None:
            return 0
        cleared_count, affected_hours = _get_count_and_hours(
            payload_sizes_df.filter(eviction_filter)
        )
    retained_payload = F.when(~eviction_filter, F.col("payload"))
    first_day = date_from_micros(affected_hours[0] * micros(HOUR))
    draft.update_hours(
        EVENTS,
        affected_hours,
        lambda df: df.withColumn("payload", retained_payload),
        hourly_from=first_day,
    )
    draft.marks["payloads_cleared"] = cleared_count
    return cleared_count


def _get_count_and_hours(events_df: DataFrame) -> tuple[int, list[int]]:
    counts_by_hour = dict(
        events_df.groupBy(epoch_hour("received_at")).count().collect()
    )
    return sum(counts_by_hour.values()), sorted(counts_by_hour)

"""Jobs that ingest raw deliveries or parsed snapshots into the store."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthfeed.defaults import PROVIDER
from hearthfeed.functions.times import utc_day, week_start
from hearthfeed.ingest.added_columns import get_added_columns
from hearthfeed.ingest.admission import Gate
from hearthfeed.ingest.batches import iter_delivery_batches
from hearthfeed.ingest.bodies import apply_to_parsed_bodies
from hearthfeed.ingest.classify import classify, outcome
from hearthfeed.ingest.feeds import EXPORTS
from hearthfeed.ingest.merge import (
    LISTING_TABLES,
    MERGED_TABLES,
    ListingMerger,
    append_events,
    apply_versions,
    contenders,
    still_due,
)
from hearthfeed.ingest.versions import (
    extract_event_versions,
    prune_child_arrays,
    extract_snapshot_versions,
)
from hearthfeed.schema.tables import EVENTS, EXPORT_SIZES, LISTINGS, REJECTS, Table
from hearthfeed.sources.store import Transaction, Snapshot, Store
from hearthfeed.workspace import cached, run_concurrently, staged

INGESTED_TABLES = (EVENTS, EXPORT_SIZES, *MERGED_TABLES)


def log_deliveries(
    store: Store,
    deliveries: DataFrame,
    admission_filter: Gate = Gate(),
    batch_rows: int | None = None,
) -> Snapshot:
    """Append every admitted delivery, valid or not, to the event log without updating listings."""
    draft = store.begin()
    stage_new_deliveries(
        draft,
        iter_delivery_batches(
            deliveries, admission_filter, draft, whole_log=True, batch_rows=batch_rows
        ),
        admission_filter,
    )
    return draft.commit()


def stage_new_deliveries(
    draft: Transaction, batches: Iterable[DataFrame], admission_filter: Gate
) -> None:
    """Stage the writes for `log_deliveries`. Already logged deliveries are skipped before parsing."""
    for batch_df in batches:
        apply_to_parsed_bodies(
            batch_df.filter("NOT is_logged"),
            lambda parsed_df: append_events(
                draft, classify(parsed_df, admission_filter.feeds)
            ),
        )


def ingest_deliveries(
    store: Store,
    deliveries: DataFrame,
    admission_filter: Gate = Gate(),
    provider: str = PROVIDER,
    batch_rows: int | None = None,
    after_stored: bool = False,
) -> Snapshot:
    """Log the deliveries and upsert their listings in one commit. The job is idempotent.

    Deliveries are ordered against the stored versions by receive time. With `after_stored`, they are treated
    as newer than every stored version, and those already logged are skipped.
    """
    draft = store.begin()
    stage_deliveries(
        draft, deliveries, admission_filter, provider, batch_rows, after_stored
    )
    return draft.commit()


def stage_deliveries(
    draft: Transaction,
    deliveries: DataFrame,
    admission_filter: Gate,
    provider: str,
    batch_rows: int | None = None,
    after_stored: bool = False,
) -> None:
    """Stage the writes for `ingest_deliveries`, parsing each body once and holding one bounded batch at a time.

    Unless `after_stored` is set, an already logged delivery still has its listings upserted, because logging
    alone does not write them.
    """

    def process_batch(parsed_df: DataFrame) -> None:
        with cached(classify(parsed_df, admission_filter.feeds)) as events:
            add_versions = partial(
                merger.add,
                extract_event_versions(
                    events, provider, added=get_added_columns(draft)
                ),
            )
            run_concurrently(
                events.sparkSession, partial(stage_log, draft, events), add_versions
            )

    with ListingMerger() as merger:
        for batch_df in iter_delivery_batches(
            deliveries, admission_filter, draft, whole_log=True, batch_rows=batch_rows
        ):
            apply_to_parsed_bodies(
                batch_df.filter("NOT is_logged") if after_stored else batch_df,
                process_batch,
            )
        merger.apply(draft, after_stored=after_stored)


def stage_log(draft: Transaction, events: DataFrame) -> None:
    """Append new events to the log and record the item count of each valid export among them."""
    new_events_df = events.filter("NOT is_logged")
    exports_df = new_events_df.filter(
        F.isnull("error") & (F.col("event_type") == EXPORTS.name)
    )
    sizes_df = exports_df.withColumn(
        "items",
        F.size(F.try_variant_get("document", "$.items", "array<struct<id: string>>")),
    )
    run_concurrently(
        events.sparkSession,
        partial(append_events, draft, new_events_df),
        partial(draft.upsert, EXPORT_SIZES, sizes_df),
    )


def backfill_snapshots(
    store: Store,
    snapshots_df: DataFrame,
    provider: str = PROVIDER,
    tables: Sequence[Table] = LISTING_TABLES,
) -> Snapshot:
    """Merge snapshots in one batch per UTC week, oldest first, committing all `tables` after each batch.

    The snapshots are read and flattened once for all weeks. Every commit checkpoints the applied weeks, so an
    interrupted backfill can resume; a checkpointed week is reprocessed only if it has newer versions to upsert.
    """
    store_snapshot = store.snapshot()
    applied_weeks = set(store_snapshot.marks.get("backfilled_weeks", []))
    week_col = week_start(utc_day("last_received_at")).cast("string")
    versions_df = prune_child_arrays(
        extract_snapshot_versions(snapshots_df, provider), tables
    )
    weekly_candidates_df = contenders(
        versions_df.withColumn("week", week_col), per=["week"]
    )
    with staged(weekly_candidates_df, ["week"]) as latest_df, still_due(
        latest_df, store_snapshot
    ) as pending_df:
        pending_weeks_df = (
            pending_df.filter(F.isnull("reason") | ~F.col("week").isin(applied_weeks))
            .select("week")
            .distinct()
        )
        for week in sorted(row.week for row in pending_weeks_df.collect()):
            draft = store_snapshot.draft()
            apply_versions(draft, pending_df.filter(F.col("week") == week), tables)
            applied_weeks.add(week)
            draft.marks["backfilled_weeks"] = sorted(applied_weeks)
            store_snapshot = draft.commit()
    return store_snapshot


def build_export_report(snapshot: Snapshot) -> DataFrame:
    """Report each logged export's outcome and its counts of items, failed items and listings still referencing it.

    For an export that was not ingested by this store, items are counted from its payload, if still retained.
    """
    payload_item_count = F.when(
        F.isnull("error"), F.json_array_length(F.get_json_object("payload", "$.items"))
    ).otherwise(0)
    exports_df = snapshot.read(EVENTS).filter(F.col("event_type") == EXPORTS.name)
    report_df = (
        exports_df.select(
            F.col("id").alias("delivery_id"),
            outcome(),
            payload_item_count.alias("in_payload"),
        )
        .join(snapshot.read(EXPORT_SIZES), "delivery_id", "left")
        .selectExpr("delivery_id", "outcome", "coalesce(items, in_payload) AS items")
    )
    count_sources = {
        "failed_items": snapshot.read(REJECTS),
        "current_listings": snapshot.read(LISTINGS).withColumnRenamed(
            "last_webhook_event_id", "delivery_id"
        ),
    }
    for name, df in count_sources.items():
        counts_df = df.groupBy("delivery_id").agg(F.count("*").alias(name))
        report_df = report_df.join(counts_df, "delivery_id", "left").withColumn(
            name, F.zeroifnull(name)
        )
    return report_df

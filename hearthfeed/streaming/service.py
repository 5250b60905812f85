"""The full service as one streaming job: event log, listings, and event-time retention based on `received_at`.

The result is equivalent to processing deliveries one at a time in arrival order, with a retention sweep on
the hour, before any deliveries with that timestamp. Each sweep's age-based deletes include the previous one's,
so only the latest sweep is run. Late deliveries that predate a completed sweep cause it to run again.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthfeed.defaults import PROVIDER
from hearthfeed.functions.times import HOUR, MINUTE, timestamp_lit
from hearthfeed.ingest.added_columns import get_added_columns
from hearthfeed.ingest.admission import Gate
from hearthfeed.ingest.batches import iter_delivery_batches
from hearthfeed.ingest.bodies import apply_to_parsed_bodies
from hearthfeed.ingest.classify import classify
from hearthfeed.ingest.merge import merge_versions, winners
from hearthfeed.ingest.versions import extract_event_versions
from hearthfeed.operators.ranking import latest_per_key
from hearthfeed.operators.rows import filter_by_batch_keys
from hearthfeed.plans.ingest import stage_log
from hearthfeed.plans.retention import stage_payload_budget, stage_retention
from hearthfeed.retention.rules import RetentionPolicy
from hearthfeed.schema.tables import (
    ARRIVAL_TYPE,
    ARRIVALS,
    EVENTS,
    LISTINGS,
    Table,
    attributes,
)
from hearthfeed.sources.store import Transaction
from hearthfeed.streaming.runner import StreamJob
from hearthfeed.workspace import cached, run_concurrently, staged

# Listings written since the latest sweep, with their values as of that sweep: null if they did not exist yet.
DISPLACED_LISTINGS = Table(
    "displaced_listings",
    attributes(
        id="string",
        arrival=ARRIVAL_TYPE,
        last_webhook_event_id="string",
        last_received_at="timestamp",
        meta_last_seen_at="timestamp",
    ),
)
# Deletion counts for each batch that ran retention, with the hour of the latest sweep at that time.
RETENTION_RUNS = Table(
    "retention_runs",
    attributes(
        swept_at="timestamp",
        deleted_classifieds="bigint",
        deleted_webhook_events="bigint",
        cleared_payloads="bigint",
    ),
)


def full_service(
    deliveries: DataFrame,
    gate: Gate = Gate(),
    policy: RetentionPolicy = RetentionPolicy(),
    provider: str = PROVIDER,
) -> StreamJob:
    """Log and apply deliveries, enforcing row retention hourly and the payload budget every 15 minutes.

    Only admitted deliveries advance event time. Retention runs inside the batch, so the store has a single
    writer. The retained rows do not depend on batching, duplicates or restarts, unless a row cap is enabled:
    caps and the byte budget apply to the tables as they are when retention runs. Each id is assumed to have
    a single receive time across both the event log and the stream.
    """

    def process_batch(txn: Transaction, micro_batch: DataFrame) -> None:
        def classify_and_apply(parsed: DataFrame) -> None:
            with cached(classify(parsed, gate.feeds)) as events:
                _apply_events_and_retention(txn, events, policy, provider)

        for batch in iter_delivery_batches(micro_batch, gate, txn):
            apply_to_parsed_bodies(batch, classify_and_apply)

    return StreamJob(
        "full_service", deliveries, process_batch, (EVENTS, RETENTION_RUNS)
    )


def _apply_events_and_retention(
    txn: Transaction, events: DataFrame, policy: RetentionPolicy, provider: str
) -> None:
    received_seconds = F.unix_seconds("received_at")
    min_seconds, max_seconds = events.agg(
        F.min(received_seconds), F.max(received_seconds)
    ).first()
    if min_seconds is None:
        return
    hour_start, is_new_hour = _period(txn, "retention", max_seconds, HOUR)
    sweep_time = datetime.fromtimestamp(hour_start, UTC)
    pre_sweep = events.filter(received_seconds < hour_start)
    post_sweep = events.filter(received_seconds >= hour_start)
    added_columns = get_added_columns(txn)

    def merge_pre_sweep_events() -> None:
        if min_seconds < hour_start:
            merge_versions(
                txn, extract_event_versions(pre_sweep, provider, added=added_columns)
            )

    run_concurrently(
        events.sparkSession, partial(stage_log, txn, events), merge_pre_sweep_events
    )

    displaced = txn.read(DISPLACED_LISTINGS).filter(F.lit(not is_new_hour))
    if min_seconds < hour_start and not is_new_hour:
        late_versions = filter_by_batch_keys(
            _select_latest_version_metadata(pre_sweep), displaced, "id"
        )
        txn.replace(
            DISPLACED_LISTINGS,
            latest_per_key(displaced.unionByName(late_versions), ["id"], ["arrival"]),
        )
        displaced = txn.read(DISPLACED_LISTINGS)
    should_sweep = is_new_hour or min_seconds < hour_start
    deleted_counts = (
        stage_retention(txn, sweep_time, policy, displaced) if should_sweep else (0, 0)
    )
    if max_seconds >= hour_start:
        _record_displaced(
            txn, displaced, _select_latest_version_metadata(post_sweep).select("id")
        )
        merge_versions(
            txn, extract_event_versions(post_sweep, provider, added=added_columns)
        )

    _, is_new_quarter_hour = _period(txn, "payload_budget", max_seconds, 15 * MINUTE)
    cleared_count = stage_payload_budget(txn, policy) if is_new_quarter_hour else 0
    if should_sweep or cleared_count:
        counts = events.sparkSession.range(0, 1, 1, 1).select(
            timestamp_lit(sweep_time), *map(F.lit, (*deleted_counts, cleared_count))
        )
        txn.append(RETENTION_RUNS, counts.toDF(*RETENTION_RUNS.columns))


def _select_latest_version_metadata(events: DataFrame) -> DataFrame:
    return winners(
        extract_event_versions(events, columns=DISPLACED_LISTINGS.columns)
    ).select(DISPLACED_LISTINGS.columns)


def _record_displaced(
    txn: Transaction, displaced: DataFrame, overwritten_ids: DataFrame
) -> None:
    with staged(overwritten_ids.join(displaced, "id", "left_anti")) as ids:
        listings, arrivals = (txn.lookup(table, ids) for table in (LISTINGS, ARRIVALS))
        newly_displaced = ids.join(listings, "id", "left").join(arrivals, "id", "left")
        txn.replace(
            DISPLACED_LISTINGS,
            displaced.unionByName(newly_displaced.select(DISPLACED_LISTINGS.columns)),
        )


def _period(
    txn: Transaction, task: str, event_time_seconds: int, interval: timedelta
) -> tuple[int, bool]:
    """Record and return the start of the latest period that event time has reached, and whether it is new."""
    start = event_time_seconds - event_time_seconds % int(interval.total_seconds())
    previous_start = txn.marks.get(f"period:{task}")
    if previous_start is not None and start <= previous_start:
        return previous_start, False
    txn.marks[f"period:{task}"] = start
    return start, True

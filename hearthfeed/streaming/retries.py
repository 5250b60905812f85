"""Deduplicate sender retries in the delivery stream, for consumers that are not idempotent."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthfeed.functions.times import HOUR, floor_to_interval, micros, micros_between
from hearthfeed.ingest.admission import Gate
from hearthfeed.operators.rows import replace_groups, union_by_name
from hearthfeed.schema.tables import Table, attributes
from hearthfeed.sources.periods import repartition_by_period
from hearthfeed.sources.store import Transaction
from hearthfeed.streaming.ordering import ArrivalOrder, Rewind
from hearthfeed.streaming.runner import StreamJob
from hearthfeed.workspace import cached, run_concurrently

FIRST_DELIVERIES = Table(
    "first_deliveries",
    attributes(
        delivery_id="string",
        event_type="string",
        received_at="timestamp",
        body_sha256="string",
    ),
    day_of="received_at",
)
RECENT_BODIES = Table(
    "recent_bodies",
    attributes(event_type="string", body_sha256="string", last_at="timestamp"),
)
ORDER = ArrivalOrder(
    "first_deliveries",
    FIRST_DELIVERIES.attributes + attributes(seq="bigint"),
    key=("event_type", "body_sha256"),
    tie_breakers=("seq", "delivery_id"),
    memory=HOUR,
)


def first_deliveries(
    deliveries: DataFrame,
    gate: Gate = Gate(),
    retry_within: timedelta = HOUR,
    max_lateness: timedelta | None = None,
) -> StreamJob:
    """Append each admitted delivery unless its feed sent the same body at most `retry_within` earlier.

    In a tumbling window of that length only a body's first delivery can be a non-retry, so each window is
    pre-aggregated to its first delivery and last timestamp before sorting. The state holds only the bodies
    recent enough to match a future retry. A late delivery is processed in event-time order, and any
    emitted delivery that it turns into a retry is retracted.
    `max_lateness` bounds the history retained for this; see `ArrivalOrder.enforce`.
    """
    order = replace(ORDER, memory=retry_within)
    dedup_key = ORDER.key

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        periods = batch.groupBy(
            *dedup_key, floor_to_interval("received_at", retry_within).alias("period")
        ).agg(
            F.min(F.struct("received_at", "seq", "delivery_id")).alias("first"),
            F.max("received_at").alias("last_at"),
        )
        window = Window.partitionBy(*dedup_key).orderBy("last_at")
        lag_lead_columns = {
            "before": F.lag("last_at").over(window),
            "after": F.lead("last_at").over(window),
        }
        is_retry = micros_between("before", "first.received_at") <= micros(retry_within)
        state_cutoff = order.clock_micros(txn) - micros(retry_within)

        with cached(
            union_by_name([periods, txn.read(RECENT_BODIES)]).withColumns(
                lag_lead_columns
            )
        ) as combined:
            non_retries = combined.filter(
                F.isnotnull("first") & ~is_retry.eqNullSafe(True)
            ).select(*dedup_key, "first.*")
            recent_bodies = combined.filter(
                F.isnull("after") & (F.unix_micros("last_at") >= state_cutoff)
            )
            run_concurrently(
                batch.sparkSession,
                lambda: txn.append(
                    FIRST_DELIVERIES,
                    repartition_by_period(non_retries, FIRST_DELIVERIES),
                ),
                lambda: txn.replace(RECENT_BODIES, recent_bodies),
            )

    def rewind_state(txn: Transaction, rewind: Rewind) -> None:
        rewind.withdraw(txn, FIRST_DELIVERIES, F.col("received_at") >= rewind.since)
        restored_state = rewind.last_before.selectExpr(
            *dedup_key, "received_at AS last_at"
        )
        txn.replace(
            RECENT_BODIES,
            replace_groups(txn.read(RECENT_BODIES), restored_state, rewind.keys),
        )

    fingerprinted = (
        gate.admit(deliveries)
        .withColumn("body_sha256", F.sha2("body", 256))
        .select(order.history.columns)
    )
    ordered_handler = order.enforce(process_batch, rewind_state, max_lateness)
    return StreamJob(
        order.job, fingerprinted, ordered_handler, (FIRST_DELIVERIES, *order.tables)
    )

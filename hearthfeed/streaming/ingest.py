"""Streaming ingestion. No watermark is used, so late deliveries are never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthfeed.defaults import PROVIDER
from hearthfeed.ingest.admission import Gate
from hearthfeed.ingest.batches import iter_delivery_batches
from hearthfeed.ingest.merge import merge_deliveries
from hearthfeed.plans.ingest import stage_new_deliveries
from hearthfeed.schema.tables import EVENTS
from hearthfeed.sources.store import Transaction
from hearthfeed.streaming.runner import StreamJob


def event_log(deliveries: DataFrame, gate: Gate = Gate()) -> StreamJob:
    """Build a job that logs each admitted delivery exactly once, even if it is duplicated or arrives late."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        stage_new_deliveries(txn, iter_delivery_batches(batch_df, gate, txn), gate)

    return StreamJob("event_log", deliveries, process_batch, (EVENTS,))


def listing_state(
    deliveries: DataFrame, gate: Gate = Gate(), provider: str = PROVIDER
) -> StreamJob:
    """Build a job that upserts listings, images and price history. Each batch reads and rewrites only affected buckets."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        merge_deliveries(txn, batch_df, gate, provider)

    return StreamJob("listing_state", deliveries, process_batch)

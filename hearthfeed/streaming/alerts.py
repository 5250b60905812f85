"""Streaming alerts for price drops."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthfeed.history.snapshots import SNAPSHOT_ORDER, select_snapshot_attributes
from hearthfeed.operators.rows import union_by_name
from hearthfeed.operators.timeline import Timeline, lead, lag
from hearthfeed.schema.tables import LISTINGS, Table, attributes
from hearthfeed.sources.periods import repartition_by_period
from hearthfeed.sources.store import Transaction
from hearthfeed.streaming.ordering import ArrivalOrder, Rewind
from hearthfeed.streaming.runner import StreamJob
from hearthfeed.workspace import cached, run_concurrently

_SNAPSHOT_COLUMNS = attributes(
    snapshot_id="bigint", listing_id="string", received_at="timestamp"
)
PRICE_ALERTS = Table(
    "price_alerts",
    _SNAPSHOT_COLUMNS + attributes(old_price="bigint", new_price="bigint"),
    day_of="received_at",
)
KNOWN_PRICES = Table(
    "known_prices",
    attributes(listing_id="string", price="bigint"),
    merge_key=("listing_id",),
)
ARRIVAL_ORDER = ArrivalOrder(
    "price_alerts",
    _SNAPSHOT_COLUMNS + attributes(price="bigint"),
    ("listing_id",),
    ("snapshot_id",),
)


def price_alerts(
    snapshots: DataFrame, max_lateness: timedelta | None = None
) -> StreamJob:
    """Build a job that appends an alert for each snapshot priced below the listing's previous known price.

    Until the stream has seen a price for a listing, the price in the store's listings table is used.
    A late snapshot is applied in receive-time order, and the listing's subsequent alerts are recomputed.
    `max_lateness` limits the history retained for this; see `ArrivalOrder.enforce`.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        # Known prices have a null receive time, so they sort before the listing's snapshots.
        with cached(
            union_by_name([batch_df, _get_known_prices(txn, batch_df)])
        ) as prices_df:
            timeline = Timeline.of(prices_df, ["listing_id"], SNAPSHOT_ORDER)
            with cached(
                timeline.measure(old_price=lag("price"), next_price=lead("price")).rows
            ) as transitions_df:
                price_drops_df = transitions_df.filter(
                    "price < old_price"
                ).withColumnRenamed("price", "new_price")
                run_concurrently(
                    batch_df.sparkSession,
                    lambda: txn.append(
                        PRICE_ALERTS,
                        repartition_by_period(price_drops_df, PRICE_ALERTS),
                    ),
                    lambda: txn.upsert(
                        KNOWN_PRICES, transitions_df.filter("next_price IS NULL")
                    ),
                )

    def rewind_state(txn: Transaction, rewind: Rewind) -> None:
        rewind.withdraw(txn, PRICE_ALERTS, F.col("received_at") >= rewind.since)
        txn.upsert(KNOWN_PRICES, rewind.last_before, cleared=rewind.keys)

    priced_df = select_snapshot_attributes(snapshots, "price").filter(
        "price IS NOT NULL"
    )
    return StreamJob(
        ARRIVAL_ORDER.job,
        priced_df,
        ARRIVAL_ORDER.enforce(process_batch, rewind_state, max_lateness),
        (PRICE_ALERTS, *ARRIVAL_ORDER.tables),
    )


def _get_known_prices(txn: Transaction, batch_df: DataFrame) -> DataFrame:
    listings = txn.lookup(LISTINGS, batch_df.selectExpr("listing_id AS id"))
    stored_prices_df = listings.selectExpr(
        "id AS listing_id", "transaction_price_current AS stored_price"
    )
    joined_df = txn.lookup(KNOWN_PRICES, batch_df).join(
        stored_prices_df, "listing_id", "full"
    )
    return joined_df.selectExpr("listing_id", "coalesce(price, stored_price) AS price")

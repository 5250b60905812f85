"""Streaming listing upserts with hourly expiry, using receive time as event time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthfeed.functions.times import DAY, HOUR, floor_to_interval, micros, shift
from hearthfeed.history.snapshots import SNAPSHOT_ORDER, select_snapshot_attributes
from hearthfeed.operators.ranking import latest_per_key
from hearthfeed.operators.rows import union_by_name
from hearthfeed.retention.rules import RetentionPolicy
from hearthfeed.schema.tables import Table, attributes
from hearthfeed.sources.periods import repartition_by_period
from hearthfeed.sources.store import Transaction, Snapshot, Store
from hearthfeed.streaming.ordering import ArrivalOrder, Rewind
from hearthfeed.streaming.runner import StreamJob
from hearthfeed.workspace import cached, run_concurrently

# `due_at` is the time of the expiry sweep that deletes the listing, unless a newer snapshot arrives first.
_STATE_COLUMNS = attributes(
    listing_id="string",
    snapshot_id="bigint",
    received_at="timestamp",
    due_at="timestamp",
)
LIVE_LISTINGS = Table(
    "live_listings", _STATE_COLUMNS, merge_key=("listing_id",), sorted_by=("due_at",)
)
EXPIRIES = Table("listing_expiries", _STATE_COLUMNS, day_of="due_at")
ORDER = ArrivalOrder("live_listings", _STATE_COLUMNS, ("listing_id",), ("snapshot_id",))


def expiring_state(
    snapshots: DataFrame,
    policy: RetentionPolicy = RetentionPolicy(),
    max_lateness: timedelta | None = None,
) -> StreamJob:
    """Build a job that maintains the live listings and logs each deletion by the expiry sweep at every full UTC hour.

    Sweeps are not run individually. Each snapshot carries its expiry time, and expires if that is no later
    than the listing's next snapshot or, if there is none, the latest receive time seen so far.
    A late snapshot is applied in receive-time order, and the listing's subsequent expiries are recomputed.
    `max_lateness` limits the history retained for this; see `ArrivalOrder.enforce`.
    """

    def next_full_hour(timestamp: Column | str) -> Column:
        return shift(floor_to_interval(timestamp, HOUR), HOUR)

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        _expire_until(txn, batch_df, ORDER.clock_micros(txn))

    def rewind_state(txn: Transaction, rewind: Rewind) -> None:
        is_due_later = F.col("due_at") > rewind.since
        rewind.withdraw(txn, EXPIRIES, is_due_later)
        txn.upsert(
            LIVE_LISTINGS,
            rewind.last_before.filter(is_due_later | F.isnull("due_at")),
            cleared=rewind.keys,
        )

    overdue_at = next_full_hour(shift("last_seen_at", policy.listing_days * DAY))
    can_expire = F.isnotnull("last_seen_at") & F.lit(policy.listing_days > 0)
    due_at = F.when(can_expire, F.greatest(overdue_at, next_full_hour("received_at")))
    states_df = (
        select_snapshot_attributes(snapshots, "last_seen_at")
        .withColumn("due_at", due_at)
        .select(LIVE_LISTINGS.columns)
    )
    return StreamJob(
        ORDER.job,
        states_df,
        ORDER.enforce(process_batch, rewind_state, max_lateness),
        (EXPIRIES, *ORDER.tables),
    )


def close_last_hour(store: Store) -> Snapshot:
    """Run the expiry sweep at the end of the latest snapshot's hour. Further snapshots for that hour count as late."""
    txn = store.begin()
    latest_micros = ORDER.newest_micros(txn)
    if latest_micros is not None:
        ORDER.advance_clock(txn, (latest_micros // micros(HOUR) + 1) * micros(HOUR))
        _expire_until(txn, txn.read(LIVE_LISTINGS).limit(0), ORDER.clock_micros(txn))
    return txn.commit()


def summarize_listing_lifecycles(snapshot: Snapshot) -> DataFrame:
    """Return one row per listing ever seen, with its latest snapshot, live status, expiry count and last expiry time."""
    states_df = union_by_name(
        [
            snapshot.read(LIVE_LISTINGS).drop("due_at"),
            snapshot.read(EXPIRIES).withColumnRenamed("due_at", "expired_at"),
        ]
    )
    return states_df.groupBy("listing_id").agg(
        F.max(F.struct(*SNAPSHOT_ORDER))["snapshot_id"].alias("last_snapshot_id"),
        F.bool_or(F.isnull("expired_at")).alias("live"),
        F.count("expired_at").alias("expiries"),
        F.max("expired_at").alias("last_expired_at"),
    )


def _expire_until(txn: Transaction, batch_df: DataFrame, cutoff_micros: int) -> None:
    cutoff = F.timestamp_micros(F.lit(cutoff_micros))
    # Only a listing's latest snapshot in each hour can expire, so deduplicating bounds the window size below.
    hourly_latest_df = latest_per_key(
        batch_df, ["listing_id", floor_to_interval("received_at", HOUR)], SNAPSHOT_ORDER
    )
    due_without_update_df = (
        txn.read(LIVE_LISTINGS)
        .filter(F.col("due_at") <= cutoff)
        .join(hourly_latest_df, "listing_id", "left_anti")
    )
    affected_df = txn.lookup(LIVE_LISTINGS, batch_df).unionByName(due_without_update_df)
    replaced_at = F.lead("received_at").over(
        Window.partitionBy("listing_id").orderBy(*SNAPSHOT_ORDER)
    )
    is_expired = (F.col("due_at") <= F.coalesce("replaced_at", cutoff)).eqNullSafe(True)

    with cached(
        hourly_latest_df.unionByName(affected_df).withColumn("replaced_at", replaced_at)
    ) as states_df:
        latest_df = states_df.filter("replaced_at IS NULL")
        run_concurrently(
            batch_df.sparkSession,
            lambda: txn.append(
                EXPIRIES, repartition_by_period(states_df.filter(is_expired), EXPIRIES)
            ),
            lambda: txn.upsert(
                LIVE_LISTINGS,
                latest_df.filter(~is_expired),
                cleared=latest_df.filter(is_expired),
            ),
        )

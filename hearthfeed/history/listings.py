"""Build listing histories from snapshots. High-volume listings are split across tasks to mitigate skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthfeed.functions.times import utc_day
from hearthfeed.history.snapshots import SNAPSHOT_ORDER, select_snapshot_attributes
from hearthfeed.operators.ranking import latest_per_key
from hearthfeed.operators.timeline import (
    Timeline,
    lead,
    max_before,
    lag,
    sum_before,
    total,
)
from hearthfeed.workspace import materialize


def build_validity_periods(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each listing's status, price and property.

    Consecutive snapshots with the same values collapse into one version. Only the first snapshot of each
    version is kept; its end time and snapshot count are derived from the start of the next version.
    """
    tracked_cols = ("status", "price", "property_id")
    version_starts = (
        _build_timeline(snapshots, *tracked_cols)
        .transform(
            lambda df: df.withColumns(
                {"state": F.struct(*tracked_cols), "one": F.lit(1)}
            )
        )
        .measure(state_before=lag("state"), index=sum_before("one"), size=total("one"))
        .transform(lambda df: df.filter("NOT state <=> state_before"))
        .transform(lambda df: df.withColumn("start", F.struct("received_at", "index")))
        .measure(runs_before=sum_before("one"), next=lead("start"))
    )
    return version_starts.rows.selectExpr(
        "listing_id",
        "runs_before + 1 AS version_no",
        "received_at AS valid_from",
        "next.received_at AS valid_to",
        *tracked_cols,
        "coalesce(next.index, size) - index AS snapshots",
    )


def find_stale_snapshots(snapshots: DataFrame) -> DataFrame:
    """Find out-of-order snapshots, whose `last_modified_at` precedes that of a previously received snapshot.

    `is_current` flags those that are still the listing's most recently received snapshot.
    """
    timeline = _build_timeline(snapshots, "last_modified_at").measure(
        freshest_before=max_before("last_modified_at"), next_id=lead("snapshot_id")
    )
    return timeline.rows.filter("last_modified_at < freshest_before").selectExpr(
        "snapshot_id",
        "listing_id",
        "last_modified_at",
        "freshest_before",
        "next_id IS NULL AS is_current",
    )


def compute_daily_inventory(
    snapshots: DataFrame, listing_ttl_days: int = 7
) -> DataFrame:
    """Count and average the prices of available, unexpired listings per market at the end of each day with snapshots.

    A listing's last snapshot of a day is carried forward until its next snapshot day or until it expires.
    Listings with the same date range are pre-aggregated before the range is exploded into days.
    """
    attributes_df = select_snapshot_attributes(
        snapshots, "status", "transaction_type", "department", "price", "last_seen_at"
    )
    attributes_df = attributes_df.withColumn("first_day", utc_day("received_at"))
    market_cols = ("transaction_type", "department")

    # The input to this window has at most one row per listing and calendar day.
    next_day = F.lead("first_day").over(
        Window.partitionBy("listing_id").orderBy("first_day")
    )
    date_ranges_df = (
        latest_per_key(attributes_df, ["listing_id", "first_day"], SNAPSHOT_ORDER)
        .withColumn(
            "end_day",
            F.least(next_day, F.date_add(utc_day("last_seen_at"), listing_ttl_days)),
        )
        .filter(
            "status = 'available' AND last_seen_at IS NOT NULL AND first_day < end_day"
        )
        .groupBy(*market_cols, "first_day", "end_day")
        .agg(
            F.count("*").alias("listings"),
            F.count("price").alias("priced"),
            F.expr("sum(double(price)) AS prices"),
        )
    )
    snapshot_dates = attributes_df.agg(F.collect_set("first_day")).scalar()
    daily_df = date_ranges_df.withColumn("calendar", snapshot_dates).withColumn(
        "day",
        F.expr("explode(filter(calendar, day -> first_day <= day AND day < end_day))"),
    )
    return daily_df.groupBy("day", *market_cols).agg(
        F.sum("listings").alias("listings"),
        F.try_divide(F.sum("prices"), F.sum("priced")).alias("avg_price"),
    )


def _build_timeline(snapshots: DataFrame, *columns: str) -> Timeline:
    deduped_df = materialize(select_snapshot_attributes(snapshots, *columns).distinct())
    return Timeline.of(deduped_df, ["listing_id"], SNAPSHOT_ORDER)

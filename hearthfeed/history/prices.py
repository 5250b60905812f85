"""Detect price changes and recover the price points that overwriting a history would lose."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthfeed.functions.arrays import deduplicate_price_points_sql
from hearthfeed.functions.times import truncate_to_millis_sql
from hearthfeed.history.snapshots import SNAPSHOT_ORDER, select_snapshot_attributes
from hearthfeed.operators.rows import union_by_name
from hearthfeed.operators.skew import join_skewed
from hearthfeed.operators.timeline import Timeline, lag
from hearthfeed.workspace import materialize


def detect_price_changes(price_points: DataFrame) -> DataFrame:
    """Return each price increase or decrease, with the previous price and when that price took effect."""
    price_timeline = (
        Timeline.of(price_points, ["classified_id"], ["timestamp"])
        .measure(old_price=lag("value"))
        .transform(lambda df: df.filter("NOT value <=> old_price"))
        .measure(old_price_since=lag("timestamp"))
    )
    return price_timeline.rows.filter("old_price IS NOT NULL").selectExpr(
        "classified_id",
        "timestamp AS changed_at",
        "old_price",
        "value AS new_price",
        "bigint(value) - old_price AS change",
        "if(old_price > 0, change / old_price, NULL) AS change_ratio",
        "old_price_since",
    )


def accumulate_price_history(
    price_points: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Return the latest value for every timestamp that has appeared in a listing's price history.

    `dropped` flags points missing from the listing's latest snapshot. Stored points are treated as older
    than all snapshots. If two stored points fall in the same millisecond, the earlier one is kept.
    """
    histories = select_snapshot_attributes(snapshots, "history").select(
        F.col("listing_id").alias("classified_id"),
        F.struct(*SNAPSHOT_ORDER).alias("source"),
        "history",
    )
    snapshot_points = histories.selectExpr(
        "classified_id", "source", f"inline({deduplicate_price_points_sql('history')})"
    )
    stored_points = price_points.selectExpr(
        "classified_id",
        f"{truncate_to_millis_sql('timestamp')} AS timestamp",
        "value",
        "-unix_micros(timestamp) AS tie",
    )
    # Stored rows have a null source, which sorts first, so snapshot values take precedence.
    grouped_points = union_by_name([snapshot_points, stored_points]).groupBy(
        "classified_id", "timestamp"
    )
    latest_points = materialize(
        grouped_points.agg(F.max(F.struct("source", "tie", "value")).alias("point"))
    )
    latest_sources = histories.groupBy("classified_id").agg(
        F.max("source").alias("newest")
    )
    return join_skewed(
        latest_points,
        latest_sources,
        ["classified_id"],
        "left",
        spread_by=["timestamp"],
    ).selectExpr(
        "classified_id",
        "timestamp",
        "point.value",
        "NOT point.source <=> newest AS dropped",
    )

"""Feed health checks on the event log: duplicate deliveries and outages."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthfeed.functions.times import MINUTE, floor_to_interval, micros, micros_between
from hearthfeed.ingest.feeds import feed_name


def find_duplicate_bodies(events: DataFrame) -> DataFrame:
    """Return one row per body that was delivered more than once, across all feeds."""
    body_stats = events.groupBy("body_sha256").agg(
        F.count("*").alias("events"),
        F.count("error").alias("invalid_events"),
        F.count_distinct("request_ip").alias("senders"),
        F.min(F.struct("received_at", "id"))["id"].alias("first_event_id"),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
    )
    return body_stats.filter("events > 1")


def find_feed_gaps(events: DataFrame, threshold: timedelta = 5 * MINUTE) -> DataFrame:
    """Find gaps between consecutive events of a feed that are strictly longer than `threshold`.

    Such a gap cannot fit inside a time bucket of that length, so each bucket is pre-aggregated to its first
    and last timestamp. The window function then processes one row per bucket, regardless of feed volume.
    """
    buckets = events.groupBy(
        feed_name(), floor_to_interval("received_at", threshold)
    ).agg(
        F.min("received_at").alias("silent_until"),
        F.max("received_at").alias("last_at"),
    )
    feed_window = Window.partitionBy("event_type").orderBy("silent_until")
    gap_micros = micros_between("silent_from", "silent_until")
    return (
        buckets.withColumn("silent_from", F.lag("last_at").over(feed_window))
        .filter(gap_micros > micros(threshold))
        .select(
            "event_type",
            "silent_from",
            "silent_until",
            (gap_micros / 1e6).alias("seconds"),
        )
    )

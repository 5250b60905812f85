"""Estimates for choosing retention settings. Nothing in this module deletes data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthfeed.functions.times import DAY, HOUR, timestamp_lit, micros, micros_between
from hearthfeed.ingest.admission import Gate, once_each
from hearthfeed.ingest.bodies import map_reduce_parsed_bodies, payload
from hearthfeed.operators.rows import spread, union_by_name
from hearthfeed.retention.rules import payload_size


def forecast_payload_usage(
    events: DataFrame, deliveries: DataFrame, admission_filter: Gate = Gate()
) -> DataFrame:
    """Return one row with the count and total bytes of stored payloads and of those `deliveries` would add."""

    def select_payload_sizes(parsed: DataFrame) -> DataFrame:
        return parsed.withColumn("payload", payload()).select(
            "delivery_id", payload_size().alias("incoming")
        )

    incoming = map_reduce_parsed_bodies(
        spread(admission_filter.admit(deliveries)), select_payload_sizes, once_each
    )
    sizes = union_by_name(
        [events.select(payload_size().alias("stored")), incoming.select("incoming")]
    )
    return sizes.selectExpr(
        "count(stored) AS stored_payloads",
        "zeroifnull(sum(stored)) AS stored_bytes",
        "count(incoming) AS incoming_payloads",
        "zeroifnull(sum(incoming)) AS incoming_bytes",
    )


def simulate_ttl_policies(
    listings: DataFrame,
    events: DataFrame,
    now: datetime,
    listing_days: Sequence[int],
    event_hours: Sequence[int],
) -> DataFrame:
    """Compute what the store would retain for each combination of listing TTL and event TTL; 0 means no limit.

    The tables are read once and pre-aggregated by age in whole days and hours. Only that small
    aggregate is exploded per combination, so additional combinations are cheap.
    """

    def age_bucket(time_col: str, unit_micros: int, ttls: Sequence[int]) -> Column:
        """Return the smallest TTL that retains the row; rows older than every TTL share one overflow bucket."""
        age = F.call_function(
            "div",
            micros_between(time_col, timestamp_lit(now)) + (unit_micros - 1),
            F.lit(unit_micros),
        )
        return F.least(F.greatest(age, F.lit(0)), F.lit(max(ttls) + 1))

    listing_ages = listings.select(
        F.col("last_webhook_event_id").alias("id"),
        age_bucket("meta_last_seen_at", micros(DAY), listing_days).alias("days"),
    )
    # An event is retained for as long as the most recently seen listing that references it.
    event_ages = events.select(
        "id",
        age_bucket("received_at", micros(HOUR), event_hours).alias("hours"),
        payload_size().alias("bytes"),
    ).join(listing_ages.groupBy("id").agg(F.min("days").alias("days")), "id", "left")
    # The placeholder row guarantees a result for every combination, even if the store is empty.
    combined = union_by_name(
        [
            listing_ages.selectExpr("days", "1 AS listings"),
            event_ages.selectExpr("days", "hours", "1 AS events", "bytes"),
            listings.sparkSession.sql("SELECT 0 AS listings"),
        ]
    )
    totals = combined.groupBy("days", "hours").agg(
        *(F.sum(name).alias(name) for name in ("listings", "events", "bytes"))
    )

    listing_retained_sql = (
        "days IS NOT NULL AND (listing_days = 0 OR days <= listing_days)"
    )
    event_retained_sql = (
        f"event_hours = 0 OR hours <= event_hours OR ({listing_retained_sql})"
    )
    return (
        totals.withColumn("listing_days", F.explode(F.lit(sorted(set(listing_days)))))
        .withColumn("event_hours", F.explode(F.lit(sorted(set(event_hours)))))
        .groupBy("listing_days", "event_hours")
        .agg(
            F.expr(
                f"zeroifnull(sum(listings) FILTER (WHERE {listing_retained_sql})) AS listings_kept"
            ),
            F.expr(
                f"zeroifnull(sum(events) FILTER (WHERE {event_retained_sql})) AS events_kept"
            ),
            F.expr(
                f"zeroifnull(sum(bytes) FILTER (WHERE {event_retained_sql})) AS payload_bytes"
            ),
        )
    )

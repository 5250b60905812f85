"""Detect anomalies in hourly feed traffic against an hour-of-day baseline.

The baseline for each hour of the day is the median over all days, so outages and error spikes do
not distort it. Counts are compared after a square-root transform, which stabilises the variance
across low-volume and high-volume feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthfeed.functions.times import HOUR, micros, utc_day
from hearthfeed.ingest.feeds import feed_name

# Scales a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_STDDEV = 1.4826
# Smoothing prior: below this many events, an hour's error rate comes mostly from the feed's median daily rate.
_PRIOR_EVENTS = 20


def aggregate_hourly_traffic(events: DataFrame) -> DataFrame:
    """Count total and invalid events per feed and UTC hour, filling gaps with zeros.

    Each feed's rows run from its first event to the last hour in the log, which is flagged `is_open`
    because it is still incomplete. All downstream steps work on one row per feed and hour.
    """
    hourly_df = events.groupBy(
        feed_name(), F.expr(f"unix_micros(received_at) div {micros(HOUR)} AS hour")
    ).agg(F.count("*").alias("events"), F.count("error").alias("invalid"))
    next_hour = F.lead("hour").over(Window.partitionBy("event_type").orderBy("hour"))
    spans_df = hourly_df.withColumn("next_hour", next_hour).withColumn(
        "open_hour", hourly_df.agg(F.max("hour")).scalar()
    )
    filled_df = spans_df.selectExpr(
        "*", "explode(sequence(hour, coalesce(next_hour - 1, open_hour))) AS slot"
    )
    return filled_df.selectExpr(
        "event_type",
        f"timestamp_micros(slot * {micros(HOUR)}) AS period_start",
        "int(pmod(slot, 24)) AS hour_of_day",
        "if(slot = hour, events, 0) AS events",
        "if(slot = hour, invalid, 0) AS invalid",
        "slot = open_hour AS is_open",
    )


def fit_hourly_baseline(traffic: DataFrame) -> DataFrame:
    """Return the expected volume, expected error rate and volume dispersion per feed and hour of the day."""
    keys = ["event_type", "hour_of_day"]
    traffic = traffic.filter("NOT is_open")
    medians_df = traffic.groupBy(keys).agg(
        F.median("events").alias("expected_events"),
        F.median("invalid").alias("failing"),
    )
    stddev_sql = f"{_MAD_TO_STDDEV} * median(abs({_anscombe_residual_sql('events', 'expected_events')}))"
    stddev_df = (
        traffic.join(medians_df, keys)
        .groupBy("event_type")
        .agg(F.expr(f"greatest({stddev_sql}, 1) AS spread"))
    )
    error_rates_df = (
        traffic.groupBy("event_type", utc_day("period_start"))
        .agg(F.expr("try_divide(sum(invalid), sum(events)) AS share"))
        .groupBy("event_type")
        .agg(F.median("share").alias("feed_share"))
    )
    error_rate_sql = f"(failing + {_PRIOR_EVENTS} * feed_share) / (expected_events + {_PRIOR_EVENTS}) AS error_share"
    baseline_df = medians_df.join(stddev_df, "event_type").join(
        error_rates_df, "event_type"
    )
    return baseline_df.selectExpr(*keys, "expected_events", error_rate_sql, "spread")


def score_traffic(
    traffic: DataFrame, baseline_df: DataFrame, threshold: float = 4.0
) -> DataFrame:
    """Compute volume and error z-scores for each hour, and set `anomaly` when either exceeds `threshold`.

    The open hour is incomplete, so it can be flagged for errors or a surge but not for a drop.
    """
    return traffic.join(baseline_df, ["event_type", "hour_of_day"], "left").selectExpr(
        "event_type",
        "period_start",
        "is_open",
        "events",
        "invalid",
        "expected_events",
        "events * error_share AS expected_invalid",
        f"{_anscombe_residual_sql('events', 'expected_events')} / spread AS volume_score",
        f"{_anscombe_residual_sql('invalid', 'expected_invalid')} / spread AS error_score",
        f"""CASE WHEN error_score > {threshold} THEN 'errors'
                 WHEN volume_score > {threshold} THEN 'surge'
                 WHEN volume_score < -{threshold} AND NOT is_open THEN 'drop' END AS anomaly""",
    )


def _anscombe_residual_sql(observed: str, expected: str) -> str:
    """Build SQL for the residual after the Anscombe transform, which scales Poisson counts to unit variance."""
    return f"2 * (sqrt({observed} + 3 / 8) - sqrt({expected} + 3 / 8))"

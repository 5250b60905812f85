"""Streaming aggregations over the event log: windowed counts and sessions per sender IP address."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from hearthfeed.functions.times import MINUTE, floor_to_interval, micros, micros_between
from hearthfeed.ingest.feeds import feed_name
from hearthfeed.schema.tables import Table, attributes
from hearthfeed.sources.store import Transaction
from hearthfeed.streaming.runner import StreamJob
from hearthfeed.workspace import cached, staged

MINUTE_COUNTS = Table(
    "events_per_minute",
    attributes(minute="timestamp", events="bigint"),
    merge_key=("minute",),
)

ERROR_RATES = Table(
    "error_rates",
    attributes(
        window_start="timestamp",
        event_type="string",
        events="bigint",
        invalid="bigint",
        bad_json="bigint",
        error_rate="double",
    ),
    merge_key=("window_start", "event_type"),
)

SESSIONS = Table(
    "sender_sessions",
    attributes(
        request_ip="string",
        first_at="timestamp",
        last_at="timestamp",
        events="bigint",
        invalid="bigint",
    ),
    merge_key=("request_ip",),
)


def minute_counts(events: DataFrame, max_lateness: str | None = None) -> StreamJob:
    """Maintain event counts per minute.

    Spark's state is only one row per minute, so by default it is never evicted and all late events are counted.
    Setting `max_lateness`, such as '2 days', adds a watermark that finalizes older windows and drops their events.
    """
    windows = _group_with_watermark(
        events, max_lateness, F.window("received_at", "1 minute")
    )
    return _build_upsert_job(
        MINUTE_COUNTS,
        windows.count().selectExpr("window.start AS minute", "count AS events"),
    )


def error_rates(events: DataFrame, max_lateness: str | None = None) -> StreamJob:
    """Maintain each feed's invalid event rate over 15-minute windows that slide every 5 minutes."""
    windows = _group_with_watermark(
        events,
        max_lateness,
        F.window("received_at", "15 minutes", "5 minutes"),
        feed_name(),
    )
    counts = windows.agg(
        F.count("*").alias("events"),
        F.count("error").alias("invalid"),
        F.count_if(F.col("error").startswith("invalid_json:")).alias("bad_json"),
    )
    rates = counts.withColumns(
        {
            "window_start": F.col("window.start"),
            "error_rate": F.expr("invalid / events"),
        }
    )
    return _build_upsert_job(ERROR_RATES, rates)


def sender_sessions(events: DataFrame, gap: timedelta = 10 * MINUTE) -> StreamJob:
    """Group each IP address's events into sessions of events at most `gap` apart, including open sessions.

    The session table doubles as the state, so an arbitrarily late event can still extend a session or
    merge two. Events are pre-aggregated into tumbling windows of length `gap`, within which they always
    share a session; this bounds the rows per address and keeps hot keys from skewing the window function.
    """

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        event_spans = batch.filter("request_ip IS NOT NULL").selectExpr(
            "request_ip",
            "received_at first_at",
            "received_at last_at",
            "1 events",
            "int(error IS NOT NULL) invalid",
        )
        with cached(
            _aggregate_spans(event_spans, floor_to_interval("first_at", gap))
        ) as partial_sessions:
            with staged(
                _merge_sessions(
                    partial_sessions.unionByName(
                        txn.lookup(SESSIONS, partial_sessions)
                    ),
                    gap,
                )
            ) as sessions:
                txn.upsert(SESSIONS, sessions)

    return StreamJob(
        SESSIONS.name,
        events.select("request_ip", "received_at", "error"),
        process_batch,
    )


def _group_with_watermark(
    events: DataFrame, max_lateness: str | None, *keys: Column
) -> GroupedData:
    return (
        events.withWatermark("received_at", max_lateness) if max_lateness else events
    ).groupBy(*keys)


def _build_upsert_job(table: Table, aggregates: DataFrame) -> StreamJob:
    def upsert_batch(txn: Transaction, batch: DataFrame) -> None:
        with staged(batch) as updates:
            txn.upsert(table, updates)

    return StreamJob(table.name, aggregates, upsert_batch, output_mode="update")


def _merge_sessions(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each IP address's time spans that overlap or lie within `gap` of each other."""
    window = Window.partitionBy("request_ip").orderBy("first_at")
    active_until = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens", micros_between(active_until, "first_at") > micros(gap)
    )
    return _aggregate_spans(
        flagged.withColumn("session", F.count_if("opens").over(window)),
        F.col("session"),
    )


def _aggregate_spans(spans: DataFrame, group_key: Column) -> DataFrame:
    aggregated = spans.groupBy("request_ip", group_key).agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("events").alias("events"),
        F.sum("invalid").alias("invalid"),
    )
    return aggregated.select(SESSIONS.columns)

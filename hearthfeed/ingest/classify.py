"""Validate parsed bodies. Invalid bodies produce an error message and never raise an exception."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthfeed.ingest.bodies import payload
from hearthfeed.ingest.feeds import LISTING_FEEDS, Feed
from hearthfeed.operators.rows import with_column_once
from hearthfeed.schema.tables import EVENTS

EMPTY_BODY_ERROR = "invalid_json: empty body"


def classify(parsed: DataFrame, feeds: Sequence[Feed] = LISTING_FEEDS) -> DataFrame:
    """Validate the parsed bodies of admitted deliveries and return them as events, without a shuffle.

    An event has the delivery's columns except `body`, plus `body_sha256`, `document` and `error`.
    `error` is null for a valid body, otherwise 'invalid_json: ...' or 'schema_invalid: ...'.
    """
    schema_errors = F.coalesce(
        *(
            F.when(F.col("event_type") == feed.name, feed.validator("document"))
            for feed in feeds
        )
    )
    error_expr = f"""CASE
        WHEN is_blank THEN '{EMPTY_BODY_ERROR}'
        WHEN document IS NULL THEN 'invalid_json: the body is not exactly one JSON value'
        WHEN size(faults) > 0 THEN concat(
            'schema_invalid: ', array_join(transform(faults, fault -> concat(fault.path, ' is ', fault.problem)), '; '))
    END"""
    validated_df = with_column_once(parsed, "faults", schema_errors)
    return validated_df.withColumn("error", F.expr(error_expr)).drop(
        "is_blank", "faults"
    )


def to_log_rows(events: DataFrame) -> DataFrame:
    """Convert events to the event log schema. The payload is the parsed document; the raw body is not kept."""
    return events.withColumns(
        {"id": F.col("delivery_id"), "payload": payload()}
    ).select(EVENTS.columns)


def error_kind() -> Column:
    """Return an event's error category: the part of `error` before the first colon."""
    return F.substring_index("error", ":", 1)


def outcome() -> Column:
    """Return an event's validation outcome: 'valid', 'invalid_json' or 'schema_invalid'."""
    return F.coalesce(error_kind(), F.lit("valid")).alias("outcome")

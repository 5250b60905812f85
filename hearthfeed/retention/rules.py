"""Retention rules as DataFrame transformations. `plans.retention` applies them to a store."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthfeed.functions.times import DAY, HOUR, timestamp_lit
from hearthfeed.operators.budget import build_eviction_filter
from hearthfeed.operators.skew import join_skewed
from hearthfeed.schema.tables import EVENTS
from hearthfeed.sources.periods import repartition_by_period
from hearthfeed.workspace import staged


@dataclass(frozen=True)
class RetentionPolicy:
    """Retention limits for the store. Zero disables a TTL or row cap; the byte budget is always enforced.

    A deleted listing leaves a tombstone that blocks its stale versions. The tombstone expires `marker_days` after
    the last of them arrived, so that value should exceed the maximum delay or replay window of a delivery.
    """

    listing_days: int = 7
    event_hours: int = 24
    max_listings: int = 0
    max_events: int = 0
    payload_bytes: int = 8 * 2**30
    marker_days: int = 0

    def __post_init__(self) -> None:
        for name, value in vars(self).items():
            if not isinstance(value, int) or value < 0:
                raise ValueError(
                    f"{name} must be a whole number that is not negative, not {value!r}"
                )
        if self.payload_bytes == 0:
            raise ValueError("payload_bytes must be positive")


@dataclass(frozen=True)
class RetentionResult:
    """The result of evaluating a retention rule on `rows`.

    `fates` holds the retention status of each id and `deleted` holds the rows to delete. `spare` filters
    a DataFrame to the retained rows and works on any subset of `rows`, such as a few hours of the event log.
    """

    rows: DataFrame
    fates: DataFrame
    deleted: DataFrame
    spare: Callable[[DataFrame], DataFrame]

    @property
    def survivors(self) -> DataFrame:
        return self.spare(self.rows)


def is_expired(time_col: str, now: datetime, max_age: timedelta) -> Column:
    """Return whether `time_col` is strictly more than `max_age` before `now`. A zero `max_age` disables expiry."""
    return F.col(time_col) < timestamp_lit(now - max_age) if max_age else F.lit(False)


def evaluate_listing_retention(
    listings: DataFrame, now: datetime, policy: RetentionPolicy
) -> RetentionResult:
    """Expire listings by the sender's last-seen time, then cap the rest, retaining the most recently received."""
    expired = is_expired("meta_last_seen_at", now, policy.listing_days * DAY)
    over_cap = _build_row_cap_filter(
        listings.filter(~expired), "last_received_at", policy.max_listings
    )
    statuses = listings.select("id", _retention_status(expired, over_cap).alias("fate"))
    return RetentionResult(
        listings,
        statuses,
        listings.filter(expired | over_cap),
        lambda df: df.filter(~expired & ~over_cap),
    )


def evaluate_event_retention(
    events: DataFrame, listings: DataFrame, now: datetime, policy: RetentionPolicy
) -> RetentionResult:
    """Apply the event TTL and row cap. Events referenced by a listing are retained and don't count toward the cap."""
    referenced = listings.selectExpr(
        "last_webhook_event_id AS id", "true AS is_referenced"
    ).distinct()
    expired = is_expired("received_at", now, policy.event_hours * HOUR)
    over_cap = _build_row_cap_filter(
        events.filter(~expired).join(referenced, "id", "left_anti"),
        "received_at",
        policy.max_events,
    )

    def filter_retained(df: DataFrame) -> DataFrame:
        # Recent events hold nearly all payloads and are retained anyway, so they bypass the join and its shuffle.
        exempt_events = repartition_by_period(
            df.filter(expired | over_cap).join(referenced, "id", "left_semi"), EVENTS
        )
        return df.filter(~expired & ~over_cap).unionByName(exempt_events)

    status = F.when(F.col("is_referenced"), "referenced").otherwise(
        _retention_status(expired, over_cap)
    )
    statuses = events.join(referenced, "id", "left").select("id", status.alias("fate"))
    return RetentionResult(
        events,
        statuses,
        events.filter(expired | over_cap).join(referenced, "id", "left_anti"),
        filter_retained,
    )


def filter_children_by_listings(children: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the images or price points whose parent listing is in `listings`."""
    parent_ids = listings.selectExpr("id AS classified_id")
    return join_skewed(
        children, parent_ids, ["classified_id"], "left_semi", spread_by=children.columns
    )


def payload_size() -> Column:
    """Return the size of an event's payload in UTF-8 bytes, or null if it has no payload."""
    return F.octet_length("payload").cast("bigint")


def get_payload_sizes(events: DataFrame) -> DataFrame:
    """Return `id`, `received_at` and `bytes` for each event that has a payload."""
    return events.filter(F.isnotnull("payload")).select(
        "id", "received_at", payload_size().alias("bytes")
    )


def build_payload_eviction_filter(
    sizes: DataFrame, policy: RetentionPolicy
) -> Column | None:
    """Build a predicate for the events whose payloads must be evicted, or return None if all fit the budget.

    `sizes` is the output of `get_payload_sizes`. Events referenced by listings are not exempt, because
    eviction clears only the payload and retains the row.
    """
    return build_eviction_filter(
        sizes, "received_at", F.col("bytes"), policy.payload_bytes
    )


def _build_row_cap_filter(df: DataFrame, time_col: str, cap: int) -> Column:
    if not cap:
        return F.lit(False)
    with staged(df.select("id", time_col)) as projected:
        eviction_filter = build_eviction_filter(projected, time_col, F.lit(1), cap)
    return F.lit(False) if eviction_filter is None else eviction_filter


def _retention_status(expired: Column, over_cap: Column) -> Column:
    return F.when(expired, "expired").when(over_cap, "over_cap").otherwise("kept")

"""Dashboard cards computed from the listings table or the event log.

Every ranking has a tie-breaker because all items in an export share the same receive time. Cards that
accept `by` are grouped by those columns, so a single pass covers every filter combination.
The type, status and department cards accept either listings or the much smaller output of `aggregate_listings`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthfeed.functions.times import HOUR, MINUTE, floor_to_interval, timestamp_lit
from hearthfeed.ingest.feeds import feed_name
from hearthfeed.operators.ranking import top_n_per_key
from hearthfeed.operators.rows import union_by_name

TOTAL_LABEL = "(total)"
TOP_GROUPS = 20
TOP_DOMAINS = 5
LATEST_ROWS = 50
RECENT_WINDOW = 2 * HOUR


@dataclass(frozen=True)
class CardFilter:
    """The dashboard's two filters. Values must match exactly; None disables a filter."""

    transaction_type: str | None = None
    property_type: str | None = None

    def apply(self, listings: DataFrame) -> DataFrame:
        for column, value in vars(self).items():
            if value is not None:
                listings = listings.filter(F.col(column) == value)
        return listings


def aggregate_listings(listings: DataFrame) -> DataFrame:
    """Pre-aggregate counts and price totals by type, department and status. Four cards are derived from the result."""
    grouped = _ensure_aggregated(listings).groupBy(
        "property_type", "transaction_type", "location_department", "status_current"
    )
    return grouped.agg(
        *(F.sum(name).alias(name) for name in ("classifieds", "priced", "price_total"))
    )


def listings_by_type(listings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count listings per property type and transaction type."""
    group_keys = [*by, "property_type", "transaction_type"]
    return (
        _ensure_aggregated(listings)
        .groupBy(group_keys)
        .agg(_sum_classifieds())
        .orderBy(group_keys)
    )


def listings_by_status(listings: DataFrame) -> DataFrame:
    """Count listings per current status, most common first."""
    counts = (
        _ensure_aggregated(listings)
        .groupBy(F.col("status_current").alias("status"))
        .agg(_sum_classifieds())
    )
    return counts.orderBy(F.desc("classifieds"), "status")


def listings_by_department(listings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the departments with the most listings."""
    return _select_top_groups(
        _aggregate_by_department(listings, by), by, "classifieds", "department"
    ).drop("avg_price")


def department_prices(listings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the departments with the highest average asking price, along with their listing counts."""
    return _select_top_groups(
        _aggregate_by_department(listings, by), by, "avg_price", "department"
    )


def latest_listings(listings: DataFrame) -> DataFrame:
    """Return the most recently received listings."""
    latest = listings.orderBy(F.desc("last_received_at"), F.desc("id")).limit(
        LATEST_ROWS
    )
    return latest.selectExpr(
        "property_type",
        "transaction_type",
        "transaction_price_current AS price",
        "location_department AS department",
        "location_postcode AS postcode",
        "location_city_name AS city_name",
        "source_domain",
    )


def duplicated_properties_by_domain(
    listings: DataFrame, filter_values: DataFrame | None = None
) -> DataFrame:
    """Return the total property count at `rank` 0, then the domains with the most properties also listed elsewhere.

    `filter_values` holds the grouping columns and their values; each combination gets a total, even if it is 0.
    A domain's duplicate count is its property count minus the properties exclusive to it. Both are
    simple aggregates, which avoids joining or collecting each property's listings.
    """
    filter_values = (
        listings.sparkSession.range(1).select()
        if filter_values is None
        else filter_values
    )
    by = filter_values.columns
    domain = F.coalesce("source_domain", F.lit("(unknown)")).alias("domain")
    property_domains = listings.select(*by, "property_id", domain).distinct()
    exclusive_domain = F.when(
        F.min("domain") == F.max("domain"), F.min("domain")
    ).alias("sole_domain")
    properties = property_domains.groupBy(*by, "property_id").agg(exclusive_domain)
    # Rows with a null domain accumulate the overall total.
    property_deltas_sql = """inline(array(
        named_struct('domain', string(NULL), 'properties', 1),
        named_struct('domain', sole_domain, 'properties', if(sole_domain IS NULL, 0, -1))))"""
    count_deltas = union_by_name(
        [
            property_domains.selectExpr(*by, "domain", "1 AS properties"),
            properties.selectExpr(*by, property_deltas_sql),
            filter_values.selectExpr(*by, "0 AS properties"),
        ]
    )
    counts = count_deltas.groupBy(*by, "domain").agg(
        F.sum("properties").alias("properties")
    )
    sort_order = [F.isnotnull("domain"), F.desc("properties"), F.asc("domain")]
    top_domains = top_n_per_key(
        counts.filter("domain IS NULL OR properties > 0"),
        by,
        sort_order,
        1 + TOP_DOMAINS,
    )
    return top_domains.selectExpr(
        *by,
        "rank - 1 AS rank",
        f"coalesce(domain, '{TOTAL_LABEL}') AS source_domain",
        "properties",
    )


def listings_per_property(listings: DataFrame) -> DataFrame:
    """Return a histogram of listings per property. Bin labels are strings, sorted numerically."""
    listing_counts = listings.groupBy("property_id").agg(F.count("*").alias("listings"))
    histogram = (
        listing_counts.groupBy("listings")
        .agg(F.count("*").alias("properties"))
        .orderBy("listings")
    )
    return histogram.selectExpr(
        "string(listings) AS listings_per_property", "properties"
    )


def latest_properties(listings: DataFrame) -> DataFrame:
    """Return the most recently updated properties, with their lowest price and the attributes of their latest listing."""
    display_columns = (
        "property_type",
        "transaction_type",
        "location_department",
        "location_postcode",
        "location_city_name",
    )
    properties = listings.groupBy("property_id").agg(
        F.max(F.struct("last_received_at", "id", *display_columns)).alias("newest"),
        F.count("*").alias("classifieds"),
        F.min("transaction_price_current").alias("price"),
    )
    latest = properties.orderBy(F.desc("newest.last_received_at"), "property_id").limit(
        LATEST_ROWS
    )
    return latest.selectExpr(
        "newest.property_type",
        "newest.transaction_type",
        "classifieds",
        "price",
        "newest.location_department AS department",
        "newest.location_postcode AS postcode",
        "newest.location_city_name AS city_name",
    )


def events_per_minute(events: DataFrame, now: datetime) -> DataFrame:
    """Count recent events per minute. Minutes with no events are omitted."""
    minute = floor_to_interval("received_at", MINUTE).alias("minute")
    return (
        _filter_recent_events(events, now)
        .groupBy(minute)
        .agg(F.count("*").alias("events"))
        .orderBy("minute")
    )


def parse_validity(events: DataFrame) -> DataFrame:
    """Count valid and invalid events, based on whether `error` is null."""
    validity = F.when(F.isnull("error"), "valid").otherwise("invalid").alias("validity")
    return (
        events.groupBy(validity).agg(F.count("*").alias("events")).orderBy("validity")
    )


def events_by_type(events: DataFrame, now: datetime) -> DataFrame:
    """Count recent events per feed, highest count first."""
    counts = (
        _filter_recent_events(events, now)
        .groupBy(feed_name())
        .agg(F.count("*").alias("events"))
    )
    return _select_top_groups(counts, (), "events", "event_type")


def latest_events(events: DataFrame) -> DataFrame:
    """Return the most recent events in the log, without their payloads."""
    latest = events.orderBy(F.desc("received_at"), F.desc("id")).limit(LATEST_ROWS)
    return latest.select(
        "received_at", "event_type", "request_ip", "body_sha256", "error"
    )


def _ensure_aggregated(listings: DataFrame) -> DataFrame:
    """Return pre-aggregated input unchanged; otherwise add the aggregate columns, treating each listing as a group of one."""
    if "price_total" in listings.columns:
        return listings
    price_column = "transaction_price_current"
    return listings.selectExpr(
        "*",
        "1 AS classifieds",
        f"nvl2({price_column}, 1, 0) AS priced",
        f"{price_column} AS price_total",
    )


def _sum_classifieds() -> Column:
    return F.sum("classifieds").alias("classifieds")


def _aggregate_by_department(listings: DataFrame, by: Sequence[str]) -> DataFrame:
    grouped = _ensure_aggregated(listings).groupBy(
        *by, F.col("location_department").alias("department")
    )
    return grouped.agg(
        _sum_classifieds(),
        F.try_divide(F.sum("price_total"), F.sum("priced")).alias("avg_price"),
    )


def _select_top_groups(
    groups: DataFrame, by: Sequence[str], metric_column: str, label_column: str
) -> DataFrame:
    """Return the top groups by `metric_column`: sorted overall, or with a `rank` within each value of `by`."""
    sort_order = [F.desc(metric_column), F.asc(label_column)]
    return (
        top_n_per_key(groups, by, sort_order, TOP_GROUPS)
        if by
        else groups.orderBy(sort_order).limit(TOP_GROUPS)
    )


def _filter_recent_events(events: DataFrame, now: datetime) -> DataFrame:
    return events.filter(F.col("received_at") > timestamp_lit(now - RECENT_WINDOW))

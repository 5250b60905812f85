"""Supply metrics: property-level rollups, amenities and time on market."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthfeed.functions.times import DAY, micros, micros_between
from hearthfeed.schema.tables import LISTINGS

AMENITY_COLUMNS = tuple(
    column.name
    for column in LISTINGS.attributes
    if column.type == "boolean" and column.name.startswith("property_")
)


def properties(listings: DataFrame) -> DataFrame:
    """Roll listings up to one row per property in a single group-by that supports partial aggregation."""

    def latest_non_null(column: str) -> Column:
        return F.max_by(
            column, F.when(F.isnotnull(column), F.struct("last_received_at", "id"))
        )

    return listings.groupBy("property_id").agg(
        F.count("*").alias("classifieds"),
        F.count_distinct("source_domain").alias("domains"),
        F.min("transaction_price_current").alias("min_price"),
        F.max("transaction_price_current").alias("max_price"),
        F.min(F.struct("transaction_price_current", "id"))["id"].alias(
            "cheapest_listing_id"
        ),
        F.min("meta_first_seen_at").alias("first_seen_at"),
        F.max("last_received_at").alias("last_received_at"),
        latest_non_null("property_type").alias("property_type"),
        latest_non_null("transaction_type").alias("transaction_type"),
        latest_non_null("location_department").alias("department"),
        latest_non_null("property_area").alias("area"),
        latest_non_null("energy_dpe_label").alias("dpe_label"),
    )


def compute_amenity_prices(listings: DataFrame) -> DataFrame:
    """Count listings per market where each amenity is true, false or null, with average prices with and without it."""
    market_keys = ["transaction_type", "property_type"]
    priced_listings = listings.withColumnRenamed("transaction_price_current", "price")
    amenity_flags = priced_listings.unpivot(
        [*market_keys, "price"], list(AMENITY_COLUMNS), "amenity", "present"
    )
    return amenity_flags.groupBy(*market_keys, "amenity").agg(
        F.expr("count_if(present) AS with_count"),
        F.expr("count_if(NOT present) AS without_count"),
        F.expr("count_if(present IS NULL) AS unknown_count"),
        F.expr("avg(price) FILTER (WHERE present) AS avg_price_with"),
        F.expr("avg(price) FILTER (WHERE NOT present) AS avg_price_without"),
    )


def compute_survival_curves(listings: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier estimates of the share of listings still active after each number of days.

    Listings that have not been removed are right-censored at the time they were last seen. The window
    functions run on data pre-aggregated to one row per market and day.
    """
    market_keys = ["transaction_type", "property_type"]
    age = micros_between(
        "meta_first_seen_at", F.coalesce("meta_removed_at", "meta_last_seen_at")
    )
    daily_counts = (
        listings.withColumn("age", age)
        .filter("age >= 0")
        .groupBy(*market_keys, F.expr(f"int(age div {micros(DAY)}) AS days"))
        .agg(F.count("*").alias("ended"), F.count("meta_removed_at").alias("removed"))
    )
    market_window = Window.partitionBy(market_keys)
    removals = daily_counts.withColumn(
        "at_risk", F.sum("ended").over(market_window.orderBy(F.desc("days")))
    ).filter("removed > 0")
    survival = F.product(F.expr("1 - removed / at_risk")).over(
        market_window.orderBy("days")
    )
    return removals.select(
        *market_keys, "days", "at_risk", "removed", survival.alias("survival")
    )

"""Price statistics. Medians are exact and scale to markets of any size."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthfeed.functions.sql import array_sql
from hearthfeed.functions.times import timestamp_lit_sql
from hearthfeed.operators.medians import compute_exact_medians
from hearthfeed.operators.ranking import latest_per_key
from hearthfeed.operators.rows import join_null_safe
from hearthfeed.operators.skew import join_skewed
from hearthfeed.workspace import materialize


def with_unit_price(listings: DataFrame) -> DataFrame:
    """Filter to listings with a positive price and a positive, finite area, and add the price per square metre."""
    valid_listings = listings.filter(
        "transaction_price_current > 0 AND property_area > 0 AND property_area < float('inf')"
    )
    return valid_listings.withColumn(
        "unit_price",
        F.expr("try_divide(transaction_price_current, double(property_area))"),
    )


def build_price_cube(listings: DataFrame) -> DataFrame:
    """Aggregate counts and prices per transaction type by property type and department; null marks a subtotal."""
    dimensions = ["transaction_type", "property_type", "department"]
    exploded = (
        listings.withColumnsRenamed({"transaction_price_current": "price"})
        .withColumn("property_type", F.expr("explode(array(property_type, NULL))"))
        .withColumn("department", F.expr("explode(array(location_department, NULL))"))
    )
    totals = exploded.groupBy(dimensions).agg(
        F.count_distinct("property_id").alias("properties"),
        F.avg("price").alias("mean"),
    )
    return join_null_safe(
        totals, compute_exact_medians(exploded, dimensions, "price"), dimensions
    ).selectExpr(
        *dimensions,
        "size AS classifieds",
        "properties",
        "mean AS avg_price",
        "median AS median_price",
    )


def get_month_starts(end_date: date, num_months: int) -> list[date]:
    """Return the first day of each of the last `num_months` months, ending with the month of `end_date`."""
    end_month = end_date.year * 12 + end_date.month - 1
    return [
        date(month // 12, month % 12 + 1, 1)
        for month in range(end_month - num_months + 1, end_month + 1)
    ]


def compute_asking_prices_as_of(
    listings: DataFrame, price_points: DataFrame, as_of_dates: Sequence[date]
) -> DataFrame:
    """Compute the active listing count and median price per market as of midnight UTC on each date.

    A single aggregation finds each listing's price on all dates, which avoids joining or sorting the price history.
    """
    cutoffs = {
        day: timestamp_lit_sql(datetime.combine(day, time())) for day in as_of_dates
    }
    prices_sql = array_sql(
        f"struct(DATE '{day}' AS month, {cutoff} AS at, max_by(value, if(timestamp <= {cutoff}, timestamp, NULL)) AS price)"
        for day, cutoff in cutoffs.items()
    )
    price_snapshots = price_points.groupBy(F.col("classified_id").alias("id")).agg(
        F.expr(prices_sql).alias("prices")
    )
    active_listings = (
        listings.withColumnRenamed("location_department", "department")
        .join(price_snapshots, "id")
        .selectExpr("*", "inline(prices)")
        .filter(
            "meta_first_seen_at <= at AND at < coalesce(meta_removed_at, meta_last_seen_at)"
        )
    )
    medians = compute_exact_medians(
        active_listings, ["month", "transaction_type", "department"], "price"
    )
    return medians.withColumnsRenamed({"size": "listings", "median": "median_price"})


def compute_gross_yields(listings: DataFrame) -> DataFrame:
    """Compute median annual rent divided by median sale price, both per square metre, by town and property type.

    Listings are deduplicated to the latest one per property and transaction type.
    """
    priced_listings = with_unit_price(listings).filter(
        "transaction_type IN ('rent', 'sale')"
    )
    latest_listings = latest_per_key(
        priced_listings, ["property_id", "transaction_type"], ["last_received_at", "id"]
    )
    medians = compute_exact_medians(
        latest_listings,
        ["location_city_insee_code", "property_type", "transaction_type"],
        "unit_price",
    )
    pivot_exprs = (
        f"max(if(transaction_type = '{txn_type}', struct(size, median), NULL)) AS {txn_type}"
        for txn_type in ("rent", "sale")
    )
    markets = medians.groupBy("location_city_insee_code", "property_type").agg(
        *map(F.expr, pivot_exprs)
    )
    return markets.filter("rent IS NOT NULL AND sale IS NOT NULL").selectExpr(
        "location_city_insee_code AS insee_code",
        "property_type",
        "rent.size AS rent_properties",
        "sale.size AS sale_properties",
        "rent.median AS rent_per_m2",
        "sale.median AS sale_per_m2",
        "12 * rent.median / sale.median AS gross_yield",
    )


def find_unit_price_outliers(listings: DataFrame, factor: int = 4) -> DataFrame:
    """Return listings whose unit price is more than `factor` times above or below their local market's median."""
    market_keys = ["transaction_type", "property_type", "location_department"]
    priced_listings = with_unit_price(listings)
    medians = materialize(
        compute_exact_medians(priced_listings, market_keys, "unit_price")
    )
    side_sql = f"CASE WHEN unit_price > median * {factor} THEN 'high' WHEN unit_price < median / {factor} THEN 'low' END"
    return (
        join_skewed(priced_listings, medians, market_keys, spread_by=["id"])
        .selectExpr(
            "id",
            f"{side_sql} AS side",
            "unit_price",
            "median AS median_unit_price",
            "size AS peers",
        )
        .filter("side IS NOT NULL")
    )

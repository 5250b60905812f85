"""Predefined market queries over a folder of landed tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hearthfeed.defaults import AS_OF
from hearthfeed.market.portals import (
    get_top_publishers,
    compute_portal_completeness,
    compute_portal_overlap,
)
from hearthfeed.market.prices import (
    compute_asking_prices_as_of,
    compute_gross_yields,
    get_month_starts,
    build_price_cube,
    find_unit_price_outliers,
)
from hearthfeed.market.supply import (
    compute_amenity_prices,
    properties,
    compute_survival_curves,
)
from hearthfeed.schema.tables import LISTINGS, PRICE_POINTS
from hearthfeed.sources.landed import read_table
from hearthfeed.workspace import new_output_path, write_table


def property_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll listings up into a property-level table, which the store does not provide, and write it."""
    return write_table(
        properties(read_table(spark, sf_dir, LISTINGS)),
        new_output_path(spark, "properties"),
    )


def domain_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the properties shared by each pair of portals, and how many of them each portal listed first."""
    return compute_portal_overlap(read_table(spark, sf_dir, LISTINGS))


def field_completeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the non-null rate of each optional column per portal."""
    return compute_portal_completeness(read_table(spark, sf_dir, LISTINGS))


def publisher_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top three professional publishers in each department."""
    return get_top_publishers(read_table(spark, sf_dir, LISTINGS))


def market_cube(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return counts and prices by property type and department, with all subtotals."""
    return build_price_cube(read_table(spark, sf_dir, LISTINGS))


def monthly_asking_prices(
    spark: SparkSession, sf_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the median asking price per department at the start of each of the last twelve months."""
    listings, price_points = (
        read_table(spark, sf_dir, table) for table in (LISTINGS, PRICE_POINTS)
    )
    return compute_asking_prices_as_of(
        listings, price_points, get_month_starts(now.date(), 12)
    )


def time_on_market(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return survival curves for the time until a listing is removed."""
    return compute_survival_curves(read_table(spark, sf_dir, LISTINGS))


def rental_yield(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the gross rental yield per town and property type."""
    return compute_gross_yields(read_table(spark, sf_dir, LISTINGS))


def amenity_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the frequency of each amenity and the average listing price with and without it."""
    return compute_amenity_prices(read_table(spark, sf_dir, LISTINGS))


def price_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return listings whose price per square metre is an outlier in their local market."""
    return find_unit_price_outliers(read_table(spark, sf_dir, LISTINGS))

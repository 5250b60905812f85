"""Predefined approximate queries over a directory of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthfeed.schema.tables import LISTINGS, SNAPSHOTS
from hearthfeed.sketches import estimates
from hearthfeed.sources.landed import read_table
from hearthfeed.workspace import new_output_path, write_table


def approx_distinct_properties(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate distinct listings and properties per day and week."""
    sketches = estimates.daily_sketches(read_table(spark, sf_dir, SNAPSHOTS))
    return estimates.estimate_distinct_by_period(
        write_table(sketches, new_output_path(spark, "daily-sketches"))
    )


def approx_price_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate p10, p50 and p90 asking prices for each local market."""
    return estimates.estimate_price_quantiles(read_table(spark, sf_dir, LISTINGS))


def approx_busiest_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the listings that account for at least 0.5% of all landed snapshots."""
    return estimates.find_frequent_listings(read_table(spark, sf_dir, SNAPSHOTS))


def approx_feed_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate feed lag percentiles per source domain and day."""
    return estimates.estimate_lag_quantiles(read_table(spark, sf_dir, SNAPSHOTS))

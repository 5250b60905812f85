"""Predefined history queries over a directory of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthfeed.history.listings import (
    compute_daily_inventory,
    find_stale_snapshots,
    build_validity_periods,
)
from hearthfeed.history.prices import accumulate_price_history, detect_price_changes
from hearthfeed.schema.tables import PRICE_POINTS, SNAPSHOTS
from hearthfeed.sources.landed import read_table
from hearthfeed.workspace import new_output_path, write_table


def listing_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each listing's validity periods, during which its status, price and property are unchanged."""
    return write_table(
        build_validity_periods(read_table(spark, sf_dir, SNAPSHOTS)),
        new_output_path(spark, "listing-history"),
    )


def daily_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the end-of-day inventory of available listings."""
    return compute_daily_inventory(read_table(spark, sf_dir, SNAPSHOTS))


def stale_overwrites(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return stale versions that arrived out of order and overwrite newer ones under last-arrival-wins."""
    return find_stale_snapshots(read_table(spark, sf_dir, SNAPSHOTS))


def price_history_accumulate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the full price history, combining the stored price points with all snapshots."""
    return accumulate_price_history(
        read_table(spark, sf_dir, PRICE_POINTS), read_table(spark, sf_dir, SNAPSHOTS)
    )


def price_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every price increase and decrease in the stored price histories."""
    return detect_price_changes(read_table(spark, sf_dir, PRICE_POINTS))

"""Distinct counts, quantiles and heavy hitters estimated with Spark's built-in sketches."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthfeed.functions.times import utc_day, week_start
from hearthfeed.history.snapshots import select_snapshot_attributes
from hearthfeed.operators.rows import union_by_name

# 2^14 registers: 16 kB per sketch for a standard error of 0.8%.
_HLL_LG_K = 14
_DISTINCT_COUNT_COLUMNS = {"listings": "listing_id", "properties": "property_id"}
_PRICE_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
_LAG_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
# Per-task sketches are first merged into this many groups to keep the final merge small.
_MERGE_GROUPS = 256


def daily_sketches(snapshots: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of the distinct `listings` and `properties` for each UTC day."""
    by_day = select_snapshot_attributes(snapshots, "property_id").groupBy(
        utc_day("received_at").alias("day")
    )
    return by_day.agg(
        *(
            F.hll_sketch_agg(column, _HLL_LG_K).alias(name)
            for name, column in _DISTINCT_COUNT_COLUMNS.items()
        )
    )


def estimate_distinct_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct listings and properties per day and per week, using only the output of `daily_sketches`."""
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in _DISTINCT_COUNT_COLUMNS
    ]
    return union_by_name(
        sketches.groupBy(
            F.lit(grain).alias("grain"), period_start.alias("period_start")
        ).agg(*estimates)
        for grain, period_start in {
            "day": F.col("day"),
            "week": week_start("day"),
        }.items()
    )


def estimate_price_quantiles(listings: DataFrame) -> DataFrame:
    """Estimate p10, p50 and p90 asking prices by transaction type, property type and department."""
    market_keys = [
        "transaction_type",
        "property_type",
        F.col("location_department").alias("department"),
    ]
    return _estimate_quantiles(
        listings,
        market_keys,
        "transaction_price_current",
        "classifieds",
        _PRICE_QUANTILES,
    )


def estimate_lag_quantiles(snapshots: DataFrame) -> DataFrame:
    """Estimate quantiles of feed lag (`last_seen_at` to `received_at`, in milliseconds) per day and source domain."""
    with_last_seen = select_snapshot_attributes(
        snapshots, "source_domain", "last_seen_at"
    ).filter("last_seen_at IS NOT NULL")
    lags = with_last_seen.select(
        "snapshot_id",
        utc_day("received_at").alias("day"),
        F.expr("coalesce(source_domain, '(unknown)') AS source_domain"),
        F.expr("unix_millis(received_at) - unix_millis(last_seen_at) AS lag"),
    ).distinct()
    return _estimate_quantiles(
        lags, ["day", "source_domain"], "lag", "snapshots", _LAG_QUANTILES
    )


def find_frequent_listings(
    snapshots: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Return every listing with at least `min_share` of all rows, and none with less than `min_share - tolerance`.

    Uses a single-pass frequent-items sketch whose count error is at most 3.5 / sketch_size of the total rows.
    The sketch is sized for a quarter of the tolerance, and the threshold is the midpoint of the tolerance band.
    """
    if not 0 < tolerance < min_share:
        raise ValueError("the tolerance must be positive and below the share")
    sketch_size = math.ceil(4 * 3.5 / tolerance)
    top_k = math.ceil(1 / (min_share - tolerance))
    with_merge_group = select_snapshot_attributes(snapshots).withColumn(
        "merge_group", F.spark_partition_id() % _MERGE_GROUPS
    )
    sketches = with_merge_group.groupBy("merge_group").agg(
        F.expr(f"approx_top_k_accumulate(listing_id, {sketch_size}) AS sketch"),
        F.count("*").alias("total"),
    )
    return (
        # Group by a constant so that empty input, which has no sketch to combine, produces no rows.
        sketches.groupBy(F.lit(True))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {sketch_size}) AS sketch"),
            F.sum("total").alias("total"),
        )
        .selectExpr("total", f"inline(approx_top_k_estimate(sketch, {top_k}))")
        .filter(F.col("count") >= F.col("total") * (min_share - tolerance / 2))
        .selectExpr("item AS listing_id", "count AS versions")
    )


def _estimate_quantiles(
    df: DataFrame,
    keys: Sequence[Column | str],
    value_col: str,
    count_alias: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute the exact row count and approximate quantiles (rank error at most 0.1%) for each group."""
    percentiles = F.percentile_approx(
        value_col, list(quantiles.values()), accuracy=1000
    )
    quantile_cols = (
        percentiles[index].alias(name) for index, name in enumerate(quantiles)
    )
    return df.groupBy(*keys).agg(F.count("*").alias(count_alias), *quantile_cols)

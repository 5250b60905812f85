"""Retain the newest rows that fit a budget, without a single-partition sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthfeed.operators.timeline import Timeline, sum_before


def build_eviction_filter(
    df: DataFrame, time_col: str, weight: Column, budget: int
) -> Column | None:
    """Build a predicate matching the oldest rows to evict so that the remaining weight is at most `budget`.

    Rows are evicted strictly in (`time_col`, `id`) order. Returns None if all rows fit the budget.
    `df` is scanned several times, so pass a narrow table. The predicate compares against the last
    evicted row, so the caller can apply it to the wide table without a join.
    """
    weights_df = df.select(
        F.unix_micros(time_col).alias("micros"), "id", weight.alias("weight")
    )
    excess = (weights_df.agg(F.sum("weight")).first()[0] or 0) - budget
    if excess <= 0:
        return None
    cumulative_df = (
        Timeline.of(weights_df, [], ["micros", "id"])
        .measure(freed=sum_before("weight"))
        .rows
    )
    cutoff = (
        cumulative_df.filter(F.col("freed") < excess)
        .agg(F.max(F.struct("micros", "id")))
        .first()[0]
    )

    cutoff_time = F.timestamp_micros(F.lit(cutoff.micros))
    return (F.col(time_col) < cutoff_time) | (
        (F.col(time_col) == cutoff_time) & (F.col("id") <= cutoff.id)
    )

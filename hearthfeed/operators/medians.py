"""Exact medians for groups of any size.

Spark's `median` holds all distinct values of a group in one task's memory. This module builds a
histogram first, then locates the median with a cumulative count that is distributed across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthfeed.operators.timeline import Timeline, sum_before, total
from hearthfeed.workspace import materialize


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per key with the count (`size`) and `median` of its non-null values.

    For an even count, the median is the mean of the two middle values. Null keys form their own group.
    """
    histogram_df = materialize(
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_rows"))
    )
    cumulative_df = (
        Timeline.of(histogram_df, keys, [value_col])
        .measure(_below=sum_before("_rows"), size=total("_rows"))
        .rows
    )
    middle_df = cumulative_df.filter(
        "2 * _below <= size AND size <= 2 * (_below + _rows)"
    )
    return middle_df.groupBy(*keys).agg(
        F.max("size").alias("size"), F.avg(value_col).alias("median")
    )

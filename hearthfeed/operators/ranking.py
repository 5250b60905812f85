"""The first rows of each group.

A `row_number` filter is planned as a group limit on both sides of the shuffle, so each map task
sends at most `count` rows per key and a hot key never lands whole on one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[Column | str],
    count: int,
) -> DataFrame:
    """The first `count` rows of each key in `order`, with `rank` from 1."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= count)


def latest_per_key(
    rows: DataFrame, keys: Sequence[Column | str], order: Sequence[str]
) -> DataFrame:
    """The row of each key with the greatest values in the `order` columns."""
    return top_n_per_key(rows, keys, [F.desc(column) for column in order], 1).drop(
        "rank"
    )

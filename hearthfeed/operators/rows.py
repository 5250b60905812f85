"""General-purpose DataFrame helpers used throughout the library."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthfeed.operators.skew import join_skewed


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated exactly once per row.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference. It cannot push a filter below the generator that produces the filtered column.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan evenly across the cores if it has too few partitions. Large scans are not shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    task_waves = max(1, math.ceil(df.rdd.getNumPartitions() / cores))
    return df.repartition(task_waves * cores) if task_waves < 4 else df


def shared_scan(df: DataFrame, key: str, max_readers: int = 8) -> DataFrame:
    """Like `spread`, but without a shuffle: several tasks read each file split, each keeping one hash bucket of `key`.

    Useful when processing a row costs far more than reading it. A scan that saturates the cores is returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= 4 * cores:
        return df
    # Each Parquet row group is assigned to a single split, so many splits may be empty.
    non_empty_partitions = df.groupBy(F.spark_partition_id()).count().count()
    num_readers = min(cores // max(non_empty_partitions, 1), max_readers)
    if num_readers < 2:
        return df
    return union_by_name(
        df.filter(F.pmod(F.hash(key), F.lit(num_readers)) == bucket)
        for bucket in range(num_readers)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return a single row with each table's row count in a column named after its key in `tables`."""
    tagged_df = union_by_name(
        table.selectExpr(f"{i} AS source") for i, table in enumerate(tables.values())
    )
    return tagged_df.selectExpr(
        *(f"count_if(source = {i}) AS {name}" for i, name in enumerate(tables))
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on `keys` using null-safe equality."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def join_without_broadcast(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Force an inner sort-merge join, since Spark's size estimates ignore the rows that `explode` adds."""
    return left.hint("merge").join(right, list(keys))


def filter_by_batch_keys(
    stored_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Return the stored rows whose key is in the batch. A small batch is broadcast, so the table is not shuffled."""
    return stored_df.join(batch_df.select(key).distinct(), key, "left_semi")


def replace_groups(
    stored_df: DataFrame,
    new_df: DataFrame,
    keys: DataFrame,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Return `stored_df` with all rows matching `keys` removed and `new_df` appended.

    If a key can have many stored rows, pass the columns that distinguish them as `spread_by` to salt the join.
    """
    if spread_by:
        return new_df.unionByName(
            join_skewed(stored_df, keys, keys.columns, "left_anti", spread_by=spread_by)
        )
    return new_df.unionByName(stored_df.join(keys, keys.columns, "left_anti"))

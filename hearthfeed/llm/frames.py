"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthfeed.operators.rows import join_null_safe
from hearthfeed.workspace import materialize

Batches = Iterator[pa.RecordBatch]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame) -> DataFrame:
    """Materialize `df` as a table in the shared directory and clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition `df` if it has fewer partitions than the default parallelism; otherwise return it unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def to_utf8_bytes(column: str) -> Column:
    """Cast a string column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def wrap_row(docs: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct so that `columns` can be added without name collisions."""
    return docs.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in columns.items()),
    )


def unwrap_row(wrapped_df: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the `row` struct and add `columns`, replacing any original column of the same name."""
    original_cols = {
        name.lower(): F.col("row")[name].alias(name)
        for name in wrapped_df.schema["row"].dataType.names
    }
    return wrapped_df.select(
        *(
            original_cols | {name: value.alias(name) for name, value in columns.items()}
        ).values()
    )


def join_annotations(
    docs: DataFrame, annotations_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join wide document rows to their narrow annotations with a shuffle hash join.

    Annotations grow with the corpus, so they are never broadcast. Only the narrow side is held in memory,
    one partition at a time, and the document text is never sorted.
    """
    return docs.join(annotations_df.hint("shuffle_hash"), key, how)


def with_prefix_sums(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str], **weights: Column
) -> DataFrame:
    """Add a column for each weight holding its sum over the preceding rows of the same group.

    Rows are range-partitioned by `group_cols` and `order`, so a large group spans many tasks. Each partition
    computes local prefix sums and adds the total of the preceding partitions as an offset. Only a partition's
    first group can start in an earlier one, so at most one offset per partition is broadcast. The order of
    tied rows is undefined.
    """
    ranged_df = df.withColumn("_range", F.spark_partition_id()).repartitionByRange(
        *group_cols, *order, "_range"
    )
    weighted_df = written(
        ranged_df.withColumns({**weights, "_range": F.spark_partition_id()})
    )

    preceding_rows = Window.rowsBetween(Window.unboundedPreceding, -1)
    offset_window = preceding_rows.partitionBy(*group_cols).orderBy("_range")
    local_window = preceding_rows.partitionBy(*group_cols, "_range").orderBy(*order)
    offsets_df = (
        weighted_df.groupBy(*group_cols, "_range")
        .agg(*(F.sum(name).alias(name) for name in weights))
        .select(
            *group_cols,
            "_range",
            F.struct(
                *(F.sum(name).over(offset_window).alias(name) for name in weights)
            ).alias("_carry"),
        )
        .filter(F.col("_carry")[next(iter(weights))].isNotNull())
    )
    prefix_sums = {
        name: F.zeroifnull(F.sum(name).over(local_window))
        + F.zeroifnull(F.col("_carry")[name])
        for name in weights
    }
    joined_df = join_null_safe(
        weighted_df, F.broadcast(offsets_df), [*group_cols, "_range"], "left"
    )
    return joined_df.withColumns(prefix_sums).drop("_range", "_carry")


def map_groups(
    df: DataFrame, key: str, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` to the batches of each run of equal values in the integer column `key`.

    The caller must partition and sort `df`. Unlike `applyInArrow`, this preserves row order within a group,
    so `func` can read the leading rows it needs and stream the rest.
    """

    def apply_per_group(batches: Batches) -> Batches:
        runs = (
            run
            for batch in batches
            for run in split_by_label(batch, batch[key].to_numpy())
        )
        for _, group in groupby(runs, lambda run: run[key][0].as_py()):
            yield from func(group)

    return df.mapInArrow(
        lambda batches: coalesce_batches(apply_per_group(batches), 2**20, 1024), schema
    )


def split_by_label(batch: pa.RecordBatch, labels: np.ndarray) -> Batches:
    """Split a batch into runs of consecutive rows with the same label."""
    boundaries = [0, *(np.flatnonzero(labels[1:] != labels[:-1]) + 1), len(batch)]
    return (batch[start:end] for start, end in pairwise(boundaries) if start < end)


def coalesce_batches(batches: Batches, target_bytes: int, target_rows: int) -> Batches:
    """Concatenate consecutive batches until they reach `target_bytes` or `target_rows`."""
    buffered, num_bytes, num_rows = [], 0, 0
    for batch in batches:
        buffered.append(batch)
        num_bytes = num_bytes + batch.nbytes
        num_rows = num_rows + len(batch)
        if num_bytes >= target_bytes or num_rows >= target_rows:
            yield pa.concat_batches(buffered)
            buffered, num_bytes, num_rows = [], 0, 0
    if num_rows:
        yield pa.concat_batches(buffered)

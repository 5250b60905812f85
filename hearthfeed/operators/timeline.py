"""Skew-resistant window functions that stay parallel when one key holds most of the rows.

A standard window sorts all rows of a key in one task. A `Timeline` instead range-partitions every
large key into evenly sized chunks and evaluates the window per chunk. Values needed from other
chunks come from one summary row per chunk. Chunk boundaries only affect how work is distributed:
results match those of the standard window.

Small keys are not split and need no summary, so the rows are shuffled once, as in a standard window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hearthfeed.operators.rows import join_null_safe

# Bounds the size of both broadcast tables (boundaries and chunk summaries), regardless of row count.
MAX_CHUNKS = 16_384
_CHUNKS_PER_PARTITION = 4
_MAX_CHUNK_ROWS = 5_000_000
# Oversampling by a factor of n and splitting at every n-th sample evens out the chunk sizes.
_SAMPLES_PER_CHUNK = 16


@dataclass(frozen=True)
class ChunkedWindowFunction:
    """A window function that can be evaluated chunk by chunk.

    `over` is applied to the rows within a chunk and again to the `summary` values across a key's
    chunks; `merge` combines the two results, in that order.
    """

    column: str
    over: Callable[[str, WindowSpec], Column]
    summary: Callable[[str], Column]
    merge: Callable[[Column, Column], Column]


def lag(column: str) -> ChunkedWindowFunction:
    """Return the value from the previous row. Wrap nullable values in a struct."""
    return ChunkedWindowFunction(
        column,
        lambda c, window: F.lag(c).over(window),
        lambda c: F.max_by(c, "_position"),
        F.coalesce,
    )


def lead(column: str) -> ChunkedWindowFunction:
    """Return the value from the next row. Wrap nullable values in a struct."""
    return ChunkedWindowFunction(
        column,
        lambda c, window: F.lead(c).over(window),
        lambda c: F.min_by(c, "_position"),
        F.coalesce,
    )


def sum_before(column: str) -> ChunkedWindowFunction:
    """Return the sum over all preceding rows of the key, or 0 for the first row."""
    return _aggregate_before(
        column,
        F.sum,
        lambda in_chunk, cross_chunk: F.zeroifnull(in_chunk)
        + F.zeroifnull(cross_chunk),
    )


def max_before(column: str) -> ChunkedWindowFunction:
    """Return the maximum over all preceding rows of the key."""
    return _aggregate_before(column, F.max, F.greatest)


def min_before(column: str) -> ChunkedWindowFunction:
    """Return the minimum over all preceding rows of the key."""
    return _aggregate_before(column, F.min, F.least)


def total(column: str) -> ChunkedWindowFunction:
    """Return the sum over all rows of the key."""

    def over(name: str, window: WindowSpec) -> Column:
        return F.sum(name).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )

    return ChunkedWindowFunction(
        column,
        over,
        F.sum,
        lambda in_chunk, cross_chunk: F.coalesce(cross_chunk, in_chunk),
    )


def _aggregate_before(
    column: str,
    aggregate: Callable[[str], Column],
    merge: Callable[[Column, Column], Column],
) -> ChunkedWindowFunction:
    def over(name: str, window: WindowSpec) -> Column:
        return aggregate(name).over(window.rowsBetween(Window.unboundedPreceding, -1))

    return ChunkedWindowFunction(column, over, aggregate, merge)


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within keys and assigned to chunks. Build one with `Timeline.of`."""

    _chunked: DataFrame
    keys: tuple[str, ...]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Timeline:
        """Order `df` within `keys`, or globally if `keys` is empty.

        `order` must uniquely identify each row within a key. The input is scanned several times, so
        pass a table or a materialized DataFrame.
        """
        row_count = df.count()
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        num_chunks = min(
            MAX_CHUNKS,
            max(_CHUNKS_PER_PARTITION * num_partitions, row_count // _MAX_CHUNK_ROWS),
        )
        df = df.withColumn("_position", F.struct(*order))

        boundaries_df = _cuts(
            df, keys, row_count, probes=num_chunks * _SAMPLES_PER_CHUNK
        )
        if keys:
            df = join_null_safe(df, F.broadcast(boundaries_df), keys, "left")
        else:
            df = df.withColumn("_cuts", boundaries_df.scalar())
        return cls(_assign_chunks(df, num_chunks), tuple(keys))

    @property
    def rows(self) -> DataFrame:
        return self._chunked.drop("_position", "_chunk", "_is_cut")

    @property
    def chunk_window(self) -> WindowSpec:
        """An ordered window over a single chunk, for callers that can tolerate chunk boundaries."""
        # `_is_cut` is determined by the key. Including it lets a later summary push its filter on
        # split keys down to the scan.
        return Window.partitionBy(*self.keys, "_chunk", "_is_cut").orderBy("_position")

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Timeline:
        """Filter rows or add columns, preserving the chunks and therefore the partitioning."""
        return replace(self, _chunked=func(self._chunked))

    def measure(self, **window_funcs: ChunkedWindowFunction) -> Timeline:
        """Add one column per window function, named after its keyword."""
        chunk_keys = [*self.keys, "_chunk"]
        # This window has one row per chunk, so it stays small even without partition keys.
        cross_chunk_window = Window.partitionBy(*self.keys).orderBy("_chunk")
        cross_chunk_df = (
            self._chunked.filter("_is_cut")
            .groupBy(chunk_keys)
            .agg(
                *(
                    func.summary(func.column).alias(name)
                    for name, func in window_funcs.items()
                )
            )
            .select(
                *chunk_keys,
                *(
                    func.over(name, cross_chunk_window).alias(f"_far_{name}")
                    for name, func in window_funcs.items()
                ),
            )
        )
        merged_columns = {
            name: func.merge(
                func.over(func.column, self.chunk_window), F.col(f"_far_{name}")
            )
            for name, func in window_funcs.items()
        }
        joined_df = join_null_safe(
            self._chunked, F.broadcast(cross_chunk_df), chunk_keys, "left"
        )
        return replace(
            self,
            _chunked=joined_df.withColumns(merged_columns).drop(
                *(f"_far_{name}" for name in window_funcs)
            ),
        )


def _cuts(df: DataFrame, keys: Sequence[str], row_count: int, probes: int) -> DataFrame:
    """Return the sorted chunk boundaries for each key that is larger than one chunk.

    Samples up to `probes` rows with the smallest hashes, so the boundaries are deterministic across
    plan evaluations and never outnumber the chunks. The filter only reduces the input to the top-k.
    """
    hashed_df = df.select(
        *keys,
        "_position",
        (F.xxhash64(*keys, "_position") / 2.0**64 + 0.5).alias("_draw"),
    )
    sample_df = (
        hashed_df.filter(F.col("_draw") * row_count <= probes)
        .orderBy("_draw", *keys, "_position")
        .limit(probes)
    )
    boundaries_sql = f"filter(sort_array(collect_list(_position)), (probe, i) -> (i + 1) % {_SAMPLES_PER_CHUNK} = 0)"
    return (
        sample_df.groupBy(*keys)
        .agg(F.expr(f"{boundaries_sql} AS _cuts"))
        .filter("size(_cuts) > 0")
    )


def _assign_chunks(df: DataFrame, num_chunks: int) -> DataFrame:
    """Assign each row to a chunk by binary search over its key's boundaries.

    The search is unrolled into plain projections, which read the broadcast array in place; a
    higher-order function would copy it for every row.
    """
    df = df.withColumns({"_is_cut": F.col("_cuts").isNotNull(), "_chunk": F.lit(0)})
    for power in reversed(range(num_chunks.bit_length())):
        step = 2**power
        df = df.withColumn(
            "_chunk",
            F.expr(
                f"if(get(_cuts, _chunk + {step - 1}) < _position, _chunk + {step}, _chunk)"
            ),
        )
    return df.drop("_cuts")

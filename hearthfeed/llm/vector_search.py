"""Approximate maximum inner product search using shifted Hilbert curves.

Points and queries are range-partitioned by their keys on several curves. A query's candidates are the
points within a window of positions around it on each curve. Candidates are reranked on the original vectors
and merged into a top-k result. Windows are defined by position, so duplicate keys do not cause skew.

The required window size depends on the data, so by default it is estimated from how far along the curves
the exact nearest neighbours of a sample of queries lie.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthfeed.llm.frames import Batches, with_prefix_sums, written
from hearthfeed.llm.hilbert import HilbertCurves
from hearthfeed.llm.spans import sizes_to_offsets
from hearthfeed.operators.ranking import top_n_per_key
from hearthfeed.operators.skew import join_skewed

_POINTS_PER_BLOCK = 4096
_QUERIES_PER_TILE = 256
_MATMUL_BATCH_QUERIES = 32
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


def find_nearest_neighbours(
    points: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    curves: int = 8,
    window: int | None = None,
    target_recall: float = 0.96,
    sample_size: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return each query's `k` approximate nearest neighbours as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`. The score is the inner product in double precision, ties go
    to the smaller id, and a query never matches the point with its own id. `window` is the number of points
    searched on each side of a query on each curve; by default it is tuned to reach `target_recall` on
    `sample_size` queries. The grids are centred on a point sample of the same size, but every point is indexed.

    Rows are dropped if the id is null, or the vector is null, zero or has a null or non-finite component.
    Duplicate ids are resolved by keeping the vector that sorts first. Shorter vectors are zero-padded.
    The result is empty if there are no valid points or no valid queries. Other columns are ignored.
    """
    points = written(_clean_vectors(points))
    queries = written(_clean_vectors(queries))
    if points.isEmpty() or queries.isEmpty():
        return points.sparkSession.createDataFrame([], _RESULT_SCHEMA)
    index = CurveIndex(points, queries, curves, sample_size, seed)
    return index.search(k, window or index.window_for(k, target_recall))


class CurveIndex:
    """Index of the positions of (`id`, `vector`) points and queries on each Hilbert curve.

    `position` is the number of points before a row, and `number` is the number of queries before it. A query
    sorts before points with the same key, which sort by id, so among many duplicates it finds the smallest ids.
    """

    def __init__(
        self,
        points: DataFrame,
        queries: DataFrame,
        curves: int,
        sample_size: int,
        seed: int,
    ):
        self.points, self.queries = points, queries
        self.sampled_queries = queries.orderBy(
            F.xxhash64(F.lit(seed), "id"), "id"
        ).limit(sample_size)
        combined = points.withColumn("is_point", F.lit(True)).union(
            queries.withColumn("is_point", F.lit(False))
        )
        self.size, self.width, max_norm = combined.selectExpr(
            "count_if(is_point)",
            "max(size(vector))",
            "max(sqrt(aggregate(vector, 0D, (sum, x) -> sum + double(x) * x))) FILTER (WHERE is_point)",
        ).first()
        sample = (
            points.orderBy(F.xxhash64(F.lit(seed), "id"), "id")
            .limit(sample_size)
            .select("vector")
            .toArrow()
        )
        width = self.width
        fitted_curves = HilbertCurves.fit(
            _to_matrix(sample["vector"].combine_chunks(), width), max_norm, curves, seed
        )

        @F.arrow_udf("array<long>")
        def compute_keys(vectors: pa.Array, is_point: pa.Array) -> pa.Array:
            curve_keys = fitted_curves.keys(
                _to_matrix(vectors, width), is_point.to_numpy(zero_copy_only=False)
            )
            return pa.ListArray.from_arrays(
                curves * np.arange(len(curve_keys) + 1), curve_keys.ravel()
            )

        keyed = written(
            combined.select(
                "id",
                "is_point",
                F.posexplode(compute_keys("vector", "is_point")).alias("curve", "key"),
            )
        )
        point_flag = F.col("is_point").cast("int")
        positions = with_prefix_sums(
            keyed,
            ["curve"],
            ["key", "is_point", "id"],
            position=point_flag,
            number=1 - point_flag,
        )
        self.places = written(positions.drop("key"))

    def search(self, k: int, window: int) -> DataFrame:
        """Return the top `k` points for every query, widening the window if needed to fit `k` other points."""
        return self._best(self.places, self.queries, k, max(window, k + 1))

    def window_for(self, k: int, recall: float) -> int:
        """Return the smallest window that reaches `recall` on the sampled queries, across all curves combined."""
        ground_truth = written(
            self._best(
                self.places.filter("curve = 0"), self.sampled_queries, k, self.size
            )
        )
        query_positions = self.places.filter("NOT is_point").selectExpr(
            "id AS query_id", "curve", "position AS centre"
        )
        point_positions = self.places.filter("is_point").selectExpr(
            "id AS vec_id", "curve", "position"
        )
        # Both broadcasts are bounded by the sample size, k and the number of curves.
        pairs = point_positions.join(
            F.broadcast(query_positions.join(F.broadcast(ground_truth), "query_id")),
            ["vec_id", "curve"],
        )
        min_window = F.min(
            F.expr("greatest(position - centre + 1, centre - position)")
        ).alias("reach")
        required_windows = pairs.groupBy("query_id", "vec_id").agg(min_window)
        return (
            required_windows.agg(F.ceil(F.percentile("reach", recall))).first()[0] or 1
        )

    def _best(
        self, positions: DataFrame, queries: DataFrame, k: int, window: int
    ) -> DataFrame:
        collected_rows = F.collect_list(F.struct("position", "id", "vector"))
        point_rows = positions.filter("is_point").join(self.points, "id")
        point_rows = point_rows.withColumn(
            "block", F.expr(f"position DIV {_POINTS_PER_BLOCK}")
        ).repartition("curve", "block")
        blocks = point_rows.groupBy("curve", "block").agg(
            collected_rows.alias("points")
        )

        first_block = F.expr(
            f"greatest(position - {window}, 0) DIV {_POINTS_PER_BLOCK}"
        )
        last_block = F.expr(
            f"(least(position + {window}, {self.size}) - 1) DIV {_POINTS_PER_BLOCK}"
        )
        query_rows = positions.filter("NOT is_point").join(queries, "id")
        query_blocks = query_rows.withColumn(
            "block", F.explode(F.sequence(first_block, last_block))
        )
        tile = F.expr(f"number DIV {_QUERIES_PER_TILE}").alias("tile")
        tiles = written(
            query_blocks.groupBy("curve", "block", tile).agg(
                collected_rows.alias("queries")
            )
        )

        width = self.width

        def rerank_batches(batches: Batches) -> Batches:
            for batch in batches:
                for tile, block in zip(batch["queries"], batch["points"], strict=True):
                    yield _rerank(
                        tile.values.sort(by="position"),
                        block.values.sort(by="position"),
                        width,
                        window,
                        k,
                    )

        joined = join_skewed(
            tiles, blocks, ["curve", "block"], spread_by=["tile"]
        ).select("queries", "points")
        return _merge_top_k(
            joined.mapInArrow(
                rerank_batches, "query_id long, vec_id long, loss double"
            ),
            k,
        )


def _merge_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Return the top `k` distinct points per query, pruning before the shuffle instead of collecting candidates."""
    # A point found on several curves has the same loss on each, so its duplicates share one rank.
    rank = F.dense_rank().over(Window.partitionBy("query_id").orderBy("loss", "vec_id"))
    top_k = candidates.withColumn("rank", rank).filter(F.col("rank") <= k).distinct()
    return top_k.selectExpr("query_id", "rank", "vec_id", "0 - loss AS score")


def _clean_vectors(df: DataFrame) -> DataFrame:
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    vectors = df.selectExpr("bigint(vec_id) AS id", "embedding AS vector")
    valid_vectors = vectors.filter(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x <> 0)"
    )
    return top_n_per_key(valid_vectors, ["id"], ["vector"], 1).drop("rank")


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _rerank(
    queries: pa.StructArray, points: pa.StructArray, width: int, window: int, k: int
) -> pa.RecordBatch:
    """Return a block's top `k` points within the window of each query in a tile. `loss` is the negated score."""
    query_matrix = _to_matrix(queries.field("vector"), width)
    point_matrix = _to_matrix(points.field("vector"), width)
    query_ids = queries.field("id").to_numpy()
    point_ids = points.field("id").to_numpy()
    centres = queries.field("position").to_numpy() - points.field("position")[0].as_py()
    # Matrix multiplication may round identical pairs differently, so it only selects candidates, with this tolerance.
    tolerances = (
        4
        * width
        * np.finfo(float).eps
        * np.abs(query_matrix).sum(axis=1)
        * np.abs(point_matrix).max()
    )

    candidates = []
    for start, end in pairwise(
        [*range(0, len(query_matrix), _MATMUL_BATCH_QUERIES), len(query_matrix)]
    ):
        low = max(centres[start] - window, 0)
        high = min(centres[end - 1] + window, len(point_matrix))
        offsets = np.arange(low, high) - centres[start:end, None]
        eligible = (
            (offsets >= -window)
            & (offsets < window)
            & (query_ids[start:end, None] != point_ids[low:high])
        )
        approx_scores = np.where(
            eligible, query_matrix[start:end] @ point_matrix[low:high].T, -np.inf
        )
        kth = max(high - low - k, 0)
        thresholds = (
            np.partition(approx_scores, kth, axis=1)[:, kth] - tolerances[start:end]
        )
        candidates.append(
            np.argwhere(eligible & (approx_scores >= thresholds[:, None]))
            + (start, low)
        )
    query_idx, point_idx = np.concatenate(candidates).T

    loss = np.zeros(len(query_idx))
    for query_component, point_component in zip(
        query_matrix.T, point_matrix.T, strict=True
    ):
        loss -= query_component[query_idx] * point_component[point_idx]
    order = np.lexsort((point_ids[point_idx], loss, query_idx))
    counts = np.bincount(query_idx, minlength=len(query_matrix))
    top_k = order[np.arange(len(order)) - sizes_to_offsets(counts)[query_idx] < k]
    return pa.record_batch(
        {
            "query_id": query_ids[query_idx[top_k]],
            "vec_id": point_ids[point_idx[top_k]],
            "loss": loss[top_k],
        }
    )

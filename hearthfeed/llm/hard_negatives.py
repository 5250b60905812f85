"""Mine hard negatives for contrastive training: rows with a different label that score almost as high as a positive.

Each vector is indexed with its norm and its angles to a set of reference directions. Rows are hash-partitioned
into blocks and anchors into tiles, both of bounded size, and each task compares one tile with one block. The
angles bound each row's score, and only rows whose bounds overlap a target score window are scored, using integer
arithmetic. The bounds are conservative, so the result matches a brute-force search.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthfeed.llm.angles import (
    EXPLAINED_VARIANCE_RATIO,
    compute_angles,
    to_matrix,
    fit_reference_directions,
    compute_score_bounds,
    max_vector_length,
)
from hearthfeed.llm.frames import written
from hearthfeed.operators.ranking import top_n_per_key
from hearthfeed.operators.rows import with_column_once

# The inner product of two vectors with squared norms below this limit cannot overflow int64.
_MAX_SQUARED_NORM = 2.0**62
_LOWEST = np.iinfo(np.int64).min
_HIGHEST = np.iinfo(np.int64).max
# Number of anchors whose score bounds are held in memory at once.
_ANCHOR_BATCH_SIZE = 32
# Number of rows scored per requested result to establish a pruning threshold for the rest.
_NUM_PROBES = 4

Bounds = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class MiningConfig:
    """Settings for hard negative mining.

    Each anchor gets up to `positives` positives. Each positive gets up to `negatives` negatives that score
    between `least_percent` and `most_percent` of its score. A component x is quantized to floor(`scale` * x).

    The other settings affect only performance. Up to `directions` reference directions are fitted to at most
    `sample_rows` vectors, until they reach the explained variance ratio `explained`; a higher ratio stores
    more angles and scores fewer rows. Blocks and tiles hold about `block_rows` rows.
    """

    positives: int = 5
    negatives: int = 3
    least_percent: int = 50
    most_percent: int = 95
    scale: int = 256
    directions: int = 256
    sample_rows: int = 4096
    block_rows: int = 4096
    explained: float = EXPLAINED_VARIANCE_RATIO

    def __post_init__(self) -> None:
        if (
            min(
                self.positives,
                self.negatives,
                self.scale,
                self.directions,
                self.sample_rows,
                self.block_rows,
            )
            < 1
        ):
            raise ValueError(f"counts and the scale must be positive: {self}")
        if not 0 <= self.least_percent <= self.most_percent <= 100:
            raise ValueError("the percentages must be in order and between 0 and 100")

    def window(self, positive_score: int) -> tuple[int, int]:
        """Return the inclusive (min, max) score range for a negative. If no score qualifies, min exceeds max."""
        return (
            -(-self.least_percent * positive_score // 100),
            self.most_percent * positive_score // 100,
        )


@dataclass(frozen=True)
class VectorBatch:
    """An in-memory batch of index rows. `labels` is dictionary-encoded, and `angles` has one column per row."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    norms: np.ndarray
    angles: np.ndarray

    @classmethod
    def of(cls, *tables: pa.Table) -> Iterator[VectorBatch]:
        """Yield one batch per index table, with a shared label encoding and only the dimensions common to all."""
        table_columns = [
            {name: table[name].combine_chunks() for name in table.column_names}
            for table in tables
        ]
        num_dims = min(
            max_vector_length(columns["vector"]) for columns in table_columns
        )
        encoded_labels = (
            pa.chunked_array([columns["label"] for columns in table_columns])
            .dictionary_encode()
            .chunks
        )
        # An inner product and all its partial sums are bounded by the product of the two norms.
        fits_int32 = all(
            columns["norm"].to_numpy().max(initial=0) < 2**15
            for columns in table_columns
        )
        for columns, labels in zip(table_columns, encoded_labels, strict=True):
            angles = (
                columns["angles"].flatten().to_numpy().reshape(len(labels), -1).T.copy()
            )
            values = to_matrix(columns["vector"], num_dims).astype(
                np.int32 if fits_int32 else np.int64, copy=False
            )
            yield cls(
                columns["vec_id"].to_numpy(),
                labels.indices.to_numpy(),
                values,
                columns["norm"].to_numpy(),
                angles,
            )

    def scores(self, indices: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        return np.einsum("ij,j->i", self.values.take(indices, axis=0), anchor).astype(
            np.int64
        )

    def bounds(self, anchors: VectorBatch) -> Iterator[Bounds]:
        """Yield the lower and upper bounds on every row's score, one anchor at a time."""
        for start in range(0, len(anchors.ids), _ANCHOR_BATCH_SIZE):
            chunk = slice(start, start + _ANCHOR_BATCH_SIZE)
            lower, upper = compute_score_bounds(
                anchors.angles[:, chunk], anchors.norms[chunk], self.angles, self.norms
            )
            yield from zip(lower, upper, strict=True)

    def contenders(
        self,
        anchor: np.ndarray,
        bounds: Bounds,
        is_eligible: np.ndarray,
        k: int,
        max_score: int = _HIGHEST,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of eligible rows, except those outscored by `k` rows scoring at most `max_score`.

        Rows are pruned twice before scoring: first against the k-th largest lower bound, then against the k-th
        largest exact score among a few of the most promising rows.
        """
        lower, upper = bounds
        indices = np.flatnonzero(
            is_eligible
            & (upper >= _kth_largest(lower[is_eligible & (upper <= max_score)], k))
        )
        if len(indices) > (num_probes := _NUM_PROBES * k):
            midpoints = lower[indices] // 2 + upper[indices] // 2
            probes = np.argpartition(
                np.where(midpoints <= max_score, midpoints, _LOWEST), -num_probes
            )[-num_probes:]
            probe_scores = self.scores(indices[probes], anchor)
            indices = indices[
                upper[indices]
                >= _kth_largest(probe_scores[probe_scores <= max_score], k)
            ]
        scores = self.scores(indices, anchor)
        meets_threshold = scores >= _kth_largest(scores[scores <= max_score], k)
        return self.ids[indices[meets_threshold]], scores[meets_threshold]


SearchFn = Callable[[pa.Table, pa.Table, MiningConfig], Iterator[tuple]]


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, mining: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return (`anchor_id`, `positive_id`, `rank`, `negative_id`, `positive_score`, `negative_score`) for each anchor.

    `embeddings` must have `vec_id`, `embedding` and a `label` of any primitive type; other columns are used only by
    `is_anchor`. A score is the inner product of two vectors quantized to integers by rounding down. Rows are ranked
    by descending score, with ties broken by the smaller id. An anchor's positives are the top-ranked other rows with
    the same label. A positive's negatives are the top-ranked rows with a different label inside its score window, so
    a positive that scores below zero has none. Anchors and positives without a negative produce no rows, and empty
    input gives empty output.

    A row is excluded if its id, label, vector or any component is null or non-finite, or if its norm is so large that
    a score could overflow int64. Shorter and empty vectors are zero-padded. Rows are deduplicated by id, keeping the
    one that sorts first by label and vector.
    """
    index_df = written(build_angle_index(embeddings, is_anchor, mining))
    num_blocks, num_tiles = (
        math.ceil(n / mining.block_rows) or 1
        for n in index_df.agg(F.count("*"), F.count_if("asks")).first()
    )

    def search(anchors_df: DataFrame, search_fn: SearchFn, *columns: str) -> DataFrame:
        schema = pa.schema(dict.fromkeys(columns, pa.int64()))

        def search_block(tile: pa.Table, block: pa.Table) -> pa.Table:
            matches = (
                list(search_fn(tile, block, mining)) if len(tile) and len(block) else []
            )
            return pa.table(
                list(np.array(matches, np.int64).reshape(-1, len(columns)).T), schema
            )

        tiles_df = _dealt(anchors_df, "tile", num_tiles, "block", num_blocks)
        blocks_df = _dealt(index_df, "block", num_blocks, "tile", num_tiles)
        cogrouped = tiles_df.groupBy("tile", "block").cogroup(
            blocks_df.groupBy("tile", "block")
        )
        return cogrouped.applyInArrow(
            search_block, ", ".join(f"{name} long" for name in columns)
        )

    pair_cols = ("anchor_id", "positive_id", "positive_score")
    positive_candidates_df = search(index_df.filter("asks"), best_alike, *pair_cols)
    positives_df = top_n_per_key(
        positive_candidates_df,
        ["anchor_id"],
        [F.desc("positive_score"), "positive_id"],
        mining.positives,
    )
    anchor_pairs_df = positives_df.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(*pair_cols)).alias("pairs")
    )

    negative_candidates_df = search(
        index_df.filter("asks").join(anchor_pairs_df, "vec_id"),
        best_in_windows,
        *pair_cols,
        "negative_id",
        "negative_score",
    )
    negatives_df = top_n_per_key(
        negative_candidates_df,
        pair_cols[:2],
        [F.desc("negative_score"), "negative_id"],
        mining.negatives,
    )
    return negatives_df.select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


def build_angle_index(
    embeddings: DataFrame, is_anchor: Column, mining: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return each valid row's `vec_id`, `label`, quantized `vector`, `norm`, `angles` and anchor flag `asks`."""
    fraction = min(1.0, mining.sample_rows / max(embeddings.count(), 1))
    sample_df = _quantize_embeddings(
        embeddings.sample(fraction, seed=0), is_anchor, mining
    ).limit(mining.sample_rows)
    sample_vectors = sample_df.select("vector").toArrow()["vector"].combine_chunks()
    directions = fit_reference_directions(
        to_matrix(sample_vectors, max_vector_length(sample_vectors)), mining.directions
    )

    @F.arrow_udf("array<float>")
    def compute_angles_udf(vectors: pa.Array, norms: pa.Array) -> pa.Array:
        angles = compute_angles(
            directions, to_matrix(vectors, directions.shape[1]), norms.to_numpy()
        )
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * angles.shape[1], angles.ravel()
        )

    deduped_df = top_n_per_key(
        _quantize_embeddings(embeddings, is_anchor, mining),
        ["vec_id"],
        ["label", "vector", F.desc("asks")],
        1,
    )
    return deduped_df.drop("rank").withColumn(
        "angles", compute_angles_udf("vector", "norm")
    )


def best_alike(
    tile: pa.Table, block: pa.Table, mining: MiningConfig
) -> Iterator[tuple]:
    """Yield (anchor id, row id, score) for each anchor's top same-label rows in one block, with no score cap."""
    anchors, candidates = VectorBatch.of(tile, block)
    for i, bounds in enumerate(candidates.bounds(anchors)):
        is_positive = (candidates.labels == anchors.labels[i]) & (
            candidates.ids != anchors.ids[i]
        )
        ids, scores = candidates.contenders(
            anchors.values[i], bounds, is_positive, mining.positives
        )
        for positive in _top_k(ids, scores, mining.positives):
            yield anchors.ids[i], *positive


def best_in_windows(
    tile: pa.Table, block: pa.Table, mining: MiningConfig
) -> Iterator[tuple]:
    """Yield (anchor id, positive id, positive score, row id, score) for each pair's top negatives in one block.

    Only the highest scores in each window are needed, so a row is pruned once enough other rows outscore it
    without exceeding the upper limit of any of the anchor's windows.
    """
    anchors, candidates = VectorBatch.of(tile, block)
    for i, (pairs, (lower, upper)) in enumerate(
        zip(tile["pairs"].to_pylist(), candidates.bounds(anchors), strict=True)
    ):
        all_windows = {
            tuple(pair.values()): mining.window(pair["positive_score"])
            for pair in pairs
        }
        windows = {
            pair: (min_score, max_score)
            for pair, (min_score, max_score) in all_windows.items()
            if min_score <= max_score
        }
        if not windows:
            continue
        overlaps = np.any(
            [
                (upper >= min_score) & (lower <= max_score)
                for min_score, max_score in windows.values()
            ],
            axis=0,
        )
        is_eligible = overlaps & (candidates.labels != anchors.labels[i])
        score_cap = min(max_score for _, max_score in windows.values())
        ids, scores = candidates.contenders(
            anchors.values[i], (lower, upper), is_eligible, mining.negatives, score_cap
        )
        for pair, (min_score, max_score) in windows.items():
            in_window = (min_score <= scores) & (scores <= max_score)
            for negative in _top_k(ids[in_window], scores[in_window], mining.negatives):
                yield *pair, *negative


def _kth_largest(scores: np.ndarray, k: int) -> int:
    """Return the k-th largest score, or the int64 minimum if there are fewer than `k` scores."""
    return int(np.partition(scores, -k)[-k]) if len(scores) >= k else _LOWEST


def _top_k(ids: np.ndarray, scores: np.ndarray, k: int) -> Iterator[tuple]:
    top_indices = np.lexsort((ids, -scores))[:k]
    return zip(ids[top_indices], scores[top_indices], strict=True)


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, mining: MiningConfig
) -> DataFrame:
    # Spark orders NaN above infinity, so this comparison rejects both.
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    vector = F.when(
        is_finite,
        F.transform("embedding", lambda x: F.floor(x.cast("double") * mining.scale)),
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    quantized_df = embeddings.select(
        F.col("vec_id").cast("long"),
        "label",
        vector.alias("vector"),
        is_anchor.alias("asks"),
    )
    with_norm_df = with_column_once(
        quantized_df.dropna(subset=["vec_id", "label"]), "norm", F.sqrt(squared_norm)
    )
    valid_df = with_norm_df.filter(F.col("norm") < math.sqrt(_MAX_SQUARED_NORM))
    # No component exceeds the norm, so each fits in int32.
    return valid_df.withColumn("vector", F.col("vector").cast("array<int>"))


def _dealt(
    df: DataFrame,
    bucket_col: str,
    num_buckets: int,
    other_bucket_col: str,
    num_other_buckets: int,
) -> DataFrame:
    """Hash each row into one of `num_buckets` buckets by id and replicate it for every bucket of the other side."""
    bucket = (
        F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets)).cast("int").alias(bucket_col)
    )
    other_buckets = F.explode(F.sequence(F.lit(0), F.lit(num_other_buckets - 1))).alias(
        other_bucket_col
    )
    # Both sides derive from the index, so Spark needs fresh aliases to disambiguate their columns.
    return df.select(
        *(F.col(name).alias(name) for name in df.columns), bucket, other_buckets
    )

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hearthfeed.llm.angles import (
    compute_angles,
    fit_reference_directions,
    compute_score_bounds,
)
from hearthfeed.llm.hard_negatives import (
    MiningConfig,
    VectorBatch,
    build_angle_index,
    best_in_windows,
    mine_hard_negatives,
)
from tests.llm.corpora import arrow_to_df
from tests.support.compare import collect_sorted_tuples

EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.string()}
)
EVERY_FIFTH_ID_FILTER = "vec_id % 5 = 0"


def embeddings(spark, rows):
    table = pa.Table.from_pylist(
        [dict(zip(EMBEDDING_SCHEMA.names, row, strict=True)) for row in rows],
        EMBEDDING_SCHEMA,
    )
    return arrow_to_df(spark, table, clashing=True).withColumns(
        dict.fromkeys(("vector", "norm", "tile"), F.lit(0))
    )


def brute_force_hard_negatives(rows, config=MiningConfig()):
    valid_by_id = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and all(
            x is not None and abs(x) < 1e6 for x in vector
        ):
            entry = label, [math.floor(config.scale * x) for x in vector]
            valid_by_id[vec_id] = min(entry, valid_by_id.get(vec_id, entry))
    triplets = []
    for anchor_id, (label, vector) in valid_by_id.items():
        scores = {
            n: sum(a * b for a, b in zip(vector, other, strict=False))
            for n, (_, other) in valid_by_id.items()
        }
        ranked_ids = (
            sorted(scores.keys() - {anchor_id}, key=lambda n: (-scores[n], n))
            if anchor_id % 5 == 0
            else []
        )
        for positive_id in [n for n in ranked_ids if valid_by_id[n][0] == label][
            : config.positives
        ]:
            lower, upper = (
                config.least_percent * scores[positive_id],
                config.most_percent * scores[positive_id],
            )
            negative_ids = [
                n
                for n in ranked_ids
                if valid_by_id[n][0] != label and lower <= 100 * scores[n] <= upper
            ]
            for rank, negative_id in enumerate(negative_ids[: config.negatives], 1):
                triplets.append(
                    (
                        anchor_id,
                        positive_id,
                        rank,
                        negative_id,
                        scores[positive_id],
                        scores[negative_id],
                    )
                )
    return sorted(triplets)


def make_clustered_vectors(count, noise, seed=0):
    """Generate vectors around 12 centroids, arranged in nearby pairs with different labels."""
    rng = np.random.default_rng(seed)
    centroids = np.repeat(rng.normal(size=(6, 32)), 2, axis=0) + 0.6 * rng.normal(
        size=(12, 32)
    )
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    return [
        (n, (centroids[n % 12] + noise * rng.normal(size=32)).tolist(), str(n % 12))
        for n in range(count)
    ]


@given(st.integers(0, 10**6), st.integers(1, 40), st.sampled_from([1, 3, 300, 10**8]))
def test_score_bounds_hold_for_parallel_opposite_and_zero_vectors(seed, width, max_abs):
    base_vectors = np.random.default_rng(seed).integers(
        -max_abs, max_abs + 1, (8, width)
    )
    vectors = np.vstack(
        [
            base_vectors,
            -base_vectors,
            2 * base_vectors,
            base_vectors + 1,
            0 * base_vectors,
        ]
    )
    norms = np.linalg.norm(vectors, axis=1)
    angles = compute_angles(fit_reference_directions(base_vectors, 8), vectors, norms)
    for vector, vector_angles, norm in zip(vectors, angles, norms, strict=True):
        lower, upper = compute_score_bounds(vector_angles, norm, angles.T, norms)
        assert (lower <= vectors @ vector).all() and (vectors @ vector <= upper).all()


def test_bounds_start_at_triangle_inequality_and_tighten_with_more_directions():
    vectors = np.random.default_rng(1).integers(-999, 1000, (50, 12))
    norms = np.linalg.norm(vectors, axis=1)
    directions = fit_reference_directions(vectors, 12, explained=1.0)
    angle_sets = [
        compute_angles(directions[:count], vectors, norms).T for count in range(1, 13)
    ]
    lower, upper = np.stack(
        [compute_score_bounds(angles, norms, angles, norms) for angles in angle_sets], 1
    ) / np.outer(norms, norms)
    first_angles = angle_sets[0][0]
    assert np.allclose(
        [lower[0], upper[0]],
        np.cos(
            [first_angles + first_angles[:, None], first_angles - first_angles[:, None]]
        ),
        atol=1e-4,
    )
    assert np.diff(lower, axis=0).min() > -1e-4 and np.diff(upper, axis=0).max() < 1e-4
    assert (upper[-1] - lower[-1]).max() < 1e-4


@pytest.mark.parametrize("width", [2, 64, 256])
def test_bounds_tolerate_rounding_error_with_full_rank_directions(width):
    base_vectors = np.random.default_rng(width).integers(-(10**8), 10**8, (300, width))
    vectors = np.vstack([base_vectors, -base_vectors, base_vectors + 1])
    norms = np.linalg.norm(vectors, axis=1)
    angles = compute_angles(
        fit_reference_directions(base_vectors, width, explained=1.0), vectors, norms
    ).T
    (lower, upper), scores = (
        compute_score_bounds(angles, norms, angles, norms),
        vectors @ vectors.T,
    )
    assert (lower <= scores).all() and (scores <= upper).all()


@pytest.mark.parametrize("noise", [0.02, 1.0])
def test_blocked_and_tiled_mining_matches_brute_force(spark, noise):
    rows = make_clustered_vectors(600, noise)
    config = MiningConfig(block_rows=50, sample_rows=200)
    actual = collect_sorted_tuples(
        mine_hard_negatives(
            embeddings(spark, rows), F.expr(EVERY_FIFTH_ID_FILTER), config
        )
    )
    assert actual == brute_force_hard_negatives(rows) and len(actual) > 1500


def test_prunes_most_candidates_for_clustered_vectors(spark, monkeypatch):
    index = build_angle_index(
        embeddings(spark, make_clustered_vectors(1200, 0.02)), F.lit(True)
    ).toArrow()
    pairs = [
        [{"anchor_id": n, "positive_id": n, "positive_score": 256**2}]
        for n in index["vec_id"].to_pylist()
    ]
    scored_counts = []
    original_scores = VectorBatch.scores
    monkeypatch.setattr(
        VectorBatch,
        "scores",
        lambda self, rows, anchor: scored_counts.append(len(rows))
        or original_scores(self, rows, anchor),
    )
    actual = list(
        best_in_windows(
            index.append_column("pairs", pa.array(pairs)), index, MiningConfig()
        )
    )
    assert len(actual) == 3 * 1200 and sum(scored_counts) < 0.25 * 1200**2


def test_prunes_most_candidates_for_unclustered_vectors(spark, monkeypatch):
    vectors = np.random.default_rng(2).normal(size=(3000, 64)) / 8
    rows = [(n, vector, str(n % 10)) for n, vector in enumerate(vectors.tolist())]
    index = build_angle_index(embeddings(spark, rows), F.lit(True)).toArrow()
    pairs = [
        [{"anchor_id": n, "positive_id": n, "positive_score": 25_000}]
        for n in index["vec_id"][:100].to_pylist()
    ]
    scored_counts = []
    original_scores = VectorBatch.scores
    monkeypatch.setattr(
        VectorBatch,
        "scores",
        lambda self, rows, anchor: scored_counts.append(len(rows))
        or original_scores(self, rows, anchor),
    )
    actual = list(
        best_in_windows(
            index[:100].append_column("pairs", pa.array(pairs)), index, MiningConfig()
        )
    )
    assert (
        len(actual) == 3 * 100
        and sum(scored_counts) < 0.1 * 100 * 3000
        and len(index["angles"][0]) < 64
    )


def test_prunes_in_window_candidates_that_cannot_reach_top_k(spark, monkeypatch):
    angles = np.linspace(0, 2 * np.pi, 1000, endpoint=False)
    circle_rows = [
        (n, [math.cos(angle), math.sin(angle)], str(n % 2))
        for n, angle in enumerate(angles)
    ]
    index = build_angle_index(embeddings(spark, circle_rows), F.lit(True)).toArrow()
    pairs = [
        [{"anchor_id": n, "positive_id": n, "positive_score": 256**2}]
        for n in index["vec_id"].to_pylist()
    ]
    scored_counts = []
    original_scores = VectorBatch.scores
    monkeypatch.setattr(
        VectorBatch,
        "scores",
        lambda self, rows, anchor: scored_counts.append(len(rows))
        or original_scores(self, rows, anchor),
    )
    actual = list(
        best_in_windows(
            index.append_column("pairs", pa.array(pairs)), index, MiningConfig()
        )
    )
    # Each score window holds over 100 rows with the other label. Some rows above the window have loose bounds.
    assert len(actual) == 3 * 1000 and max(scored_counts) < 25
    assert collect_sorted_tuples(
        mine_hard_negatives(
            embeddings(spark, circle_rows), F.expr(EVERY_FIFTH_ID_FILTER)
        )
    ) == brute_force_hard_negatives(circle_rows)


def test_scores_beyond_32_bits_are_exact(spark):
    rows = [
        (n, [x * (900 if n % 3 else 100) for x in vector], label)
        for n, vector, label in make_clustered_vectors(120, 0.1)
    ]
    actual = collect_sorted_tuples(
        mine_hard_negatives(
            embeddings(spark, rows),
            F.expr(EVERY_FIFTH_ID_FILTER),
            MiningConfig(block_rows=40),
        )
    )
    assert (
        actual == brute_force_hard_negatives(rows)
        and max(row[5] for row in actual) > 2**32
    )


def test_handles_ties_zero_scores_and_window_boundaries_with_duplicate_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = [
        [2.0, 0.0, 1.0] if n % 3 == 0 else rng.integers(-2, 3, 3).astype(float).tolist()
        for n in range(150)
    ]
    rows = [(n - 40, vector, str(rng.integers(30))) for n, vector in enumerate(vectors)]
    for config in (
        MiningConfig(scale=1, block_rows=20),
        MiningConfig(2, 200, 50, 100, scale=1),
    ):
        actual = collect_sorted_tuples(
            mine_hard_negatives(
                embeddings(spark, rows), F.expr(EVERY_FIFTH_ID_FILTER), config
            )
        )
        assert actual == brute_force_hard_negatives(rows, config)
        assert {(0, 0), (2, 1)} <= {row[4:] for row in actual} and min(
            row[4] for row in actual
        ) == 0


def test_edge_case_rows_match_brute_force(spark):
    rows = [
        (n, vector[:4], label) for n, vector, label in make_clustered_vectors(60, 0.1)
    ]
    edge_case_vectors = [
        None,
        [],
        [0.0] * 4,
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf],
        [1e300],
        [0.3],
        [0.2] * 5000,
    ]
    rows += [(100 + 5 * n, vector, "1") for n, vector in enumerate(edge_case_vectors)]
    rows += [
        (None, [1.0] * 4, "1"),
        (200, [1.0] * 4, None),
        (205, [1.0] * 4, "alone"),
        (5, [0.5] * 4, "0"),
        *rows[:9],
    ]
    actual = collect_sorted_tuples(
        mine_hard_negatives(
            embeddings(spark, rows),
            F.expr(EVERY_FIFTH_ID_FILTER),
            MiningConfig(block_rows=8),
        )
    )
    assert actual == brute_force_hard_negatives(rows) and {105, 110, 135, 140} <= {
        row[0] for row in actual
    }


@pytest.mark.parametrize(
    "rows", [[], [(0, None, "a")], [(1, [1.0], "a"), (2, [1.0], "b")]]
)
def test_returns_no_negatives_without_valid_rows_or_anchors(spark, rows):
    assert (
        mine_hard_negatives(
            embeddings(spark, rows), F.expr(EVERY_FIFTH_ID_FILTER)
        ).collect()
        == []
    )

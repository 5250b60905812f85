import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from hearthfeed.llm import vector_search
from hearthfeed.llm.hilbert import compute_hilbert_keys
from hearthfeed.llm.queries import hilbert_neighbours
from hearthfeed.llm.vector_search import find_nearest_neighbours
from tests.llm.corpora import sample_rows, arrow_to_df
from tests.support.compare import collect_sorted_tuples

VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})


def make_vectors_df(spark, rows):
    table = pa.Table.from_pylist(
        [dict(zip(VECTOR_SCHEMA.names, row)) for row in rows], VECTOR_SCHEMA
    )
    return arrow_to_df(spark, table, clashing=True)


def brute_force_neighbours(rows, query_stride: int, k: int) -> list[tuple]:
    ids = np.array([vec_id for vec_id, _ in rows])
    matrix = np.array([vector for _, vector in rows])
    neighbours = []
    for query in np.flatnonzero(ids % query_stride == 0):
        scores = (matrix * matrix[query]).cumsum(axis=1)[:, -1]
        nearest = [row for row in np.lexsort((ids, -scores))[: k + 1] if row != query][
            :k
        ]
        neighbours += [
            (ids[query], rank, ids[row], scores[row])
            for rank, row in enumerate(nearest, 1)
        ]
    return sorted(neighbours)


def compute_recall(actual, ground_truth) -> float:
    """Assert that each neighbour list is complete and sorted, then return recall, counting only exact score matches."""
    assert [row[:2] for row in actual] == [row[:2] for row in ground_truth]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    hits = {(query, point, score) for query, _, point, score in actual}
    assert len(hits) == len(actual) and all(query != point for query, point, _ in hits)
    return sum(
        (query, point, score) in hits for query, _, point, score in ground_truth
    ) / len(ground_truth)


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 5), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = compute_hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_recall_on_sample_data(spark, sample_dir):
    ground_truth = brute_force_neighbours(
        sample_rows(sample_dir, "embeddings", "vec_id", "embedding"), 20, 20
    )
    assert (
        compute_recall(
            collect_sorted_tuples(hilbert_neighbours(spark, sample_dir)), ground_truth
        )
        >= 0.9
    )


def test_recall_with_narrow_window_on_clustered_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "_POINTS_PER_BLOCK", 100)
    rng = np.random.default_rng(1)
    matrix = np.repeat(rng.normal(size=(200, 32)), 20, axis=0) + 0.1 * rng.normal(
        size=(4000, 32)
    )
    rows = list(
        enumerate(
            rng.permutation(
                matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
            ).tolist()
        )
    )
    points_df = make_vectors_df(spark, rows)
    neighbours_df = find_nearest_neighbours(
        points_df, points_df.filter("vec_id % 10 = 0"), 10, window=25
    )
    assert (
        compute_recall(
            collect_sorted_tuples(neighbours_df), brute_force_neighbours(rows, 10, 10)
        )
        >= 0.9
    )


def test_recall_with_unsampled_queries_unequal_norms_and_duplicate_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr(vector_search, "_POINTS_PER_BLOCK", 500)
    monkeypatch.setattr(vector_search, "_QUERIES_PER_TILE", 40)
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(3000, 16)) * rng.uniform(0.5, 2, (3000, 1))
    matrix[::3] = 2.5
    rows = list(enumerate(matrix.tolist()))
    points_df = make_vectors_df(spark, rows)
    neighbours_df = find_nearest_neighbours(
        points_df, points_df.filter("vec_id % 5 = 0"), 10, sample_size=150
    )
    assert (
        compute_recall(
            collect_sorted_tuples(neighbours_df), brute_force_neighbours(rows, 5, 10)
        )
        >= 0.9
    )


def test_applies_partial_top_k_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "_POINTS_PER_BLOCK", 10)
    rows = list(
        enumerate(
            np.random.default_rng(3).integers(1, 4, (200, 3)).astype(float).tolist()
        )
    )
    points_df = make_vectors_df(spark, rows)
    neighbours_df = find_nearest_neighbours(
        points_df, points_df.filter("vec_id % 50 = 0"), 7, window=200
    )
    assert re.search(
        "WindowGroupLimit .*, 7, Partial",
        neighbours_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert collect_sorted_tuples(neighbours_df) == brute_force_neighbours(rows, 50, 7)


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (1, [5.0, 5.0]),
        (2, [2.0]),
        (3, [2.0, -1.0]),
        (4, [-1.0, 0.5]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    points_df = make_vectors_df(
        spark, [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    )
    neighbours_df = find_nearest_neighbours(
        points_df, points_df.filter("vec_id = 1 OR vec_id >= 10"), 20
    )
    assert collect_sorted_tuples(neighbours_df) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
    ]
    assert (
        neighbours_df.dtypes
        == find_nearest_neighbours(points_df, make_vectors_df(spark, []), 20).dtypes
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_point_input_returns_no_rows(spark, rows):
    assert (
        find_nearest_neighbours(
            make_vectors_df(spark, rows), make_vectors_df(spark, rows), 3
        ).collect()
        == []
    )

import zlib
from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from hearthfeed.llm.queries import NUM_SHARDS, balanced_shards
from hearthfeed.llm.sharding import (
    partition_graph,
    compute_move_quotas,
    shard_documents,
    write_shards,
)
from tests.llm.corpora import documents, sort_rows, make_edge_case_rows, sample_rows
from tests.support.compare import collect_sorted_tuples
from tests.support.plans import plans_run


def assert_shards_balanced_and_contiguous(sharded_df, num_shards):
    assignments = collect_sorted_tuples(sharded_df, "shard", "slot")
    counts = Counter(shard for shard, _ in assignments)
    assert assignments == [
        (shard, slot) for shard in range(num_shards) for slot in range(counts[shard])
    ]
    assert max(counts.values()) - min(counts[shard] for shard in range(num_shards)) <= 1


@given(
    arrays(np.int64, (5, 5), elements=st.integers(0, 300)),
    arrays(np.int64, 5, elements=st.integers(0, 40)),
)
def test_move_quotas_allow_all_swaps_and_respect_shard_capacity(
    requested_moves, free_capacity
):
    quotas = compute_move_quotas(requested_moves, free_capacity)
    assert (np.minimum(requested_moves, requested_moves.T) <= quotas).all() and (
        quotas <= requested_moves
    ).all()
    assert (quotas.sum(axis=0) - quotas.sum(axis=1) <= free_capacity).all()
    assert (
        compute_move_quotas(requested_moves, requested_moves.sum(axis=0))
        == requested_moves
    ).all()


def test_sample_shards_are_balanced_and_colocate_duplicates(spark, sample_dir):
    texts = dict(sample_rows(sample_dir, "documents", "doc_id", "text"))
    sharded_df = balanced_shards(spark, sample_dir)
    expected = [
        (n, len(text.encode()) + 8, zlib.crc32(text.encode()), "rows", None)
        for n, text in texts.items()
    ]
    assert collect_sorted_tuples(sharded_df.drop("shard", "slot")) == sorted(expected)
    assert_shards_balanced_and_contiguous(sharded_df, NUM_SHARDS)
    text_shard_pairs = {
        (texts[doc_id], shard)
        for doc_id, shard in collect_sorted_tuples(sharded_df, "doc_id", "shard")
    }
    assert len(text_shard_pairs) == len(set(texts.values())) < len(texts)


def test_handles_edge_case_rows_and_group_exceeding_shard_capacity(spark, tmp_path):
    skewed_rows = [
        (100 + n, "hot" if n < 150 else f"pair {n // 2}" if n < 250 else str(n), None)
        for n in range(450)
    ]
    rows = make_edge_case_rows() + skewed_rows
    sharded_df = shard_documents(documents(spark, rows, clashing=True), 6)
    assert collect_sorted_tuples(
        sharded_df, "doc_id", "text", "source", "draw"
    ) == sort_rows((*row, "draw") for row in rows)
    assert_shards_balanced_and_contiguous(sharded_df, 6)
    shard_counts_by_text = defaultdict(Counter)
    for text, shard in collect_sorted_tuples(sharded_df, "text", "shard"):
        shard_counts_by_text[text][shard] += 1
    assert max(shard_counts_by_text["hot"].values()) > 0.9 * len(rows) / 6
    assert (
        sum(len(shard_counts_by_text[f"pair {n}"]) == 1 for n in range(75, 125)) >= 48
    )

    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=2").glob("*.parquet"))
    slots = [
        slot
        for path in files
        for slot in pq.read_table(path, columns=["slot"])["slot"].to_pylist()
    ]
    assert slots == list(range(sharded_df.filter("shard = 2").count()))


def test_oversized_group_spans_fewest_shards_without_splitting_small_groups(spark):
    rows = [
        (n, "hot" if n < 1980 else f"group {n // 6}" if n < 3000 else str(n))
        for n in range(6000)
    ]
    sharded_df = shard_documents(documents(spark, rows), 12)
    assert_shards_balanced_and_contiguous(sharded_df, 12)
    num_shards_by_text = Counter(
        text for text, _ in set(collect_sorted_tuples(sharded_df, "text", "shard"))
    )
    assert num_shards_by_text.pop("hot") == 4 and set(num_shards_by_text.values()) == {
        1
    }


def test_swaps_recover_communities_when_all_shards_are_full(spark):
    rng = Random(3)
    edges = {
        (a, a // 20 * 20 + rng.randrange(20)) for a in range(400) for _ in range(6)
    }
    edges |= {(rng.randrange(400), rng.randrange(400)) for _ in range(60)}
    nodes_df = spark.range(400).selectExpr("id AS node", "xxhash64(id) AS draw")
    labels_df = partition_graph(
        nodes_df, spark.createDataFrame(sorted(edges), "a long, b long"), 4, passes=10
    )
    shard_by_node = dict(collect_sorted_tuples(labels_df, "node", "shard"))
    assert sorted(Counter(shard_by_node.values()).values()) == [100] * 4
    # A random shard assignment would cut about 75% of the edges.
    assert sum(shard_by_node[a] != shard_by_node[b] for a, b in edges) < 0.25 * len(
        edges
    )


def test_small_graph_cut_matches_brute_force_minimum_bisection(spark):
    edges = [
        *combinations(range(0, 12, 2), 2),
        *combinations(range(1, 12, 2), 2),
        (0, 1),
        (4, 7),
    ]

    def count_cut_edges(shard_nodes) -> int:
        return sum((a in shard_nodes) != (b in shard_nodes) for a, b in edges)

    nodes_df = spark.range(12).selectExpr("id AS node", "xxhash64(id) AS draw")
    labels_df = partition_graph(
        nodes_df, spark.createDataFrame(edges, "a long, b long"), 2, passes=8
    )
    first_shard_nodes = [
        node
        for node, shard in collect_sorted_tuples(labels_df, "node", "shard")
        if shard == 0
    ]
    assert len(first_shard_nodes) == 6 and count_cut_edges(first_shard_nodes) == min(
        map(count_cut_edges, combinations(range(12), 6))
    )


def test_sample_is_scanned_once_without_shuffling_or_materializing_text(
    large, sample_dir
):
    with plans_run(large) as plans:
        files = balanced_shards(large, sample_dir).inputFiles()
    (scan_plan,) = (plan for plan in plans if "documents.parquet" in plan)
    assert (
        "Exchange" not in scan_plan
        and "text:"
        not in large.read.parquet(*files, mergeSchema=True).schema.simpleString()
    )


def test_handles_fewer_rows_than_shards_and_empty_input(spark):
    assert_shards_balanced_and_contiguous(
        shard_documents(documents(spark, [(1, "a"), (2, "a"), (3, "b")]), 5), 5
    )
    assert shard_documents(documents(spark, []), 5).collect() == []

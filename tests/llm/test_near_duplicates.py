from itertools import combinations
from random import Random

import pytest

from hearthfeed.catalog import load_reference_sql
from hearthfeed.llm import token_groups
from hearthfeed.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_duplicate_pairs,
)
from hearthfeed.llm.queries import jaccard_components
from tests.llm.corpora import (
    documents,
    sort_rows,
    ascii_lower,
    make_edge_case_rows,
    generate_text,
    words,
)
from tests.support.compare import assert_same_rows, run_duckdb, collect_sorted_tuples


def shingles(text, width=5) -> set:
    tokens = words(ascii_lower(text))
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, 1))
    } - {()}


def brute_force_similar_pairs(texts, similarity=SimilarityConfig()) -> dict:
    shingle_sets = [shingles(text, similarity.width) for text in texts]
    return {
        (i, j): len(a & b) / len(a | b)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if not a.isdisjoint(b) and 100 * len(a & b) >= similarity.percent * len(a | b)
    }


def make_near_duplicate_texts() -> list[str]:
    """Build clusters and chains of edited copies above and below the threshold, plus texts dominated by a shared passage."""
    rng = Random(5)

    def apply_random_edits(text, num_edits):
        tokens = words(text)
        for _ in range(num_edits):
            tokens[rng.randrange(len(tokens))] = rng.choice(
                ["", "the", generate_text(rng.random(), 1)]
            )
        return " ".join(tokens)

    texts = [
        apply_random_edits(generate_text(cluster, 90), rng.randrange(5))
        for cluster in [0] * 120 + [*range(1, 30)] * 3
    ]
    for _ in range(25):
        texts.append(apply_random_edits(texts[-1], 2))
    texts += [
        f"{generate_text('passage', 60)} {generate_text(-n, rng.randrange(25))}"
        for n in range(60)
    ]
    texts += [
        " ".join(words(generate_text("edge", 20))[:count])
        for count in (6, 7, 8, 15, 16, 20)
    ]
    return rng.sample(texts, len(texts))


def test_sample_components_match_reference_sql(spark, sample_dir):
    expected = run_duckdb(
        load_reference_sql(jaccard_components), sample_dir
    ).to_pylist()
    assert any(row["component_id"] < row["doc_id"] for row in expected)
    assert_same_rows(jaccard_components(spark, sample_dir), expected)


def test_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(token_groups, "_SETS_PER_GROUP", 16)
    rows = [row[:2] for row in make_edge_case_rows()] + list(
        enumerate(make_near_duplicate_texts(), 100)
    )
    groups = [{index} for index in range(len(rows))]
    for i, j in brute_force_similar_pairs([text for _, text in rows]):
        for member in (merged := groups[i] | groups[j]):
            groups[member] = merged
    component_ids = [
        min({rows[member][0] for member in group} - {None}, default=None)
        for group in groups
    ]
    expected = [
        (doc_id, len(shingles(text)), component_id)
        for (doc_id, text), component_id in zip(rows, component_ids)
    ]
    assert collect_sorted_tuples(
        find_near_duplicate_groups(documents(spark, rows, clashing=True))
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(width=2, percent=40)]
)
def test_finds_all_similar_pairs_of_distinct_texts(spark, monkeypatch, similarity):
    monkeypatch.setattr(token_groups, "_SETS_PER_GROUP", 16)
    texts = list(dict.fromkeys(make_near_duplicate_texts()))
    actual = collect_sorted_tuples(
        find_near_duplicate_pairs(
            documents(spark, enumerate(texts + texts[:9])), similarity
        )
    )
    assert actual == sorted(
        (*pair, jaccard)
        for pair, jaccard in brute_force_similar_pairs(texts, similarity).items()
    )


def test_large_cluster_emits_only_spanning_tree_edges(spark):
    tokens_expr = (
        "transform(sequence(0L, 49L), token -> if(token = id % 50, 99 + id, token))"
    )
    token_sets_df = spark.range(3000).selectExpr(
        "id AS key", f"{tokens_expr} AS tokens"
    )
    edges = collect_sorted_tuples(token_groups.find_spanning_edges(token_sets_df, 75))
    assert {key for edge in edges for key in edge} == set(range(3000)) and len(
        edges
    ) == 2999


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    docs_df = documents(spark, make_edge_case_rows(), clashing=True)
    expected_df = docs_df.filter(
        "doc_id IS NULL OR doc_id NOT IN (5, 4611686018427387905)"
    ).distinct()
    assert collect_sorted_tuples(
        drop_near_duplicates(docs_df)
    ) == collect_sorted_tuples(expected_df)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []

"""Exact Jaccard similarity self-join of token sets, using a token-group matrix.

Similar sets are partitioned into groups of bounded size, and each group stores the union of its
members' tokens. A set's overlap with that union is an upper bound on its overlap with any member, so
members are compared only with sets whose bound reaches the threshold (Li, Yu and Koudas, "LES3", 2021).
Prefix filtering avoids computing the bound against every group: similar sets must share one of their
rarest tokens, so candidate groups are looked up by those tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthfeed.llm.frames import Batches, coalesce_batches, map_groups, written
from hearthfeed.llm.spans import sizes_to_offsets, concat_ranges
from hearthfeed.operators.skew import join_skewed

_SETS_PER_GROUP = 256
_TOKENS_PER_GROUP = 2**17
_MAX_LEADER_CANDIDATES = 3
_MATMUL_BATCH_COLUMNS = 2**13
_MATRIX_SCHEMA = (
    "group long, family long, connected boolean, probes array<long>, entries array<long>, "
    "content struct<tokens: array<long>, keys: array<long>, sizes: array<long>, least_private: long, bits: binary>"
)


def find_similar_pairs(token_sets: DataFrame, percent: int) -> DataFrame:
    """Return all pairs of (`key`, `tokens`) rows with Jaccard similarity of at least `percent`: `a` < `b`, `jaccard`."""
    shared_sets = _extract_shared_tokens(token_sets, percent)
    clusters = _cluster_by_leader(shared_sets, percent).withColumn(
        "connected", F.lit(False)
    )
    edges = _compute_similarity_edges(
        _build_group_queries(_build_group_matrix(shared_sets, clusters, percent)),
        percent,
        spanning=False,
    )
    return edges.selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b", "jaccard"
    ).distinct()


def find_spanning_edges(token_sets: DataFrame, percent: int) -> DataFrame:
    """Return a subset of the `find_similar_pairs` edges (`a`, `b`) with the same connected components.

    Sets that are similar to the same leader form a family. Groups within a family are never compared with
    each other. Only the leader is queried against them, so a large cluster of near-duplicates needs one edge
    per member rather than one per pair. Every edge passes both the group's upper-bound filter and an exact
    comparison.
    """
    shared_sets = _extract_shared_tokens(token_sets, percent)
    matrix = _build_group_matrix(
        shared_sets, _cluster_by_leader(shared_sets, percent), percent
    )
    candidates = _build_group_queries(matrix).union(
        _build_leader_queries(shared_sets, matrix)
    )
    return _compute_similarity_edges(candidates, percent, spanning=True).select(
        "a", "b"
    )


def _extract_shared_tokens(token_sets: DataFrame, percent: int) -> DataFrame:
    """Keep the sets that have enough shared tokens to reach the similarity threshold.

    Each row has the set's original `size`, its shared `tokens` sorted rarest first, and `typical`: the summed
    document frequency of those tokens divided by `size`.
    """
    postings = token_sets.select(
        "key",
        F.size("tokens").cast("long").alias("size"),
        F.explode("tokens").alias("token"),
    )
    token_counts = written(
        postings.groupBy("token")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("holders", "token")))["token"]
    return written(
        join_skewed(
            postings, token_counts, ["token"], spread_by=["key"], counted_in="holders"
        )
        .repartition("key")
        .groupBy("key", "size")
        .agg(
            rarest_first.alias("tokens"),
            (F.sum("holders") / F.col("size")).alias("typical"),
        )
        .filter(100 * F.size("tokens").cast("long") >= percent * F.col("size"))
    )


def _cluster_by_leader(shared_sets: DataFrame, percent: int) -> DataFrame:
    """Assign each set a cluster `leader`, and mark it `connected` if their similarity reaches the threshold.

    Similar sets tend to share their smallest token hashes, so these serve as seeds. Each seed's leader is the
    set with the highest `typical` score among those that have the seed.
    """
    seeds = shared_sets.select(
        "key",
        "typical",
        F.explode(F.slice(F.sort_array("tokens"), 1, _MAX_LEADER_CANDIDATES)).alias(
            "seed"
        ),
    )
    seeds = written(seeds)
    leaders = seeds.groupBy("seed").agg(
        F.max(F.struct("typical", "key"))["key"].alias("leader")
    )
    candidates = written(
        join_skewed(seeds, leaders, ["seed"], spread_by=["key"])
        .select("key", "leader")
        .distinct()
    )

    leader_sets = shared_sets.select(
        F.col("key").alias("leader"), F.struct("size", "tokens", "typical").alias("led")
    )
    pairs = join_skewed(candidates, leader_sets, ["leader"], spread_by=["key"]).join(
        shared_sets, "key"
    )
    overlap = F.size(F.array_intersect("tokens", "led.tokens")).cast("long")
    is_connected = (100 + percent) * overlap >= percent * (
        F.col("size") + F.col("led.size")
    )
    ranking_key = F.struct(is_connected.alias("connected"), "led.typical", "leader")
    best_leaders = (
        pairs.select("key", "size", ranking_key.alias("to"))
        .groupBy("key", "size")
        .agg(F.max("to").alias("to"))
    )
    return written(best_leaders.select("key", "size", "to.leader", "to.connected"))


def _build_group_matrix(
    shared_sets: DataFrame, clusters: DataFrame, percent: int
) -> DataFrame:
    """Build one row per group, with its token union, a bitmap of each member's tokens, and its prefix tokens."""
    cluster_keys = ["leader", "connected"]
    num_groups = F.ceil(
        F.greatest(F.count("*") / _SETS_PER_GROUP, F.sum("size") / _TOKENS_PER_GROUP)
    )
    sized_clusters = join_skewed(
        clusters,
        clusters.groupBy(*cluster_keys).agg(num_groups.alias("groups")),
        cluster_keys,
        spread_by=["key"],
    )
    group_id = F.xxhash64(*cluster_keys, F.pmod("key", "groups"))
    family_id = F.when(F.col("connected"), F.col("leader")).otherwise(group_id)
    grouped = sized_clusters.select(
        "key", "connected", group_id.alias("group"), family_id.alias("family")
    ).join(shared_sets, "key")

    def encode_group(batches: Batches) -> Batches:
        members = pa.concat_batches(list(batches))
        tokens = members["tokens"].flatten().to_numpy()
        sizes = members["size"].to_numpy()
        shared_counts = members["tokens"].value_lengths().to_numpy()
        union, columns = np.unique(tokens, return_inverse=True)
        bitmap = np.zeros((len(members), len(union)), bool)
        bitmap[np.repeat(np.arange(len(members)), shared_counts), columns] = True

        def get_prefix_tokens(numerator: int, denominator: int) -> list[np.ndarray]:
            """Return the members' rarest tokens. A set must contain one to overlap a member by the given fraction."""
            prefix_lengths = np.maximum(
                shared_counts + (-numerator * sizes) // denominator + 1, 0
            )
            return [
                np.unique(
                    tokens[
                        concat_ranges(
                            sizes_to_offsets(shared_counts)[:-1], prefix_lengths
                        )
                    ]
                )
            ]

        content = {
            "tokens": union,
            "keys": members["key"].to_numpy(),
            "sizes": sizes,
            "least_private": (sizes - shared_counts).min(),
            "bits": np.packbits(bitmap).tobytes(),
        }
        # At similarity t, the overlap is at least a fraction t of the larger set and 2t / (1 + t) of the smaller.
        prefixes = {
            "probes": get_prefix_tokens(percent, 100),
            "entries": get_prefix_tokens(2 * percent, 100 + percent),
        }
        metadata = {
            name: [members[name][0]] for name in ("group", "family", "connected")
        }
        content_struct = pa.record_batch(
            {name: [value] for name, value in content.items()}
        ).to_struct_array()
        yield pa.record_batch(metadata | prefixes | {"content": content_struct})

    return written(
        map_groups(
            grouped.repartition("group").sortWithinPartitions("group"),
            "group",
            encode_group,
            _MATRIX_SCHEMA,
        )
    )


def _find_candidate_group_pairs(matrix: DataFrame) -> DataFrame:
    """Return the (`asking`, `group`) pairs that share a prefix token, excluding pairs within a connected family."""
    entries = matrix.select("group", "family", F.explode("entries").alias("token"))
    probes = matrix.selectExpr(
        "group AS asking",
        "family AS own_family",
        "connected",
        "explode(probes) AS token",
    )
    # Join at the family level first, so that pairs within a connected family are never generated.
    family_matches = join_skewed(
        probes,
        entries.select("token", "family").distinct(),
        ["token"],
        spread_by=["asking"],
    )
    eligible_matches = written(
        family_matches.filter("family <> own_family OR NOT connected").select(
            "asking", "token", "family"
        )
    )
    pairs = join_skewed(
        eligible_matches, entries, ["token", "family"], spread_by=["asking"]
    )
    return written(pairs.select("asking", "group").distinct())


def _build_group_queries(matrix: DataFrame) -> DataFrame:
    """Return one row per candidate group pair: the probing group as `queries` and the indexed group as `content`."""
    candidates = join_skewed(
        _find_candidate_group_pairs(matrix),
        matrix.select("group", "content"),
        ["group"],
        spread_by=["asking"],
    )
    queries = matrix.selectExpr("group AS asking", "content AS queries")
    return join_skewed(candidates, queries, ["asking"], spread_by=["group"]).select(
        "queries", "content"
    )


def _build_leader_queries(shared_sets: DataFrame, matrix: DataFrame) -> DataFrame:
    """Pair the `content` of each connected group with its family's leader, encoded as a single-member group."""
    singleton_expr = """named_struct('tokens', sort_array(tokens), 'keys', array(key), 'sizes', array(size),
                            'least_private', size - size(tokens),
                            'bits', unhex(repeat('ff', size(tokens) DIV 8 + 1)))"""
    leaders = shared_sets.selectExpr("key AS family", f"{singleton_expr} AS queries")
    groups = matrix.filter("connected").select("family", "group", "content")
    return join_skewed(groups, leaders, ["family"], spread_by=["group"]).select(
        "queries", "content"
    )


def _compute_similarity_edges(
    candidates: DataFrame, percent: int, spanning: bool
) -> DataFrame:
    def compare_groups(batches: Batches) -> Batches:
        for batch in batches:
            for queries, group in zip(
                _decode_groups(batch["queries"]),
                _decode_groups(batch["content"]),
                strict=True,
            ):
                a, b, jaccard = _search_group(queries, group, percent)
                selected = _spanning_forest_mask(a, b) if spanning else slice(None)
                yield pa.record_batch(
                    {"a": a[selected], "b": b[selected], "jaccard": jaccard[selected]}
                )

    schema = "a long, b long, jaccard double"
    return candidates.mapInArrow(
        lambda batches: coalesce_batches(compare_groups(batches), 2**20, 2**12), schema
    )


@dataclass(frozen=True)
class _TokenGroup:
    tokens: np.ndarray
    keys: np.ndarray
    sizes: np.ndarray
    least_private: int
    bits: np.ndarray

    def members_in(self, columns: np.ndarray) -> np.ndarray:
        """Return the member-by-token bitmap for the given indices into `tokens`."""
        shape = len(self.keys), len(self.tokens)
        return np.unpackbits(self.bits, count=shape[0] * shape[1]).reshape(shape)[
            :, columns
        ]


def _decode_groups(contents: pa.StructArray) -> Iterator[_TokenGroup]:
    for content in contents:
        arrays = (
            content[name].values.to_numpy() for name in ("tokens", "keys", "sizes")
        )
        yield _TokenGroup(
            *arrays,
            content["least_private"].as_py(),
            np.frombuffer(content["bits"].as_buffer(), np.uint8),
        )


def _search_group(
    queries: _TokenGroup, group: _TokenGroup, percent: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query keys, member keys and Jaccard similarities of the pairs that reach the threshold."""
    _, query_columns, group_columns = np.intersect1d(
        queries.tokens, group.tokens, assume_unique=True, return_indices=True
    )
    query_bits = queries.members_in(query_columns)
    max_overlap = query_bits.sum(axis=1, dtype=np.int64)
    min_union = queries.sizes + np.maximum(
        group.sizes.min() - max_overlap, group.least_private
    )
    candidate_idx = np.flatnonzero(100 * max_overlap >= percent * min_union)

    overlap = np.zeros((len(candidate_idx), len(group.keys)), np.int64)
    if len(candidate_idx):
        member_bits = group.members_in(group_columns)
        for start in range(0, len(group_columns), _MATMUL_BATCH_COLUMNS):
            chunk = slice(start, start + _MATMUL_BATCH_COLUMNS)
            overlap += (
                query_bits[candidate_idx, chunk].astype(np.float32)
                @ member_bits[:, chunk].astype(np.float32).T
            ).astype(np.int64)
    query_keys = queries.keys[candidate_idx]
    union = queries.sizes[candidate_idx, None] + group.sizes - overlap
    query_idx, member_idx = np.nonzero(
        (100 * overlap >= percent * union) & (query_keys[:, None] != group.keys)
    )
    return (
        query_keys[query_idx],
        group.keys[member_idx],
        overlap[query_idx, member_idx] / union[query_idx, member_idx],
    )


def _spanning_forest_mask(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return a mask of edges that form a spanning forest, adding one per tree and pass as in Boruvka's algorithm."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    keep_mask = np.zeros(len(a), bool)
    while len(
        crossing_edges := np.flatnonzero(root[endpoints[0]] != root[endpoints[1]])
    ):
        low_root, high_root = np.sort(root[endpoints[:, crossing_edges]], axis=0)
        _, first_idx = np.unique(high_root, return_index=True)
        root[high_root[first_idx]], keep_mask[crossing_edges[first_idx]] = (
            low_root[first_idx],
            True,
        )
        while (root[root] != root).any():
            root = root[root]
    return keep_mask

"""Partition documents into equally sized shards with a small edge cut, using balanced label propagation.

Linked documents start in random shards, except that group leaders are distributed by group size so that
large groups converge on different shards. In each pass, a join looks up the shards of each document's
neighbours, and the document proposes a move to the shard that has most of them. Quotas per shard pair
accept the highest-gain moves that keep every shard within capacity (Ugander and Backstrom, 2013).
Unlinked documents skip label propagation and fill the remaining capacity.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthfeed.llm.frames import (
    wrap_row,
    join_annotations,
    unwrap_row,
    with_prefix_sums,
    written,
)
from hearthfeed.operators.graph import build_star_edges
from hearthfeed.operators.skew import join_skewed

# Cap the shard count, because one count per shard pair is collected to the driver and broadcast.
MAX_SHARDS = 1024
_NODE_COLUMNS = ("node", "draw", "degree")


def shard_documents(
    docs: DataFrame,
    num_shards: int,
    *,
    link_keys: Column | None = None,
    passes: int = 8,
    content: str = "text",
) -> DataFrame:
    """Add a zero-based `shard` and `slot` to `docs`. Slots are contiguous within a shard and ordered by hash.

    Shard sizes differ by at most one row. Documents are linked if their `link_keys` arrays overlap or, by
    default, if their texts are equal. A group larger than a shard is split into shard-sized parts, and
    smaller groups take priority when capacity runs out. Null keys and null texts create no links. Every row
    gets its own slot, even if its id is null or duplicated, and ties between moves are broken by hash.
    Shards are balanced by row count regardless of text length. Empty input returns no rows.

    All columns are shuffled once, in the join with the slot assignments. To plan shards without shuffling
    the texts, replace the text with its hash and pass that column's name as `content`.
    """
    if not 0 < num_shards <= MAX_SHARDS:
        raise ValueError(f"shards must be from 1 to {MAX_SHARDS}")
    keys = F.array_compact(F.array(content) if link_keys is None else link_keys)
    key_hashes = F.array_distinct(F.transform(keys, lambda key: F.xxhash64(key)))
    rows = written(
        wrap_row(
            docs,
            node=F.monotonically_increasing_id(),
            draw=F.xxhash64("doc_id", content),
            keys=key_hashes,
        )
    )
    edges = _build_edges(
        rows.select("node", F.explode("keys").alias("key")),
        max(rows.count() // num_shards, 1),
    )
    labels = written(
        partition_graph(rows.select("node", "draw"), edges, num_shards, passes)
    )
    slots = written(
        with_prefix_sums(labels, ["shard"], ["draw", "node"], slot=F.lit(1)).drop(
            "draw"
        )
    )
    assigned = join_annotations(rows.select("row", "node"), slots, "node")
    return unwrap_row(assigned, shard=F.col("shard"), slot=F.col("slot"))


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new path, with one `shard=N` directory per shard. Each file holds a contiguous slot range."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def partition_graph(
    nodes: DataFrame, edges: DataFrame, num_shards: int, passes: int
) -> DataFrame:
    """Add a `shard` to (`node`, `draw`) rows, given undirected edges (`a`, `b`). `draw` is a random sort key."""
    distinct_edges = (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    arcs = written(
        distinct_edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    )
    degrees = arcs.groupBy("node").agg(
        F.count("*").alias("degree"), F.min("neighbour").alias("lowest")
    )
    node_roles = nodes.join(degrees, "node", "left").selectExpr(
        *_NODE_COLUMNS,
        "CASE WHEN node < lowest THEN 'leader' WHEN node > lowest THEN 'follower' ELSE 'alone' END AS role",
        "if(role = 'leader', -degree, 0) AS turn",
    )
    ranked = written(
        with_prefix_sums(node_roles, ["role"], ["turn", "draw", "node"], rank=F.lit(1))
    )

    capacity = _split_evenly(ranked.count(), num_shards)
    was_idle = False
    was_blocked = False
    labels, loads = _assign_initial_labels(ranked, capacity)
    for pass_index in range(passes):
        proposals = written(_propose_moves(labels, arcs, pass_index, was_blocked))
        requested_moves = np.zeros((num_shards, num_shards), np.int64)
        cut_arcs = 0
        for shard, target, count, cut in (
            proposals.groupBy("shard", "target")
            .agg(F.count("*"), F.sum("cut"))
            .collect()
        ):
            requested_moves[shard, target] = count * (shard != target)
            cut_arcs += cut
        quotas = compute_move_quotas(requested_moves, capacity - loads)
        if not cut_arcs or (was_idle and not quotas.any()):
            break
        was_blocked = bool(requested_moves.any() and not quotas.any())
        labels = _apply_moves(proposals, requested_moves, quotas)
        was_idle = not quotas.any()
        loads = loads + quotas.sum(axis=0) - quotas.sum(axis=1)
    return labels.unionByName(
        _dealt(ranked.filter("role = 'alone'"), capacity - loads)
    ).drop("degree")


def compute_move_quotas(
    requested_moves: np.ndarray, free_capacity: np.ndarray
) -> np.ndarray:
    """Return how many of the `requested_moves[i, j]` from shard i to j to accept without exceeding `free_capacity`.

    Moves in opposite directions cancel out and are always accepted. The remaining moves into an overflowing
    shard are scaled down. That leaves their source shards fuller, so the step repeats until none overflows.
    """
    swaps = np.minimum(requested_moves, requested_moves.T)
    one_way = requested_moves - swaps
    while (
        excess := np.maximum(
            one_way.sum(axis=0) - one_way.sum(axis=1) - free_capacity, 0
        )
    ).any():
        inflow = one_way.sum(axis=0)
        # Round the running totals rather than each count, so that no capacity is lost to rounding.
        cumulative_shares = one_way.cumsum(axis=0) / np.maximum(inflow, 1)
        running_totals = np.rint(cumulative_shares * (inflow - excess)).astype(np.int64)
        one_way = np.minimum(one_way, np.diff(running_totals, axis=0, prepend=0))
    return swaps + one_way


def _build_edges(members: DataFrame, capacity: int) -> DataFrame:
    """Link each (`node`, `key`) member to the first node of its group, splitting groups larger than `capacity`."""
    oversized_keys = written(
        members.groupBy("key").count().filter(F.col("count") > capacity).select("key")
    )
    if oversized_keys.isEmpty():
        return build_star_edges(members, ["key"], "node")
    regular_members, oversized_members = (
        join_skewed(members, oversized_keys, ["key"], how, spread_by=["node"])
        for how in ("anti", "semi")
    )
    ranked = with_prefix_sums(oversized_members, ["key"], ["node"], rank=F.lit(1))
    parts = written(ranked.selectExpr("node", "key", f"rank DIV {capacity} AS part"))
    return build_star_edges(regular_members, ["key"], "node").union(
        build_star_edges(parts, ["key", "part"], "node")
    )


def _assign_initial_labels(
    ranked: DataFrame, capacity: np.ndarray
) -> tuple[DataFrame, np.ndarray]:
    """Return the initial shard of each linked node, and the resulting node count per shard.

    A leader whose degree is at least half a shard's capacity shares its shard with no other leader. The other
    leaders are assigned round-robin to the remaining shards, and followers are spread over all shards in
    proportion to their free capacity.
    """
    num_shards = len(capacity)
    num_nodes = int(capacity.sum())
    max_capacity = max(int(capacity[0]), 1)
    num_leaders, num_followers, num_large_leaders = ranked.selectExpr(
        "count_if(role = 'leader')",
        "count_if(role = 'follower')",
        f"count_if(role = 'leader' AND 2 * degree >= {max_capacity})",
    ).first()
    num_dedicated = min(
        num_large_leaders, num_shards - 1, (num_nodes - num_leaders) // max_capacity
    )
    leader_counts = np.append(
        np.ones(num_dedicated, np.int64),
        _split_evenly(num_leaders - num_dedicated, num_shards - num_dedicated),
    )
    rank_ends = [
        cumulative_free * num_followers // max(num_nodes - num_leaders, 1)
        for cumulative_free in np.cumsum(capacity - leader_counts).tolist()
    ]
    follower_counts = np.diff(rank_ends, prepend=0)

    shard_expr = f"int(if(rank < {num_dedicated}, rank, {num_dedicated} + (rank - {num_dedicated}) % {num_shards - num_dedicated})) AS shard"
    leader_labels = ranked.filter("role = 'leader'").selectExpr(
        *_NODE_COLUMNS, shard_expr
    )
    return (
        leader_labels.union(
            _dealt(ranked.filter("role = 'follower'"), follower_counts)
        ),
        leader_counts + follower_counts,
    )


def _split_evenly(total: int, num_shards: int) -> np.ndarray:
    return total // num_shards + (np.arange(num_shards) < total % num_shards)


def _dealt(ranked: DataFrame, counts: np.ndarray) -> DataFrame:
    """Assign nodes to shards by contiguous `rank` ranges, with `counts[i]` nodes in shard i."""
    rank_ends = np.cumsum(counts)

    @F.arrow_udf("int")
    def rank_to_shard(ranks: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(rank_ends, ranks.to_numpy(), "right"), pa.int32()
        )

    return ranked.select(*_NODE_COLUMNS, rank_to_shard("rank").alias("shard"))


def _propose_moves(
    labels: DataFrame, arcs: DataFrame, pass_index: int, allow_both_directions: bool
) -> DataFrame:
    """Return each node's `cut` arc count, its preferred `target` shard, and the `gain` in uncut arcs from moving.

    Two neighbours that swap shards would stay separated, so passes alternate direction: a node may only move
    towards a lower-numbered neighbour in one pass, and only towards higher-numbered ones in the next. Full
    shards can only swap nodes, so `allow_both_directions` lifts this restriction after a pass in which every
    move was blocked by capacity. `crowd` is the minimum degree of the node's neighbours in the target shard,
    which distinguishes members of small groups from members of large ones.
    """
    neighbour_labels = labels.selectExpr("node AS neighbour", "shard", "degree")
    votes = (
        join_skewed(arcs, neighbour_labels, ["neighbour"], spread_by=["node"])
        .groupBy("node", "shard")
        .agg(
            F.count("*").alias("links"),
            F.min("neighbour").alias("lowest"),
            F.min("degree").alias("crowd"),
        )
    )
    is_eligible = F.lit(allow_both_directions) | (
        (F.col("lowest") < F.col("node")) == (pass_index % 2 == 0)
    )
    candidate = F.struct(
        "links", F.xxhash64("lowest", F.lit(pass_index)).alias("luck"), "shard", "crowd"
    )
    node_votes = votes.groupBy("node").agg(
        F.max(F.when(is_eligible, candidate)).alias("best"),
        F.map_from_entries(F.collect_list(F.struct("shard", "links"))).alias(
            "links_by_shard"
        ),
    )
    internal_degree = F.zeroifnull(F.try_element_at("links_by_shard", "shard"))
    gain = F.col("best.links") - internal_degree
    return labels.join(node_votes, "node").select(
        *labels.columns,
        F.when(gain > 0, F.col("best.shard")).otherwise(F.col("shard")).alias("target"),
        gain.alias("gain"),
        "best.crowd",
        (F.col("degree") - internal_degree).alias("cut"),
    )


def _apply_moves(
    proposals: DataFrame, requested_moves: np.ndarray, quotas: np.ndarray
) -> DataFrame:
    """Apply the highest-gain moves up to each shard pair's quota, and return the updated labels."""
    if not quotas.any():
        return proposals.select(*_NODE_COLUMNS, "shard")
    if (quotas == requested_moves).all():
        return proposals.selectExpr(*_NODE_COLUMNS, "target AS shard")
    sources, targets = np.nonzero(requested_moves)
    quotas_df = proposals.sparkSession.createDataFrame(
        pa.table(
            {"shard": sources, "target": targets, "quota": quotas[sources, targets]}
        )
    )
    moves = proposals.filter("target <> shard").withColumn("loss", -F.col("gain"))
    ranked_moves = with_prefix_sums(
        moves, ["shard", "target"], ["loss", "crowd", "draw", "node"], place=F.lit(1)
    )
    moves_with_quota = ranked_moves.join(F.broadcast(quotas_df), ["shard", "target"])
    updated_labels = moves_with_quota.selectExpr(
        *_NODE_COLUMNS, "if(place < quota, target, shard) AS shard"
    )
    return written(
        proposals.filter("target = shard")
        .select(*_NODE_COLUMNS, "shard")
        .unionByName(updated_labels)
    )

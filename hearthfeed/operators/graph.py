"""Connected components and chain roots, in a number of iterations logarithmic in the longest path.

Each iteration is materialized, which truncates lineage and limits recomputation after an executor failure.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthfeed.operators.skew import join_skewed
from hearthfeed.workspace import materialize


def build_star_edges(
    members: DataFrame, group_keys: Sequence[str], node_col: str
) -> DataFrame:
    """Build edges (`a`, `b`) from each group's smallest node to every member, avoiding one edge per pair."""
    hubs_df = (
        members.groupBy(*group_keys)
        .agg(F.min(node_col).alias("a"), F.max(node_col).alias("last"))
        .filter("a < last")
    )
    return join_skewed(members, hubs_df, group_keys, spread_by=[node_col]).selectExpr(
        "a", f"{node_col} AS b"
    )


def connected_components(
    nodes: DataFrame, node_col: str, edges: DataFrame, **aggregates: Column
) -> DataFrame:
    """Add `component`, the smallest node in each connected component, and per-component `aggregates` to `nodes`.

    Uses graph contraction: each iteration merges nodes into their neighbours and relabels the edges,
    so the graph shrinks by a constant fraction until no edges remain.
    """
    mappings = []
    edges = materialize(_normalize_edges(edges))
    while not edges.isEmpty():
        mapping_df = materialize(_find_merge_targets(edges, seed=len(mappings)))
        mappings.append(mapping_df)
        edges = materialize(
            _normalize_edges(
                _relabel(_relabel(edges, "a", mapping_df, "b"), "b", mapping_df, "a")
            )
        )

    labelled_df = nodes.withColumn("_label", F.col(node_col))
    if mappings:
        # Mappings from later iterations are smaller, so compose them first.
        composed_df = reduce(
            lambda later, earlier: _relabel(earlier, "label", later, "node"),
            reversed(mappings),
        )
        labelled_df = materialize(
            _relabel(labelled_df, "_label", composed_df, node_col)
        )
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    components_df = labelled_df.groupBy("_label").agg(
        F.min(node_col).alias("component"), *agg_exprs
    )
    return join_skewed(
        labelled_df, components_df, ["_label"], spread_by=[node_col]
    ).drop("_label")


def find_chain_roots(links: DataFrame) -> DataFrame:
    """Return the `root` and `depth` of each `node`, given acyclic (`node`, `parent`) links.

    Uses pointer jumping: each iteration points a node at its ancestor's ancestor, doubling the distance covered.
    """
    pointers_df = materialize(
        links.selectExpr("node", "parent AS root", "1 AS depth", "false AS arrived")
    )
    while True:
        ancestors_df = pointers_df.selectExpr(
            "node AS root",
            "root AS next",
            "depth AS further",
            "arrived AS next_arrived",
        )
        pointers_df = materialize(
            join_skewed(
                pointers_df, ancestors_df, ["root"], "left", spread_by=["node"]
            ).selectExpr(
                "node",
                "coalesce(next, root) AS root",
                "depth + zeroifnull(further) AS depth",
                "coalesce(next_arrived, true) AS arrived",
            )
        )
        if pointers_df.filter("NOT arrived").isEmpty():
            return pointers_df.drop("arrived")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _relabel(
    df: DataFrame, column: str, mapping_df: DataFrame, spread_by: str
) -> DataFrame:
    labels_df = mapping_df.selectExpr(f"node AS {column}", "label AS _new")
    joined_df = join_skewed(df, labels_df, [column], "left", spread_by=[spread_by])
    return joined_df.withColumn(column, F.coalesce("_new", column)).drop("_new")


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Return the `label` each node merges into: the first node, in a random order, found to be reachable from it.

    The order is randomised because a chain of increasing ids would shrink by only one node per iteration.
    Components are fully resolved within each Arrow batch, which avoids a long tail of small iterations.
    """

    def find_local_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Index the batch's nodes in the random order.
            endpoints = pa.concat_arrays([batch["a"], batch["b"]])
            node_ids = endpoints.take(
                pc.sort_indices(pa.concat_arrays([batch["draw_a"], batch["draw_b"]]))
            ).unique()
            a, b = np.split(pc.index_in(endpoints, node_ids).to_numpy(), 2)

            # Vectorised union-find: link each higher-indexed root to a lower one, then compress paths.
            root = np.arange(len(node_ids))
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while (root[root] != root).any():
                    root = root[root]
            yield pa.record_batch({"node": node_ids, "label": node_ids.take(root)})

    node_type = dict(edges.dtypes)["a"]
    hashed_df = edges.selectExpr(
        "a", "b", f"xxhash64({seed}, a) AS draw_a", f"xxhash64({seed}, b) AS draw_b"
    )
    local_labels_df = hashed_df.mapInArrow(
        find_local_components, f"node {node_type}, label {node_type}"
    )
    return local_labels_df.groupBy("node").agg(
        F.expr(f"min_by(label, xxhash64({seed}, label)) AS label")
    )

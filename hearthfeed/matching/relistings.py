"""Detect listings that were removed and reposted, which hides a property's true time on market."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthfeed.functions.times import DAY, micros
from hearthfeed.operators.graph import find_chain_roots
from hearthfeed.operators.rows import union_by_name
from hearthfeed.operators.timeline import Timeline, min_before
from hearthfeed.workspace import materialize


def trace_relistings(listings: DataFrame, max_gap: timedelta = 30 * DAY) -> DataFrame:
    """Return each listing with its predecessor and the original listing at the root of its relisting chain."""
    edges = materialize(_find_predecessors(listings, max_gap))
    roots = listings.selectExpr(
        "id AS root", "meta_first_seen_at AS root_first_seen_at"
    )
    chains = (
        find_chain_roots(edges)
        .join(roots, "root")
        .join(edges, "node")
        .withColumnRenamed("node", "id")
    )
    return listings.join(chains, "id", "left").selectExpr(
        "id",
        "parent AS predecessor_id",
        "coalesce(root, id) AS root_id",
        "zeroifnull(depth) AS depth",
        "coalesce(root_first_seen_at, meta_first_seen_at) AS original_first_seen_at",
    )


def _find_predecessors(listings: DataFrame, max_gap: timedelta) -> DataFrame:
    """Link each listing to the older listing of the same property and portal most recently removed before it.

    Postings and removals are unioned into one timeline, where each posting takes the latest preceding
    removal. This implements an as-of join without a self-join on a property's listings.
    """
    partition_keys = ("property_id", "source_domain")
    timestamped = listings.withColumns(
        {
            "posted": F.unix_micros("meta_first_seen_at"),
            "removed": F.unix_micros("meta_removed_at"),
        }
    )
    postings = timestamped.selectExpr(
        *partition_keys, "id", "posted AS at", "true AS is_posting"
    )
    # A removal matches postings at or after its timestamp, but only those posted strictly after the removed listing.
    removals = timestamped.filter("removed IS NOT NULL").selectExpr(
        *partition_keys,
        "id",
        "greatest(removed, posted + 1) AS at",
        "false AS is_posting",
        "struct(-removed AS latest_first, id, removed) AS removal",
    )
    timeline = Timeline.of(
        union_by_name([postings, removals]), partition_keys, ["at", "is_posting", "id"]
    )
    matched = timeline.measure(best=min_before("removal")).rows.filter("is_posting")
    return matched.filter(f"at - best.removed <= {micros(max_gap)}").selectExpr(
        "id AS node", "best.id AS parent"
    )

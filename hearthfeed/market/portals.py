"""Listing metrics by portal (source domain) and publishing firm."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthfeed.operators.ranking import top_n_per_key
from hearthfeed.operators.rows import join_without_broadcast
from hearthfeed.operators.skew import join_skewed
from hearthfeed.schema.tables import LISTINGS
from hearthfeed.workspace import materialize


def compute_portal_overlap(
    listings: DataFrame, portals_per_tile: int = 64
) -> DataFrame:
    """Count the properties shared by each pair of portals, and how many of them each portal listed first.

    Listings are first aggregated to one row per property and portal, so a property's self-join cost depends
    on the portal pairs it contributes to rather than its listing count. A property on many portals is hashed
    into tiles to limit skew, so each join key has at most about `portals_per_tile` rows on either side.
    """
    property_portals = materialize(
        listings.groupBy("property_id", F.col("source_domain").alias("domain")).agg(
            F.min("meta_first_seen_at").alias("since")
        )
    )
    portal_counts = materialize(
        property_portals.groupBy("property_id").count().filter("count > 1")
    )
    tiled = join_skewed(
        property_portals,
        portal_counts,
        ["property_id"],
        spread_by=["domain"],
        counted_in="count",
    ).selectExpr(
        "*",
        f"int(ceil(count / {portals_per_tile})) AS tiles",
        "pmod(hash(domain), tiles) AS tile",
    )

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        aliased_columns = (
            f"{column} AS {column}_{suffix}" for column in ("domain", "since", "tile")
        )
        return tiled.selectExpr(
            "property_id",
            *aliased_columns,
            f"explode(sequence(0, tiles - 1)) AS tile_{other_suffix}",
        )

    pairs = (
        join_without_broadcast(
            build_join_side("a", "b"),
            build_join_side("b", "a"),
            ["property_id", "tile_a", "tile_b"],
        )
        .filter("domain_a < domain_b")
        .groupBy("domain_a", "domain_b")
        .agg(
            F.count("*").alias("shared"),
            F.expr("count_if(since_a < since_b) AS a_first"),
            F.expr("count_if(since_b < since_a) AS b_first"),
        )
    )
    portal_sizes = property_portals.groupBy("domain").count()
    for suffix in "ab":
        pairs = pairs.join(
            portal_sizes.toDF(f"domain_{suffix}", f"size_{suffix}"), f"domain_{suffix}"
        )
    jaccard = "shared / (size_a + size_b - shared) AS jaccard"
    return pairs.selectExpr(
        "domain_a", "domain_b", "shared", jaccard, "a_first", "b_first"
    )


def compute_portal_completeness(listings: DataFrame) -> DataFrame:
    """Compute the non-null rate of each optional column per portal."""
    optional_columns = [
        column.name for column in LISTINGS.attributes if not column.required
    ]
    counts = listings.groupBy("source_domain").agg(
        F.count("*").alias("listings"),
        *(F.expr(f"count({column}) AS {column}") for column in optional_columns),
    )
    return counts.unpivot(
        ["source_domain", "listings"], optional_columns, "column_name", "filled"
    ).selectExpr(
        "source_domain",
        "column_name",
        "listings",
        "filled",
        "filled / listings AS share",
    )


def get_top_publishers(listings: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top professional firms in each department, ranked by their share of all its properties."""
    listings = listings.withColumnsRenamed(
        {"location_department": "department", "publisher_siren": "siren"}
    )
    firm_counts = (
        listings.filter("publisher_is_professional AND siren <> ''")
        .groupBy("department", "siren")
        .agg(F.count_distinct("property_id").alias("properties"))
    )
    market_sizes = listings.groupBy("department").agg(
        F.count_distinct("property_id").alias("market")
    )
    top_firms = top_n_per_key(
        firm_counts, ["department"], [F.desc("properties"), "siren"], top_n
    ).join(market_sizes, "department")
    return top_firms.selectExpr(
        "department", "rank", "siren", "properties", "properties / market AS share"
    )

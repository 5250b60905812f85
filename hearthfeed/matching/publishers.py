"""Group publishing firms into networks by shared contact details."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthfeed.operators.graph import connected_components, build_star_edges


def find_firm_networks(listings: DataFrame) -> DataFrame:
    """Assign each firm to a network: the connected component of firms linked by shared emails or phone numbers."""
    firm_listings = listings.withColumnRenamed("publisher_siren", "siren").filter(
        "siren <> ''"
    )
    contacts = (
        firm_listings.select(
            "siren",
            F.translate(
                F.trim("publisher_email"), ascii_uppercase, ascii_lowercase
            ).alias("email"),
            F.regexp_replace("publisher_phone", "[^0-9]", "").alias("phone"),
        )
        .unpivot("siren", ["email", "phone"], "channel", "contact")
        .filter("contact <> ''")
        .distinct()
    )
    networks = connected_components(
        firm_listings.groupBy("siren").agg(F.count("*").alias("listings")),
        "siren",
        build_star_edges(contacts, ["channel", "contact"], "siren"),
        network_firms=F.count("*"),
        network_listings=F.sum("listings"),
    )
    return networks.selectExpr(
        "siren", "component AS network_id", "network_firms", "network_listings"
    )

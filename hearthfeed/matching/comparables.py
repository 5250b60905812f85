"""Find nearby comparable properties for valuation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthfeed.operators.neighbours import find_nearest_neighbours
from hearthfeed.operators.ranking import latest_per_key
from hearthfeed.workspace import materialize


def find_comparables(
    listings: DataFrame, count: int = 5, max_distance_m: int = 1000
) -> DataFrame:
    """Return each property's nearest neighbours with the same property type and transaction type.

    Each property is represented by its latest listing with valid coordinates; (0, 0) is treated as missing.
    """
    group_keys = ["property_type", "transaction_type"]
    geocoded = listings.withColumnsRenamed(
        {"location_latitude": "latitude", "location_longitude": "longitude"}
    ).filter(
        "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND (latitude <> 0 OR longitude <> 0)"
    )
    points = latest_per_key(
        geocoded, ["property_id"], ["last_received_at", "id"]
    ).selectExpr(
        "property_id AS id",
        *group_keys,
        "latitude",
        "longitude",
        "transaction_price_current AS price",
    )
    return find_nearest_neighbours(
        materialize(points), group_keys, count, max_distance_m
    ).selectExpr(
        "id AS property_id",
        "rank",
        "neighbour.id AS comparable_id",
        "distance_m",
        "neighbour.price AS comparable_price",
    )

"""Select the snapshot attributes used by the history, sketch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

SNAPSHOT_ORDER = ("received_at", "snapshot_id")

_ATTRIBUTE_EXPRS = {
    "property_id": "lower(listing.propertyId)",
    "status": "listing.status.current",
    "transaction_type": "listing.transaction.type",
    "price": "listing.transaction.price.current",
    "history": "listing.transaction.price.history",
    "department": "listing.location.department",
    "source_domain": "listing.source.domain",
    "last_modified_at": "listing.meta.lastModifiedAt",
    "last_seen_at": "listing.meta.lastSeenAt",
}


def select_snapshot_attributes(snapshots: DataFrame, *attributes: str) -> DataFrame:
    """Select the lowercased `listing_id`, the ordering columns and `attributes`. No other fields are read."""
    attribute_exprs = (
        f"{_ATTRIBUTE_EXPRS[attribute]} AS {attribute}" for attribute in attributes
    )
    return snapshots.selectExpr(
        "lower(listing_id) AS listing_id", *SNAPSHOT_ORDER, *attribute_exprs
    )

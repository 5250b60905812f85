"""Ad-hoc SQL over the store, and listing lookups by id."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthfeed.schema.tables import (
    IMAGES,
    LISTINGS,
    PRICE_POINTS,
    REJECTS,
    STORED_TABLES,
)
from hearthfeed.sources.store import Snapshot

# Aggregate each child table to one row per listing first to avoid join fan-out.
LISTING_DETAIL_SQL = """
WITH gallery AS (
    SELECT classified_id, count(*) AS images, min(struct(position, id, url)).url AS cover_url
    FROM classified_images
    GROUP BY classified_id
), history AS (
    SELECT classified_id, count(*) AS price_points, max_by(value, timestamp) AS latest_value
    FROM classified_price_history
    GROUP BY classified_id
)
SELECT listing.id,
       listing.transaction_price_current AS price,
       event.id IS NOT NULL AS event_found,
       event.event_type,
       event.request_ip,
       zeroifnull(gallery.images) AS images,
       gallery.cover_url,
       zeroifnull(history.price_points) AS price_points,
       history.latest_value
FROM classifieds AS listing
LEFT JOIN webhook_events AS event ON event.id = listing.last_webhook_event_id
LEFT JOIN gallery ON gallery.classified_id = listing.id
LEFT JOIN history ON history.classified_id = listing.id
WHERE :listing_id IS NULL OR listing.id = :listing_id
"""


def register_views(snapshot: Snapshot) -> None:
    """Register the snapshot's tables as temp views of the same name in the store's session.

    The event log also exposes `received_day`, its UTC day. Filtering on it enables partition pruning.
    """
    for table in (*STORED_TABLES, REJECTS):
        snapshot.read_with_day(table).createOrReplaceTempView(table.name)


def run_sql(
    snapshot: Snapshot, query: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run SQL with `:name` parameters, which are bound as values and never interpolated into the query."""
    register_views(snapshot)
    return snapshot.store.spark.sql(query, args=dict(parameters or {}))


def fetch_listings(snapshot: Snapshot, ids_df: DataFrame) -> DataFrame:
    """Return the listings whose `id` is in `ids_df`, with `images` sorted by position and `price_points` by time.

    In all three tables, only the buckets containing these ids are read.
    """
    listings = snapshot.lookup(LISTINGS, ids_df)
    parent_keys_df = ids_df.selectExpr("id AS classified_id")
    for array_col, table, sort_col in (
        ("images", IMAGES, "position"),
        ("price_points", PRICE_POINTS, "timestamp"),
    ):
        child_df = snapshot.lookup(table, parent_keys_df)
        sorted_entries = F.sort_array(
            F.collect_list(
                F.struct(sort_col, *child_df.drop("classified_id", sort_col).columns)
            )
        )
        nested_df = child_df.groupBy(F.col("classified_id").alias("id")).agg(
            sorted_entries.alias(array_col)
        )
        listings = listings.join(nested_df, "id", "left").withColumn(
            array_col, F.coalesce(array_col, F.array())
        )
    return listings

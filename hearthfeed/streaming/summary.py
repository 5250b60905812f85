"""Incrementally maintained listing counts and average prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthfeed.history.snapshots import SNAPSHOT_ORDER, select_snapshot_attributes
from hearthfeed.operators.ranking import latest_per_key
from hearthfeed.operators.rows import union_by_name
from hearthfeed.schema.tables import Table, attributes
from hearthfeed.sources.store import Transaction
from hearthfeed.streaming.runner import StreamJob
from hearthfeed.workspace import cached, run_concurrently

_GROUP_ATTRIBUTES = attributes(
    transaction_type="string", department="string", status="string"
)
GROUP_COLUMNS = [column.name for column in _GROUP_ATTRIBUTES]

COUNTED_LISTINGS = Table(
    "counted_listings",
    attributes(
        listing_id="string",
        received_at="timestamp",
        snapshot_id="bigint",
        price="bigint",
    )
    + _GROUP_ATTRIBUTES,
    merge_key=("listing_id",),
)
# The sum is a decimal, so that retracting a price introduces no rounding error.
MARKET_SUMMARY = Table(
    "market_summary",
    _GROUP_ATTRIBUTES
    + attributes(
        classifieds="bigint",
        avg_price="double",
        priced="bigint",
        price_sum="decimal(38, 0)",
    ),
)


def market_summary(snapshots: DataFrame) -> StreamJob:
    """Maintain the count and average price of current listings by transaction type, department and status.

    A changed listing is retracted from its old group and added to its new one, so a batch reads only
    the buckets for its keys. Snapshots older than the counted one are ignored, so input order does not matter.
    """

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        latest = latest_per_key(batch, ["listing_id"], SNAPSHOT_ORDER).selectExpr(
            "listing_id", "struct(*) AS new"
        )
        existing = txn.lookup(COUNTED_LISTINGS, batch)
        joined = latest.join(
            existing.selectExpr("listing_id", "struct(*) AS old"), "listing_id", "left"
        )
        is_newer = "old IS NULL OR (old.received_at, old.snapshot_id) < (new.received_at, new.snapshot_id)"
        with cached(joined.filter(is_newer)) as changes:
            additions = changes.select("new.*")
            retractions = changes.filter("old IS NOT NULL").select("old.*")
            summary = (
                union_by_name(
                    [
                        txn.read(MARKET_SUMMARY),
                        _get_summary_deltas(additions, 1),
                        _get_summary_deltas(retractions, -1),
                    ]
                )
                .groupBy(GROUP_COLUMNS)
                .agg(
                    *(
                        F.sum(column).alias(column)
                        for column in ("classifieds", "priced", "price_sum")
                    )
                )
                .filter("classifieds > 0")
                .withColumn(
                    "avg_price", F.expr("try_divide(double(price_sum), priced)")
                )
            )
            run_concurrently(
                batch.sparkSession,
                lambda: txn.upsert(COUNTED_LISTINGS, additions),
                lambda: txn.replace(MARKET_SUMMARY, summary),
            )

    snapshot_attributes = select_snapshot_attributes(snapshots, "price", *GROUP_COLUMNS)
    return StreamJob(MARKET_SUMMARY.name, snapshot_attributes, process_batch)


def _get_summary_deltas(listings: DataFrame, sign: int) -> DataFrame:
    return listings.selectExpr(
        *GROUP_COLUMNS,
        f"{sign} AS classifieds",
        f"if(price IS NULL, 0, {sign}) AS priced",
        f"{sign} * cast(price AS decimal(20, 0)) AS price_sum",
    )

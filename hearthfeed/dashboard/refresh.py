"""Precompute all dashboard cards so that viewers read a few small tables instead of scanning the store."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthfeed.dashboard import cards
from hearthfeed.functions.times import epoch_hours_since
from hearthfeed.operators.rows import union_by_name
from hearthfeed.schema.listing import PROPERTY_TYPES, TRANSACTION_TYPES
from hearthfeed.schema.tables import EVENTS, LISTINGS, Table, attributes
from hearthfeed.sources.store import Snapshot, Store
from hearthfeed.workspace import run_concurrently, staged

ALL_TYPES = "(all)"
FILTER_COLUMNS = ("transaction_filter", "property_filter")
# (label column, value column) for each card that supports both filters.
_RANKED_CARDS = {
    "listings_by_department": ("department", "classifieds"),
    "avg_price_by_department": ("department", "avg_price"),
    "duplicated_properties_by_domain": ("source_domain", "properties"),
}


def build_all_cards(
    source: Snapshot, aggregates: DataFrame, now: datetime
) -> dict[str, DataFrame]:
    """Build the twelve cards, keyed by name, using the precomputed listing `aggregates`.

    Filterable cards contain rows for every filter combination.
    """
    listings = source.read(LISTINGS)
    events = source.read(EVENTS)
    recent_events = source.read(EVENTS, epoch_hours_since(now - cards.RECENT_WINDOW))
    by_property_filter = _expand_property_filters(aggregates)
    by_both_filters = _expand_both_filters(aggregates)
    filter_combinations = _build_filter_combinations(listings.sparkSession)
    duplicated_properties = cards.duplicated_properties_by_domain(
        _expand_both_filters(listings), filter_combinations
    )
    return {
        "listings_by_type": cards.listings_by_type(
            by_property_filter, by=["property_filter"]
        ),
        "listings_by_department": cards.listings_by_department(
            by_both_filters, by=FILTER_COLUMNS
        ),
        "listings_by_status": cards.listings_by_status(aggregates),
        "avg_price_by_department": cards.department_prices(
            by_both_filters, by=FILTER_COLUMNS
        ).drop("classifieds"),
        "latest_listings": cards.latest_listings(listings),
        "duplicated_properties_by_domain": duplicated_properties,
        "listings_per_property": cards.listings_per_property(listings),
        "latest_properties": cards.latest_properties(listings),
        "events_per_minute": cards.events_per_minute(recent_events, now),
        "parse_validity": cards.parse_validity(events),
        "events_by_type": cards.events_by_type(recent_events, now),
        "latest_events": cards.latest_events(events),
    }


def refresh_dashboard(
    source: Snapshot, dashboard: Store, now: datetime
) -> dict[str, DataFrame]:
    """Atomically overwrite all cards in `dashboard` from a single source snapshot and return the committed tables."""
    txn = dashboard.begin()
    with staged(cards.aggregate_listings(source.read(LISTINGS))) as aggregates:
        card_dfs = build_all_cards(source, aggregates, now)
        tables = {
            Table(name, attributes(**dict(df.dtypes))): df
            for name, df in card_dfs.items()
        }
        run_concurrently(
            dashboard.spark,
            *(partial(txn.replace, table, df) for table, df in tables.items()),
        )
    txn.marks["refreshed"] = {"now": now.isoformat(), "source_version": source.version}
    committed_snapshot = txn.commit()
    return {table.name: committed_snapshot.read(table) for table in tables}


def union_ranked_cards(card_dfs: dict[str, DataFrame]) -> DataFrame:
    """Union the cards that support both filters into a common schema with `rank`, `label` and `value`."""
    return union_by_name(
        card_dfs[name].selectExpr(
            f"'{name}' AS card",
            *FILTER_COLUMNS,
            "rank",
            f"{label_col} AS label",
            f"double({value_col}) AS value",
        )
        for name, (label_col, value_col) in _RANKED_CARDS.items()
    )


def _expand_property_filters(listings: DataFrame) -> DataFrame:
    """Explode each row into one for `ALL_TYPES`, plus one for its property type if that is a filter option."""
    filter_values = F.when(
        F.col("property_type").isin(*PROPERTY_TYPES),
        F.array(F.lit(ALL_TYPES), "property_type"),
    )
    return listings.withColumn(
        "property_filter", F.explode(filter_values.otherwise(F.array(F.lit(ALL_TYPES))))
    )


def _expand_both_filters(listings: DataFrame) -> DataFrame:
    expanded_df = _expand_property_filters(listings).filter(
        F.col("transaction_type").isin(*TRANSACTION_TYPES)
    )
    return expanded_df.withColumnRenamed("transaction_type", "transaction_filter")


def _build_filter_combinations(spark: SparkSession) -> DataFrame:
    transaction_filters = spark.tvf.explode(F.lit(list(TRANSACTION_TYPES))).toDF(
        "transaction_filter"
    )
    return transaction_filters.withColumn(
        "property_filter", F.explode(F.lit([ALL_TYPES, *PROPERTY_TYPES]))
    )

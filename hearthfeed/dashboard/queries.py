"""Predefined dashboard queries over a directory of landed tables.

If `root` is given, a query reads the latest commit of the store at that path instead.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hearthfeed.dashboard import cards
from hearthfeed.dashboard.cards import CardFilter
from hearthfeed.dashboard.refresh import union_ranked_cards, refresh_dashboard
from hearthfeed.defaults import AS_OF
from hearthfeed.functions.times import epoch_hours_since
from hearthfeed.schema.tables import EVENTS, LISTINGS, Table
from hearthfeed.sources.landed import read_table
from hearthfeed.sources.store import Store, open_working_store


def dashboard_refresh(
    spark: SparkSession, sf_dir: str, now: datetime = AS_OF, root: str | None = None
) -> DataFrame:
    """Write all twelve cards and return the three ranked cards for every filter combination."""
    source = (
        Store(spark, root)
        if root
        else open_working_store(spark, sf_dir, [LISTINGS, EVENTS])
    )
    return union_ranked_cards(
        refresh_dashboard(source.snapshot(), open_working_store(spark), now)
    )


def dashboard_filter(
    spark: SparkSession,
    sf_dir: str,
    transaction_type: str = "sale",
    property_type: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Return the listings that match the card filters, for drilling down from a chart."""
    columns = (
        "id",
        "property_id",
        "property_type",
        "location_department",
        "source_domain",
        "transaction_price_current",
    )
    return _read_filtered_listings(
        spark, sf_dir, transaction_type, property_type, root
    ).select(*columns)


def listings_by_type(
    spark: SparkSession,
    sf_dir: str,
    property_type: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Count listings by property type and transaction type."""
    return cards.listings_by_type(
        CardFilter(property_type=property_type).apply(
            _read_source_table(spark, sf_dir, LISTINGS, root)
        )
    )


def listings_by_department(
    spark: SparkSession,
    sf_dir: str,
    transaction_type: str = "sale",
    property_type: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Return the top 20 departments by listing count."""
    return cards.listings_by_department(
        _read_filtered_listings(spark, sf_dir, transaction_type, property_type, root)
    )


def listings_by_status(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Count listings by current status."""
    return cards.listings_by_status(_read_source_table(spark, sf_dir, LISTINGS, root))


def avg_price_by_department(
    spark: SparkSession,
    sf_dir: str,
    transaction_type: str = "sale",
    property_type: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Return the top 20 departments by average asking price."""
    return cards.department_prices(
        _read_filtered_listings(spark, sf_dir, transaction_type, property_type, root)
    ).drop("classifieds")


def latest_listings(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Return the 50 most recently received listings."""
    return cards.latest_listings(_read_source_table(spark, sf_dir, LISTINGS, root))


def duplicated_properties_by_domain(
    spark: SparkSession,
    sf_dir: str,
    transaction_type: str = "sale",
    property_type: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Return the total property count, then the top five portals by properties also listed elsewhere."""
    card_df = cards.duplicated_properties_by_domain(
        _read_filtered_listings(spark, sf_dir, transaction_type, property_type, root)
    )
    return card_df.orderBy("rank").drop("rank")


def listings_per_property(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Return the distribution of listing counts per property."""
    return cards.listings_per_property(
        _read_source_table(spark, sf_dir, LISTINGS, root)
    )


def latest_properties(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Return the 50 most recently updated properties, each aggregated over its listings."""
    return cards.latest_properties(_read_source_table(spark, sf_dir, LISTINGS, root))


def events_per_minute(
    spark: SparkSession, sf_dir: str, now: datetime = AS_OF, root: str | None = None
) -> DataFrame:
    """Count events per minute, starting two hours before `now`."""
    return cards.events_per_minute(_read_recent_events(spark, sf_dir, now, root), now)


def parse_validity(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Count valid and invalid events across the entire event log."""
    return cards.parse_validity(_read_source_table(spark, sf_dir, EVENTS, root))


def events_by_type(
    spark: SparkSession, sf_dir: str, now: datetime = AS_OF, root: str | None = None
) -> DataFrame:
    """Count events per feed, starting two hours before `now`."""
    return cards.events_by_type(_read_recent_events(spark, sf_dir, now, root), now)


def latest_events(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Return the 50 most recent rows of the event log."""
    return cards.latest_events(_read_source_table(spark, sf_dir, EVENTS, root))


def _read_filtered_listings(
    spark: SparkSession,
    sf_dir: str,
    transaction_type: str,
    property_type: str | None,
    root: str | None,
) -> DataFrame:
    if transaction_type is None:
        raise ValueError(
            "this card needs a transaction type, since rents and sale prices don't mix"
        )
    return CardFilter(transaction_type, property_type).apply(
        _read_source_table(spark, sf_dir, LISTINGS, root)
    )


def _read_recent_events(
    spark: SparkSession, sf_dir: str, now: datetime, root: str | None
) -> DataFrame:
    if root:
        return (
            Store(spark, root)
            .snapshot()
            .read(EVENTS, epoch_hours_since(now - cards.RECENT_WINDOW))
        )
    return read_table(spark, sf_dir, EVENTS)


def _read_source_table(
    spark: SparkSession, sf_dir: str, table: Table, root: str | None
) -> DataFrame:
    return (
        Store(spark, root).snapshot().read(table)
        if root
        else read_table(spark, sf_dir, table)
    )

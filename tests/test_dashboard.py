import pytest

from hearthfeed.dashboard import cards, queries
from hearthfeed.dashboard.refresh import (
    build_all_cards,
    union_ranked_cards,
    refresh_dashboard,
)
from hearthfeed.plans.ingest import ingest_deliveries
from hearthfeed.schema.tables import DELIVERIES, EVENTS, LISTINGS
from hearthfeed.sources.landed import read_table
from hearthfeed.sources.store import open_working_store
from hearthfeed.workspace import staged
from tests.support.builders import (
    NOW,
    make_delivery,
    document,
    make_df,
    listing,
    make_uuid,
)
from tests.support.compare import collect_dicts, collect_sorted_tuples


def test_listings_on_same_portal_are_not_counted_as_duplicates(spark):
    df = make_df(
        spark, LISTINGS, [listing(n, property_id=make_uuid(n < 10)) for n in range(12)]
    )
    assert collect_sorted_tuples(cards.duplicated_properties_by_domain(df)) == [
        (0, "(total)", 2)
    ]
    assert [
        row["listings_per_property"]
        for row in collect_dicts(cards.listings_per_property(df))
    ] == ["2", "10"]


@pytest.mark.parametrize(
    "card",
    [
        cards.listings_by_type,
        cards.listings_by_status,
        cards.listings_by_department,
        cards.department_prices,
    ],
)
def test_card_from_aggregates_matches_card_from_listings(spark, awkward_dir, card):
    listings_df = read_table(spark, awkward_dir, LISTINGS)
    assert (
        collect_dicts(card(cards.aggregate_listings(listings_df)))
        == collect_dicts(card(listings_df))
        != []
    )


def test_refresh_builds_four_cards_from_aggregates_only(spark, awkward_dir):
    source = open_working_store(spark, awkward_dir, [LISTINGS, EVENTS]).snapshot()
    with staged(cards.aggregate_listings(source.read(LISTINGS))) as aggregates_df:
        results = build_all_cards(source, aggregates_df, NOW)
        for name in (
            "listings_by_type",
            "listings_by_status",
            "listings_by_department",
            "avg_price_by_department",
        ):
            assert set(results[name].inputFiles()) == set(aggregates_df.inputFiles())


def test_price_card_requires_transaction_type(spark, awkward_dir):
    with pytest.raises(ValueError):
        queries.avg_price_by_department(spark, awkward_dir, transaction_type=None)


def test_filtered_card_reads_newly_ingested_data(spark, store):
    deliveries = [
        make_delivery(1, document(1, price=100)),
        make_delivery(2, document(2, {"property.type": "land"})),
    ]
    ingest_deliveries(store, make_df(spark, DELIVERIES, deliveries))
    assert collect_sorted_tuples(
        queries.avg_price_by_department(spark, "", "sale", "house", root=store.root)
    ) == [("44", 100.0)]
    assert collect_sorted_tuples(
        queries.parse_validity(spark, "", root=store.root)
    ) == [("valid", 2)]


def test_refresh_overwrites_all_cards_and_matches_filtered_queries(
    spark, store, awkward_dir
):
    refresh_dashboard(open_working_store(spark).snapshot(), store, NOW)
    card_dfs = refresh_dashboard(
        open_working_store(spark, awkward_dir, [LISTINGS, EVENTS]).snapshot(),
        store,
        NOW,
    )
    assert len(card_dfs) == 12 and all(
        len(layout.parts) == 1 for layout in store.snapshot().layouts.values()
    )

    filtered_df = (
        union_ranked_cards(card_dfs)
        .filter("transaction_filter = 'rent' AND property_filter = 'house'")
        .orderBy("rank")
    )
    for card in (
        queries.listings_by_department,
        queries.avg_price_by_department,
        queries.duplicated_properties_by_domain,
    ):
        refreshed = [
            (row["label"], row["value"])
            for row in collect_dicts(
                filtered_df.filter(filtered_df.card == card.__name__)
            )
        ]
        assert refreshed == [
            tuple(row.values())
            for row in collect_dicts(card(spark, awkward_dir, "rent", "house"))
        ]
    houses_df = (
        card_dfs["listings_by_type"]
        .filter("property_filter = 'house'")
        .drop("property_filter")
    )
    assert collect_sorted_tuples(houses_df) == collect_sorted_tuples(
        queries.listings_by_type(spark, awkward_dir, "house")
    )

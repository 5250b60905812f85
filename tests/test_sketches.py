"""Check that approximate aggregations match exact results within their error bounds."""

from collections import Counter, defaultdict
from datetime import timedelta

from hearthfeed.schema.tables import LISTINGS, SNAPSHOTS
from hearthfeed.sketches import estimates, queries
from tests.support.compare import read_landed_rows, collect_dicts, collect_sorted_tuples
from tests.support.expected import grouped
from tests.support.sequential import deduplicate_snapshots, lookup, to_millis


def assert_quantiles(actual, values, quantiles, tolerance):
    row_count, *approx_quantiles = actual
    assert row_count == len(values) and approx_quantiles == sorted(approx_quantiles)
    for estimate, quantile in zip(approx_quantiles, quantiles, strict=True):
        assert estimate in values
        assert (
            sum(value < estimate for value in values)
            <= (quantile + tolerance) * row_count
        )
        assert (
            sum(value <= estimate for value in values)
            >= (quantile - tolerance) * row_count
        )


def test_distinct_counts_per_day_and_week(spark, data_dir):
    ids_by_period = defaultdict(lambda: (set(), set()))
    for row in read_landed_rows(data_dir, SNAPSHOTS):
        day = row["received_at"].date()
        for period in (("day", day), ("week", day - timedelta(day.weekday()))):
            for ids, key in zip(
                ids_by_period[period],
                (row["listing_id"], row["listing"]["propertyId"]),
                strict=True,
            ):
                ids.update([key.lower()] if key else [])

    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(
            queries.approx_distinct_properties(spark, data_dir)
        )
    }
    assert actual.keys() == ids_by_period.keys()
    for period, counts in actual.items():
        assert all(
            abs(count - len(ids)) <= max(2, 0.05 * len(ids))
            for count, ids in zip(counts, ids_by_period[period], strict=True)
        )


def test_price_quantiles(spark, data_dir):
    listings_by_market = grouped(
        read_landed_rows(data_dir, LISTINGS),
        "transaction_type",
        "property_type",
        "location_department",
    )
    actual = {
        row[:3]: row[3:]
        for row in collect_sorted_tuples(
            queries.approx_price_quantiles(spark, data_dir)
        )
    }
    assert actual.keys() == listings_by_market.keys()
    for market, rows in listings_by_market.items():
        assert_quantiles(
            actual[market],
            [row["transaction_price_current"] for row in rows],
            (0.1, 0.5, 0.9),
            0.01,
        )


def test_lag_quantiles(spark, data_dir):
    lags = defaultdict(list)
    for row in deduplicate_snapshots(read_landed_rows(data_dir, SNAPSHOTS)):
        if last_seen_at := lookup(row["listing"], "meta", "lastSeenAt"):
            domain = lookup(row["listing"], "source", "domain")
            lag_ms = (
                to_millis(row["received_at"]) - to_millis(last_seen_at)
            ) // timedelta(milliseconds=1)
            lags[
                row["received_at"].date(), "(unknown)" if domain is None else domain
            ].append(lag_ms)

    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(queries.approx_feed_lag(spark, data_dir))
    }
    assert actual.keys() == lags.keys()
    for group, values in lags.items():
        assert_quantiles(actual[group], values, (0.5, 0.95, 0.99), 0.005)


def assert_heavy_hitters(actual, exact_counts):
    total = exact_counts.total()
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * total
    } <= actual.keys()
    assert all(
        exact_counts[key] >= 0.004 * total
        and abs(estimate - exact_counts[key]) <= 0.001 * total
        for key, estimate in actual.items()
    )


def test_frequent_listings(spark, data_dir):
    exact_counts = Counter(
        row["listing_id"].lower() for row in read_landed_rows(data_dir, SNAPSHOTS)
    )
    assert_heavy_hitters(
        dict(collect_sorted_tuples(queries.approx_busiest_listings(spark, data_dir))),
        exact_counts,
    )


def test_frequent_listings_when_cardinality_exceeds_sketch_capacity(spark):
    listing_id_expr = """CASE WHEN id % 200 = 0 THEN 'A' WHEN id % 260 = 1 THEN 'b' WHEN id % 10 = 3 THEN 'c'
                         ELSE hex(-id) END"""
    snapshots_df = spark.range(200_000).selectExpr(
        "id AS snapshot_id", "now() AS received_at", f"{listing_id_expr} AS listing_id"
    )
    actual = dict(collect_sorted_tuples(estimates.find_frequent_listings(snapshots_df)))
    assert actual.keys() == {"a", "c"}
    assert_heavy_hitters(
        actual,
        Counter(
            row["listing_id"].lower()
            for row in collect_dicts(snapshots_df.select("listing_id"))
        ),
    )

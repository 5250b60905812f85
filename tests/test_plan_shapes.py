"""Tests for physical plan properties that matter at scale but are not apparent on small datasets."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hearthfeed.catalog import discover_queries
from hearthfeed.history.prices import accumulate_price_history
from hearthfeed.ingest.admission import Gate
from hearthfeed.ingest.bodies import apply_to_parsed_bodies
from hearthfeed.ingest.classify import classify
from hearthfeed.ingest.merge import winners
from hearthfeed.ingest.versions import extract_event_versions
from hearthfeed.matching.publishers import find_firm_networks
from hearthfeed.models.price import PriceModel, prepare_priced_listings
from hearthfeed.operators.skew import join_skewed
from hearthfeed.retention.rules import (
    RetentionPolicy,
    filter_children_by_listings,
    evaluate_listing_retention,
)
from hearthfeed.schema.tables import (
    DELIVERIES,
    EVENTS,
    IMAGES,
    LISTINGS,
    PRICE_POINTS,
    SNAPSHOTS,
)
from hearthfeed.sources.landed import read_table
from hearthfeed.sources.store import open_working_store
from tests.support.builders import (
    NOW,
    at,
    make_delivery,
    document,
    make_event,
    export,
    make_df,
    image,
    land,
    listing,
    snapshot,
    make_uuid,
)
from tests.support.compare import collect_sorted_tuples
from tests.support.plans import plans_run, get_shuffled_columns

QUERIES = discover_queries()
PAYLOAD_COLUMNS = {"body", "payload", "document", "walk", "places"}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def ordinary_dir(tmp_path_factory):
    """Write deliveries covering every outcome, with some duplicates, all within Spark's parser limits."""
    deliveries = [
        make_delivery(1, document(1)),
        export(2, [document(2)]),
        make_delivery(3, "{"),
        make_delivery(4, ""),
        make_delivery(5, [1]),
    ]
    large_export = export(
        6,
        [
            document(number, {"title": "[[[", "description": "x" * 50 * number})
            for number in range(1000)
        ],
    )
    deliveries.append(large_export | {"body": large_export["body"][: 2**21]})
    return land(
        tmp_path_factory.mktemp("ordinary"),
        {DELIVERIES: deliveries + deliveries[:2], EVENTS: [make_event(1)]},
    )


def test_bodies_are_parsed_once_in_jvm_and_deduplicated_before_shuffle(
    large, ordinary_dir
):
    def execute_and_get_plan(parsed_df):
        latest_df = winners(extract_event_versions(classify(parsed_df)))
        latest_df.write.format("noop").mode("append").save()
        return get_executed_plan(latest_df)

    (plan,) = apply_to_parsed_bodies(
        Gate().admit(read_table(large, ordinary_dir, DELIVERIES)), execute_and_get_plan
    )
    assert (
        plan.count("parseJson(concat(")
        == plan.count("sha2(")
        == plan.count("Exchange")
        == 1
    )
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)
    assert not re.search("Python|Arrow", plan)


@pytest.mark.parametrize(
    "name", ["json_parse_classify", "ingest_notifications", "payload_schema_drift"]
)
def test_jobs_avoid_python_workers_for_bodies_within_parser_limits(
    large, ordinary_dir, name
):
    with plans_run(large) as plans:
        assert QUERIES[name](large, ordinary_dir).count() > 0
    assert any("parseJson(concat(" in plan for plan in plans)
    assert not any(re.search("Python|InArrow|Pandas", plan) for plan in plans)


@pytest.mark.parametrize(
    ("name", "shuffles"), [("event_log_append", 1), ("payload_schema_drift", 0)]
)
def test_bodies_are_shuffled_only_for_event_log_writes(
    large, ordinary_dir, name, shuffles
):
    with plans_run(large) as plans:
        QUERIES[name](large, ordinary_dir)
    payload_shuffles = [
        columns
        for plan in plans
        for columns in get_shuffled_columns(plan)
        if columns & PAYLOAD_COLUMNS
    ]
    # A completed adaptive query prints both its initial and final plans, so each shuffle appears twice.
    assert len(payload_shuffles) == 2 * shuffles


@pytest.mark.parametrize("name", ["raw_to_avg_price", "upsert_failures"])
def test_child_columns_are_not_shuffled_unless_written(large, ordinary_dir, name):
    with plans_run(large) as plans:
        QUERIES[name](large, ordinary_dir)
    shuffled_columns = set().union(
        *(columns for plan in plans for columns in get_shuffled_columns(plan))
    )
    assert "arrival" in shuffled_columns and not shuffled_columns & {
        "images",
        "price_points",
    }


@pytest.mark.parametrize(
    ("name", "pushed", "read"),
    [
        (
            "events_per_minute",
            "GreaterThan(received_at",
            "struct<received_at:timestamp>",
        ),
        (
            "listings_by_department",
            "EqualTo(transaction_type,sale)",
            "struct<location_department:string,transaction_type:string>",
        ),
        (
            "approx_feed_lag",
            "IsNotNull(listing.meta.lastSeenAt)",
            "listing:struct<meta:struct<lastSeenAt:timestamp>,source:struct<domain:string>>>",
        ),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    large, sample_dir, name, pushed, read
):
    plan = get_executed_plan(QUERIES[name](large, sample_dir))
    assert pushed in plan and read in plan


def test_retention_row_limit_does_not_shuffle_listings(large, sample_dir):
    retention_result = evaluate_listing_retention(
        read_table(large, sample_dir, LISTINGS), NOW, RetentionPolicy(max_listings=100)
    )
    assert "Exchange" not in get_executed_plan(retention_result.survivors)


@pytest.mark.parametrize(
    "name",
    [
        "daily_inventory",
        "retention_what_if",
        "monthly_asking_prices",
        "nearby_comparables",
        "domain_overlap",
    ],
)
def test_queries_avoid_cartesian_and_nested_loop_joins(large, sample_dir, name):
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin",
        get_executed_plan(QUERIES[name](large, sample_dir)),
    )


@pytest.fixture(scope="module")
def unaided(spark):
    """Return a session with automatic broadcast joins and adaptive execution disabled so neither can mask skew."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 16)
    # Read each file in its own task so that scan partitions reflect how the write was partitioned.
    session.conf.set("spark.sql.files.openCostInBytes", "1g")
    return session


@pytest.fixture(scope="module")
def hot_dir(tmp_path_factory):
    """Write skewed data: a third of the listings share a city and phone, and one listing has a third of the images."""
    skewed_keys = {number: number if number % 3 else 0 for number in range(1500)}
    skewed_columns = (
        "location_department",
        "location_city_insee_code",
        "publisher_phone",
    )
    listings = [
        listing(
            number,
            publisher_siren=str(number),
            property_area=50.0,
            **dict.fromkeys(skewed_columns, str(key))
        )
        for number, key in skewed_keys.items()
    ]
    images = [
        image(number, number, classified_id=make_uuid(key))
        for number, key in skewed_keys.items()
    ]
    return land(tmp_path_factory.mktemp("hot"), {LISTINGS: listings, IMAGES: images})


def assert_hot_key_distributed(df, column, hot_key):
    """Assert that every output partition holds fewer than half of the hot key's 500 rows."""
    rows = df.withColumn("task", F.spark_partition_id()).collect()
    partition_counts = Counter(row.task for row in rows if row[column] == hot_key)
    assert partition_counts.total() == 500 and max(partition_counts.values()) < 250


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(unaided, how):
    skewed_df = unaided.range(1500).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 300 WHEN 1 THEN id END AS key"
    )
    lookup_df = unaided.range(900).selectExpr("int(id % 600) AS key", "id AS found")
    joined_df = join_skewed(skewed_df, lookup_df, ["key"], how, spread_by=["id"])
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        skewed_df.join(lookup_df, "key", how)
    )
    assert_hot_key_distributed(joined_df, "key", None if how == "left_anti" else 300)


def test_skewed_child_rows_are_distributed_across_partitions(unaided, hot_dir):
    txn = open_working_store(unaided, hot_dir, [LISTINGS, IMAGES]).begin()
    assert_hot_key_distributed(
        filter_children_by_listings(txn.read(IMAGES), txn.read(LISTINGS)),
        "classified_id",
        make_uuid(0),
    )
    txn.upsert(IMAGES, txn.read(IMAGES).where("position = 1"))
    assert_hot_key_distributed(txn.read(IMAGES), "classified_id", make_uuid(0))


def test_skewed_price_points_are_distributed_across_partitions(unaided):
    price_points = [
        {
            "classified_id": make_uuid(n if n % 3 else 0),
            "timestamp": at(seconds=n),
            "value": n,
        }
        for n in range(1500)
    ]
    empty_history_snapshots = [
        snapshot(n, NOW, document(n, {"transaction.price.history": []}))
        for n in range(20)
    ]
    history_df = accumulate_price_history(
        make_df(unaided, PRICE_POINTS, price_points),
        make_df(unaided, SNAPSHOTS, empty_history_snapshots),
    )
    assert_hot_key_distributed(history_df, "classified_id", make_uuid(0))


def test_large_firm_network_is_distributed_across_partitions(unaided, hot_dir):
    assert_hot_key_distributed(
        find_firm_networks(read_table(unaided, hot_dir, LISTINGS)), "network_id", "0"
    )


def test_predictions_for_skewed_city_are_distributed_across_partitions(
    spark, unaided, hot_dir, tmp_path
):
    PriceModel.train(
        prepare_priced_listings(read_table(spark, hot_dir, LISTINGS)), str(tmp_path)
    )
    predictions_df = PriceModel.load(unaided, str(tmp_path)).predict(
        prepare_priced_listings(read_table(unaided, hot_dir, LISTINGS))
    )
    assert_hot_key_distributed(predictions_df, "location_city_insee_code", "0")

"""Tests for ingesting deliveries into the store. All bodies are synthetic, and some are deliberately malformed."""

import json
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from hearthfeed.functions.addresses import AddressRule
from hearthfeed.functions.validation import NO_ERRORS_SQL
from hearthfeed.ingest.admission import MAX_BODY_BYTES, Gate
from hearthfeed.ingest.batches import iter_delivery_batches
from hearthfeed.ingest.bodies import (
    SideOutput,
    apply_to_parsed_bodies,
    map_reduce_parsed_bodies,
)
from hearthfeed.ingest.classify import classify
from hearthfeed.ingest.feeds import NOTIFICATIONS, Feed
from hearthfeed.ingest.merge import LISTING_TABLES
from hearthfeed.ingest.value_rules import between, find_rule_violations
from hearthfeed.operators.rows import with_column_once
from hearthfeed.plans import ingest as jobs
from hearthfeed.plans.ingest import (
    backfill_snapshots,
    build_export_report,
    ingest_deliveries,
    log_deliveries,
)
from hearthfeed.plans.retention import enforce_payload_budget
from hearthfeed.retention.rules import RetentionPolicy
from hearthfeed.schema.listing import PROPERTY_TYPES
from hearthfeed.schema.tables import (
    DELIVERIES,
    EVENTS,
    IMAGES,
    LISTINGS,
    PRICE_POINTS,
    REJECTS,
    SNAPSHOTS,
    STORED_TABLES,
)
from hearthfeed.sources.landed import read_table
from hearthfeed.sources.store import Store
from tests.support import expected, sequential
from tests.support.builders import (
    ABSENT,
    EXPORT,
    at,
    make_delivery,
    document,
    export,
    make_df,
    image,
    land,
    snapshot,
    make_uuid,
)
from tests.support.compare import (
    assert_same_rows,
    read_landed_rows,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.support.plans import plans_run

STALE_CHANGES = {
    "meta.lastModifiedAt": "2020-01-01T00:00:00Z",
    "media": ABSENT,
    "transaction.price.history": [],
}
SCENARIO_DELIVERIES = [
    make_delivery(
        1,
        document(1, {"type": "created", "title": "First"}),
        received_at=at(microseconds=1999),
    ),
    make_delivery(2, {"id": make_uuid(2), "type": "created"}),
    make_delivery(3, '{"id":'),
    make_delivery(4, " \t\n"),
    make_delivery(5, "null"),
    export(6, [document(6, {"type": "created"})]),
    export(6, [document(6, {"type": "created"})], delivery_id=make_uuid(5007)),
    export(8, [document(8), {}]),
    export(9, []),
    make_delivery(10, document(10, {"title": "Before"})),
    make_delivery(11, document(10, STALE_CHANGES, price=190_000)),
    export(
        12,
        [
            document(12, price=1),
            document(12, {"id": make_uuid(12).upper()}, price=2),
            document(12, price=3e9),
        ],
    ),
    make_delivery(13, document(13), feed="unheard-of"),
]


@pytest.fixture(scope="module")
def story(spark, tmp_path_factory):
    """Return each table's rows after ingesting `SCENARIO_DELIVERIES` with every input row duplicated."""
    store = Store(spark, str(tmp_path_factory.mktemp("story")))
    state = ingest_deliveries(
        store,
        make_df(spark, DELIVERIES, SCENARIO_DELIVERIES * 2),
        provider="test-sender",
    )
    return {
        table: collect_dicts(state.read(table)) for table in (*STORED_TABLES, REJECTS)
    }


def filter_rows(rows, **values):
    return [row for row in rows if values.items() <= row.items()]


def test_valid_notification_is_logged_and_flattened_with_child_rows(story):
    (event,) = filter_rows(
        story[EVENTS], id=make_uuid(5001), error=None, received_at=at(microseconds=1999)
    )
    assert json.loads(event["payload"]) == json.loads(SCENARIO_DELIVERIES[0]["body"])
    lineage = {
        "last_webhook_event_id": make_uuid(5001),
        "last_received_at": at(milliseconds=1),
        "provider": "test-sender",
    }
    assert filter_rows(
        story[LISTINGS],
        id=make_uuid(1),
        notification_type="created",
        title="First",
        property_area=80.5,
        **lineage,
    )
    assert len(filter_rows(story[IMAGES], classified_id=make_uuid(1), position=1)) == 1
    assert (
        len(filter_rows(story[PRICE_POINTS], classified_id=make_uuid(1), value=210_000))
        == 1
    )


def test_incomplete_listing_is_logged_with_payload_but_not_upserted(story):
    (event,) = filter_rows(story[EVENTS], id=make_uuid(5002))
    assert event["error"].startswith("schema_invalid: $.propertyId is missing")
    assert event["payload"] == f'{{"id": "{make_uuid(2)}", "type": "created"}}'
    assert not filter_rows(story[LISTINGS], id=make_uuid(2))


def test_malformed_blank_and_null_bodies_are_logged_with_hash_and_no_payload(story):
    errors = [
        "invalid_json: the body is not exactly one JSON value",
        "invalid_json: empty body",
        "schema_invalid: $ is invalid",
    ]
    for delivery, error in zip(SCENARIO_DELIVERIES[2:5], errors, strict=True):
        assert filter_rows(
            story[EVENTS],
            body_sha256=sequential.sha256(delivery["body"]),
            payload=None,
            error=error,
        )


def test_events_are_deduplicated_by_delivery_id_not_body(story):
    assert sorted(row["id"] for row in story[EVENTS]) == [
        make_uuid(5000 + number) for number in range(1, 13)
    ]
    assert filter_rows(
        story[LISTINGS],
        id=make_uuid(6),
        last_webhook_event_id=make_uuid(5007),
        notification_type=None,
    )


def test_invalid_item_fails_whole_export_and_empty_export_is_valid(story):
    assert filter_rows(story[EVENTS], id=make_uuid(5008))[0]["error"].startswith(
        "schema_invalid: $.items[1].id is missing"
    )
    assert not filter_rows(story[LISTINGS], id=make_uuid(8))
    assert filter_rows(story[EVENTS], id=make_uuid(5009), error=None)


def test_latest_delivery_overwrites_listing_and_child_rows_even_if_stale(story):
    assert filter_rows(
        story[LISTINGS], id=make_uuid(10), title=None, transaction_price_current=190_000
    )
    assert not filter_rows(
        story[IMAGES] + story[PRICE_POINTS], classified_id=make_uuid(10)
    )


def test_upsert_failure_rejects_only_that_item_and_keeps_previous_version(story):
    assert filter_rows(story[EVENTS], id=make_uuid(5012), error=None)
    assert filter_rows(story[LISTINGS], id=make_uuid(12), transaction_price_current=2)
    assert [
        (row["delivery_id"], row["item_pos"], row["reason"]) for row in story[REJECTS]
    ] == [(make_uuid(5012), 2, "integer_range")]


def test_ingest_matches_sequential_reference_regardless_of_batching_and_replays(
    spark, tmp_path, data_dir
):
    deliveries = read_landed_rows(data_dir, DELIVERIES)
    Random(3).shuffle(deliveries)
    store = Store.from_landed(spark, str(tmp_path), data_dir, STORED_TABLES)
    for batch in (deliveries[::2], deliveries[1::2] + deliveries[::4]):
        state = ingest_deliveries(store, make_df(spark, DELIVERIES, batch))

    expected_rows = expected.stored(data_dir).ingest(expected.admitted(data_dir)).rows()
    for table in STORED_TABLES:
        assert_same_rows(state.read(table).drop("error"), expected_rows[table.name])
    assert state.read(REJECTS).count() == len(list(expected.upsert_failures(data_dir)))


@pytest.mark.parametrize(
    ("rule", "admitted"),
    [
        (None, [1, 2, 3, 4]),
        ("127.0.0.1", [1, 2]),
        ("127.0.0.0/8", [1, 2]),
        ("10.0.0.0/8", [2]),
        ("::/0", [4]),
    ],
)
def test_ip_allowlist_matches_client_or_socket_address(spark, rule, admitted):
    addresses = [
        ("127.0.0.1", "::ffff:127.0.0.1"),
        ("10.4.5.6", "::ffff:127.0.0.1"),
        (None, ""),
        ("::1", None),
    ]
    deliveries = [
        make_delivery(n, "", request_ip=client_ip, remote_ip=socket_ip)
        for n, (client_ip, socket_ip) in enumerate(addresses, 1)
    ]
    admission_filter = Gate(address_rule=rule and AddressRule.parse(rule))
    assert [
        seq
        for (seq,) in collect_sorted_tuples(
            admission_filter.admit(make_df(spark, DELIVERIES, deliveries)), "seq"
        )
    ] == admitted


def test_body_size_limit_is_inclusive_and_measured_in_bytes(spark):
    max_body = "é" * (MAX_BODY_BYTES // 2)
    deliveries_df = make_df(
        spark,
        DELIVERIES,
        [
            make_delivery(1, max_body),
            make_delivery(2, max_body + " "),
            make_delivery(3, max_body + " ", feed="other"),
        ],
    )
    assert collect_sorted_tuples(Gate().judge(deliveries_df), "seq", "reason") == [
        (1, None),
        (2, "too_large"),
        (3, "too_large"),
    ]


def test_feed_supports_custom_validator(spark, store):
    def validate_is_true(column_name):
        errors_sql = "array(named_struct('path', '$', 'problem', 'untrue'))"
        return F.expr(f"if(to_json({column_name}) = 'true', array(), {errors_sql})")

    deliveries_df = make_df(
        spark,
        DELIVERIES,
        [
            make_delivery(1, "true", "ping"),
            make_delivery(2, "false", "ping"),
            make_delivery(3, document()),
        ],
    )
    events_df = log_deliveries(
        store, deliveries_df, Gate((NOTIFICATIONS, Feed("ping", validate_is_true)))
    ).read(EVENTS)
    assert [error for _, error in collect_sorted_tuples(events_df, "id", "error")] == [
        None,
        "schema_invalid: $ is untrue",
        None,
    ]
    with pytest.raises(ValueError):
        Gate((NOTIFICATIONS, NOTIFICATIONS))


def test_value_rules_report_expected_and_received_values(spark):
    changes = {
        "property.type": "castle",
        "location.latitude": 91.5,
        "media.images": [image(1, 0), image(2, 1, averageHash="f")],
    }
    deliveries = [
        make_delivery(1, document(1)),
        export(2, [document(2), document(3, changes)]),
    ]
    events_df = map_reduce_parsed_bodies(
        make_df(spark, DELIVERIES, [*deliveries, make_delivery(4, ""), export(5, [])]),
        classify,
    )
    assert collect_sorted_tuples(
        find_rule_violations(events_df), "item_pos", "path", "code", "received"
    ) == [
        (None, "$", "invalid_json", "invalid_json: empty body"),
        (1, "$.location.latitude", "out_of_range", "91.5"),
        (1, "$.media.images[1].averageHash", "bad_format", "f"),
        (1, "$.property.type", "unknown_value", "castle"),
    ]
    custom_violations_df = find_rule_violations(
        events_df.filter("error IS NULL"), [between("property.area", 100, 200)]
    )
    assert collect_sorted_tuples(custom_violations_df, "listing_id", "expected") == [
        (make_uuid(number), "100 to 200") for number in (1, 2, 3)
    ]


def test_reports_all_export_schema_errors_and_applies_value_rules_to_valid_items(spark):
    items = [
        document(1, {"status": ABSENT}),
        document(2, {"property.type": "castle"}),
        document(3, {"media.images": [image(1, "first"), image(2, 1.5)]}),
        7,
    ]
    deliveries = [
        export(1, items),
        export(2, {}),
        make_delivery(3, "null"),
        make_delivery(4, {"items": []}, EXPORT),
    ]
    violations_df = find_rule_violations(
        map_reduce_parsed_bodies(make_df(spark, DELIVERIES, deliveries), classify)
    )
    assert [row[1:] for row in collect_sorted_tuples(violations_df)] == [
        (0, make_uuid(1), "$.status", "missing", "an object", None),
        (
            1,
            make_uuid(2),
            "$.property.type",
            "unknown_value",
            f"one of {', '.join(PROPERTY_TYPES)}",
            "castle",
        ),
        (
            2,
            make_uuid(3),
            "$.media.images[0].position",
            "invalid",
            "a whole number",
            '"first"',
        ),
        (
            2,
            make_uuid(3),
            "$.media.images[1].position",
            "invalid",
            "a whole number",
            "1.5",
        ),
        (3, None, "$", "invalid", "an object", "7"),
        (None, None, "$.items", "invalid", "an array", "{}"),
        (0, None, "$", "invalid", "an object", "null"),
        (None, None, "$.exportId", "missing", "a string", None),
    ]


def test_bodies_exceeding_spark_parser_limits_are_valid_and_retain_payload(
    spark, store
):
    nested_json = "[" * 100_000 + "]" * 100_000
    fields = [
        f'"z": {"[" * 999}{"]" * 999}',
        f'"z": 0.{"5" * 1200}',
        f'"{"z" * 60_000}": 1',
        f'"z": {nested_json}',
    ]
    bodies = [
        f"{json.dumps(document(n))[:-1]}, {field}}}"
        for n, field in enumerate([*fields, f'"z": {nested_json}]'])
    ]
    state = ingest_deliveries(
        store,
        make_df(
            spark, DELIVERIES, [make_delivery(*args) for args in enumerate(bodies)]
        ),
    )
    assert collect_sorted_tuples(state.read(LISTINGS), "id") == [
        (make_uuid(number),) for number in range(4)
    ]
    fields[1] = '"z": 0.5555555555555556'
    assert [
        row[1:]
        for row in collect_sorted_tuples(state.read(EVENTS), "id", "error", "payload")
    ] == [
        *(
            (None, f"{sequential.printed(document(n))[:-1]}, {field}}}")
            for n, field in enumerate(fields)
        ),
        ("invalid_json: the body is not exactly one JSON value", None),
    ]


def test_bodies_exceeding_parser_limits_use_second_batch_and_preserve_arrival_order(
    spark, store
):
    def make_listing_delivery(seq, listing_number, extra_json=""):
        return make_delivery(
            seq, f"{json.dumps(document(listing_number, price=seq))[:-1]}{extra_json}}}"
        )

    nested_field = f', "z": {"[" * 2000}{"]" * 2000}'
    deliveries_df = make_df(
        spark,
        DELIVERIES,
        [
            make_listing_delivery(1, 1),
            make_listing_delivery(2, 1, nested_field),
            make_listing_delivery(3, 2, nested_field),
            make_listing_delivery(4, 2),
        ],
    )
    assert apply_to_parsed_bodies(
        deliveries_df, lambda parsed_df: collect_sorted_tuples(parsed_df, "seq")
    ) == [[(1,), (4,)], [(2,), (3,)]]
    assert collect_sorted_tuples(
        ingest_deliveries(store, deliveries_df).read(LISTINGS),
        "transaction_price_current",
    ) == [(2,), (4,)]
    # When every body exceeds the parser limits, the stage that counts them outputs no rows.
    fallback_only_df = map_reduce_parsed_bodies(
        deliveries_df.filter("seq = 2"),
        lambda parsed_df: parsed_df.select("seq"),
        lambda mapped_df: mapped_df.distinct(),
    )
    assert collect_sorted_tuples(fallback_only_df) == [(2,)]


def test_side_output_second_pass_recomputes_few_extra_rows(spark):
    udf_calls = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def is_rare(number):
        udf_calls.add(1)
        return number % 250 == 0

    df = spark.range(5001).withColumn("received_at", F.timestamp_seconds("id"))
    side_output = SideOutput(with_column_once(df, "is_rare", is_rare("id")), "is_rare")
    assert side_output.ordinary().count() == 4980 and udf_calls.value == 5001
    assert collect_sorted_tuples(side_output.rare(), "id") == [
        (number,) for number in range(0, 5001, 250)
    ]
    assert udf_calls.value - 5001 < 30


def test_double_overflow_is_stored_as_null_regardless_of_body_size(spark, store):
    overflow_prefix = f'[1e999, -1.5E+0400 ,"Infinity", 1{"0" * 400}, "3e456,", 1e300'
    nested_json = "[" * 2000 + "]" * 2000
    bodies = [f"{overflow_prefix}]", f"{overflow_prefix}, {nested_json}]", "1e999"]
    events_df = log_deliveries(
        store,
        make_df(
            spark, DELIVERIES, [make_delivery(*args) for args in enumerate(bodies)]
        ),
    ).read(EVENTS)
    expected_prefix = f'[null, null, "Infinity", null, "3e456,", 1{"0" * 300}'
    assert [
        payload for _, payload in collect_sorted_tuples(events_df, "id", "payload")
    ] == [f"{expected_prefix}]", f"{expected_prefix}, {nested_json}]", None]


def test_event_log_and_landed_bodies_are_scanned_once_across_batches(large, tmp_path):
    deliveries = [
        make_delivery(n, f"[{n}]", received_at=at(minutes=n)) for n in range(180)
    ]
    existing_events = [
        {"id": row["delivery_id"], "received_at": at(days=-9), "body_sha256": ""}
        for row in deliveries[::9]
    ]
    landed_dir = land(
        tmp_path / "landed",
        {DELIVERIES: deliveries + deliveries[:20], EVENTS: existing_events},
    )
    store = Store.from_landed(large, str(tmp_path / "store"), landed_dir, [EVENTS])
    with plans_run(large) as plans:
        state = log_deliveries(
            store, read_table(large, landed_dir, DELIVERIES), batch_rows=20
        )
    assert sum("parseJson(concat(" in plan for plan in plans) == 10
    assert sum("landed/webhook_events.parquet" in plan for plan in plans) == 1
    assert (
        sum("landed/deliveries.parquet" in plan and "body" in plan for plan in plans)
        == 1
    )
    assert collect_sorted_tuples(state.read(EVENTS), "id", "payload") == [
        (row["delivery_id"], row["body"] if n % 9 else None)
        for n, row in enumerate(deliveries)
    ]


def test_skewed_hour_is_split_across_batches_and_duplicates_are_colocated(spark, store):
    deliveries = [
        make_delivery(n, "", received_at=at(hours=n % 3 if n < 100 else 1))
        for n in range(1000)
    ]
    backlog = iter_delivery_batches(
        make_df(spark, DELIVERIES, deliveries * 2),
        Gate(),
        store.snapshot(),
        batch_rows=500,
    )
    batches = [collect_sorted_tuples(batch, "received_at", "seq") for batch in backlog]
    assert len(batches) == 4 and all(200 < len(batch) < 300 for batch in batches)
    assert all(earlier[-1][0] <= later[0][0] for earlier, later in pairwise(batches))
    assert sorted(seq for batch in batches for _, seq in batch) == list(range(1000))


def test_replaying_logged_deliveries_skips_parsing(spark, store):
    deliveries_df = make_df(
        spark,
        DELIVERIES,
        [make_delivery(number, document(number)) for number in (1, 2, 2)],
    )
    log_deliveries(store, deliveries_df)
    failing_feed = Feed(
        NOTIFICATIONS.name,
        lambda column_name: F.expr(
            f"nvl(raise_error(to_json({column_name})), {NO_ERRORS_SQL})"
        ),
    )
    assert (
        log_deliveries(store, deliveries_df, Gate((failing_feed,))).read(EVENTS).count()
        == 2
    )


def test_large_batch_partitions_are_balanced_and_a_multiple_of_core_count(spark, store):
    num_cores = spark.sparkContext.defaultParallelism
    ids_df = spark.range(50_000 * (num_cores + 1)).selectExpr(
        "string(id) AS delivery_id"
    )
    deliveries_df = ids_df.crossJoin(
        F.broadcast(
            make_df(spark, DELIVERIES, [make_delivery(1, "{}")]).drop("delivery_id")
        )
    )
    (batch_df,) = iter_delivery_batches(deliveries_df, Gate(), store.snapshot())
    partition_sizes = [
        size for _, size in batch_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        len(partition_sizes) == 2 * num_cores
        and sum(partition_sizes) == ids_df.count()
        and max(partition_sizes) < 1.1 * min(partition_sizes)
    )


def test_backlog_is_ingested_in_batches_and_export_receipts_persist_after_payload_purge(
    spark, store
):
    deliveries = [
        export(n, [document(1, price=n), document(n)], received_at=at(hours=30 * n))
        for n in (2, 3)
    ]
    state = ingest_deliveries(
        store, make_df(spark, DELIVERIES, deliveries * 2), batch_rows=2
    )
    write_counts = [
        len(store.folder(table.name).names("write=")) for table in (EVENTS, LISTINGS)
    ]
    assert (state.version, write_counts) == (1, [2, 1])
    assert enforce_payload_budget(store, RetentionPolicy(payload_bytes=1)) == 2
    assert collect_sorted_tuples(
        build_export_report(store.snapshot()), "items", "current_listings"
    ) == [(2, 1), (2, 2)]


def test_backfill_resumes_after_interruption_and_is_idempotent(
    spark, tmp_path, awkward_dir, monkeypatch
):
    store = Store.from_landed(spark, str(tmp_path), awkward_dir, LISTING_TABLES)
    snapshots_df = read_table(spark, awkward_dir, SNAPSHOTS)
    original_apply_versions = jobs.apply_versions

    def interrupt_in_second_week(txn, *args, **kwargs):
        original_apply_versions(txn, *args, **kwargs)
        if txn.marks:
            raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(jobs, "apply_versions", interrupt_in_second_week)
        backfill_snapshots(store, snapshots_df)
    assert store.snapshot().marks == {"backfilled_weeks": ["2024-06-10"]}

    final_state = backfill_snapshots(store, snapshots_df)
    expected_rows = (
        expected.stored(awkward_dir)
        .apply(
            sequential.extract_snapshot_versions(
                read_landed_rows(awkward_dir, SNAPSHOTS)
            )
        )
        .rows()
    )
    for table in LISTING_TABLES:
        assert_same_rows(final_state.read(table), expected_rows[table.name])
    assert backfill_snapshots(store, snapshots_df).version == final_state.version == 3


def test_backfill_applies_late_arriving_snapshots_for_completed_week(spark, store):
    snapshots = [
        snapshot(number, at(hours=number), document(1, price=number))
        for number in (1, 2)
    ]
    backfill_snapshots(
        store, make_df(spark, SNAPSHOTS, snapshots[:1]), tables=[LISTINGS]
    )
    state = backfill_snapshots(
        store, make_df(spark, SNAPSHOTS, snapshots), tables=[LISTINGS]
    )
    assert collect_sorted_tuples(state.read(LISTINGS), "transaction_price_current") == [
        (2,)
    ]

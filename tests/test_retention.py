import json
import re
from pathlib import Path

import pytest

from hearthfeed.audit.integrity import count_constraint_violations
from hearthfeed.functions.times import epoch_hours_since
from hearthfeed.plans import cycle
from hearthfeed.plans.ingest import ingest_deliveries
from hearthfeed.plans.repair import (
    QUARANTINE_TABLES,
    UnrepairableStoreError,
    repair_store,
)
from hearthfeed.plans.retention import enforce_payload_budget, run_retention
from hearthfeed.retention.rules import RetentionPolicy
from hearthfeed.schema.tables import (
    ARRIVALS,
    DELIVERIES,
    EVENTS,
    IMAGES,
    LISTINGS,
    PRICE_POINTS,
    REJECTS,
    STORED_TABLES,
)
from hearthfeed.sources.store import Transaction, Store
from tests.support.builders import (
    NOW,
    at,
    make_delivery,
    document,
    make_event,
    make_df,
    image,
    land,
    listing,
    make_uuid,
)
from tests.support.compare import collect_dicts, collect_sorted_tuples


def fill(spark, store, tables):
    txn = store.begin()
    for table, rows in tables.items():
        txn.replace(table, make_df(spark, table, rows))
    return txn.commit()


def ids(store, table, column="id"):
    return [
        key for (key,) in collect_sorted_tuples(store.snapshot().read(table), column)
    ]


def violations(tables):
    return {
        (name, rule): count
        for name, rule, count in collect_sorted_tuples(
            count_constraint_violations(tables)
        )
        if count
    }


def test_age_limits_retain_referenced_events_and_rows_at_cutoff(spark, store):
    tables = {
        LISTINGS: [
            listing(1, meta_last_seen_at=at(days=-7)),
            listing(2, meta_last_seen_at=at(days=-7, microseconds=-1)),
        ],
        EVENTS: [
            make_event(1, at(hours=-30)),
            make_event(2, at(hours=-30)),
            make_event(3, at(hours=-25)),
            make_event(4, at(hours=-24)),
        ],
        IMAGES: [
            image(number, 1, classified_id=make_uuid(number)) for number in (1, 2, 3)
        ],
        PRICE_POINTS: [{"classified_id": make_uuid(2), "timestamp": NOW, "value": 1}],
    }
    fill(spark, store, tables)
    assert collect_dicts(run_retention(store, NOW)) == [
        {
            "deleted_classifieds": 1,
            "deleted_webhook_events": 2,
            "kept_classifieds": 1,
            "kept_images": 1,
            "kept_price_points": 0,
            "kept_webhook_events": 2,
        }
    ]
    assert ids(store, EVENTS) == [make_uuid(9001), make_uuid(9004)]
    assert not violations(
        {table: store.snapshot().read(table) for table in STORED_TABLES}
    )
    files = set(Path(store.root).rglob("*.parquet"))
    assert collect_sorted_tuples(run_retention(store, NOW)) == [(0, 0, 1, 1, 0, 2)]
    assert set(Path(store.root).rglob("*.parquet")) == files


def test_retention_rewrites_only_tables_and_partitions_with_deletes(spark, store):
    tables = {
        LISTINGS: [listing(5)],
        IMAGES: [image(1, 1, classified_id=make_uuid(5))],
        EVENTS: [make_event(days, at(days=-days)) for days in (0, 1, 3, 5)],
    }
    before = fill(spark, store, tables).layouts
    run_retention(store, NOW)
    after = store.snapshot().layouts
    assert [*after.pop(EVENTS.name).parts] == [
        part for part in before.pop(EVENTS.name).parts if "06-07" not in part
    ]
    assert after == before


def test_hourly_retention_rewrites_only_expired_hour_partition(spark, store):
    events = [make_event(n, at(days=-1, minutes=30 * n)) for n in range(48)]
    before = (
        fill(spark, store, {LISTINGS: [listing(1), listing(2)], EVENTS: events})
        .layout(EVENTS)
        .parts
    )
    for hour in (0, 1):
        run_retention(store, at(hours=hour + 1))
        after = store.snapshot().layout(EVENTS).parts
        changed_partitions = [
            part.partition("/")[2] for part in before.keys() ^ after.keys()
        ]
        assert (
            changed_partitions == [f"received_day=2024-06-09/received_hour=0{hour}"] * 2
        )
        before = after
    assert ids(store, EVENTS) == [make_uuid(9000 + n) for n in (1, 2, *range(4, 48))]


def test_retention_compacts_referenced_events_into_one_partition_per_expired_day(
    spark, tmp_path
):
    events = [make_event(n, at(hours=-6 * n)) for n in range(13)]
    landing_dir = land(
        tmp_path / "landed",
        {EVENTS: events, LISTINGS: [listing(n) for n in (5, 6, 9, 12)]},
    )
    store = Store.from_landed(
        spark, str(tmp_path / "store"), landing_dir, [EVENTS, LISTINGS]
    )
    run_retention(store, at(hours=7))
    state = store.snapshot()
    partitions = [
        re.search(r"-(\d\d)/received_hour=(.*)", part).groups()
        for part in state.layout(EVENTS).parts
    ]
    assert partitions == [
        ("07", "all"),
        ("08", "all"),
        ("09", "12"),
        ("09", "18"),
        ("10", "00"),
    ]
    recent_df = state.read(EVENTS, epoch_hours_since(at(hours=-30)))
    assert collect_sorted_tuples(recent_df, "id") == [
        (make_uuid(9000 + n),) for n in (0, 1, 2, 5)
    ]
    assert not any("06-07" in path for path in recent_df.inputFiles())


def test_repair_quarantines_invalid_rows_intact_and_is_idempotent(spark, store):
    tables = {
        EVENTS: [
            make_event(1, at(hours=-1)),
            make_event(3, payload=json.dumps(document(2, price=7))),
        ],
        LISTINGS: [listing(1), listing(2, title="Event lost")],
        IMAGES: [
            image(number, 1, classified_id=make_uuid(listing_number))
            for number, listing_number in [(10, 1), (11, 1), (12, 2)]
        ],
        PRICE_POINTS: [{"classified_id": make_uuid(4), "timestamp": NOW, "value": 1}],
    }
    before = fill(spark, store, tables)
    assert collect_sorted_tuples(repair_store(store)) == [
        (make_uuid(1), 1, False, make_uuid(9001), 200_000, 1, 0),
        (make_uuid(2), 2, True, make_uuid(9003), 7, 1, 1),
        (make_uuid(4), 1, False, None, None, 0, 0),
    ]
    after = store.snapshot()
    assert after.layouts[EVENTS.name] == before.layouts[EVENTS.name]
    quarantined = collect_sorted_tuples(
        after.read(QUARANTINE_TABLES[LISTINGS]), "table_name", "reason", "title"
    )
    assert quarantined == [("classifieds", "missing_event", "Event lost")]
    assert collect_sorted_tuples(
        after.read(QUARANTINE_TABLES[IMAGES]), "id", "reason"
    ) == [
        (make_uuid(11), "position_taken"),
        (make_uuid(12), "missing_listing"),
    ]
    assert (
        collect_sorted_tuples(repair_store(store), "quarantined", "replayed")
        == [(0, False)] * 2
    )
    assert store.snapshot().version == after.version


def test_repair_does_not_commit_when_primary_key_violation_remains(spark, store):
    before = fill(
        spark, store, {EVENTS: [make_event(1), make_event(1)], LISTINGS: [listing(2)]}
    )
    with pytest.raises(
        UnrepairableStoreError, match="webhook_events breaks primary_key"
    ):
        repair_store(store)
    assert store.snapshot().version == before.version


def test_row_limits_break_ties_by_id_and_exclude_referenced_events(spark, store):
    old_timestamp = at(days=-99)
    fill(
        spark,
        store,
        {
            LISTINGS: [listing(n, meta_last_seen_at=old_timestamp) for n in (1, 2, 3)],
            EVENTS: [make_event(n, old_timestamp) for n in range(6)],
        },
    )
    run_retention(
        store,
        NOW,
        RetentionPolicy(listing_days=0, event_hours=0, max_listings=2, max_events=1),
    )
    assert ids(store, LISTINGS) == [make_uuid(2), make_uuid(3)]
    assert ids(store, EVENTS) == [make_uuid(9002), make_uuid(9003), make_uuid(9005)]


@pytest.mark.parametrize(
    "setting",
    [
        {"listing_days": -1},
        {"max_events": -1},
        {"event_hours": 0.5},
        {"payload_bytes": 0},
    ],
)
def test_retention_policy_rejects_invalid_settings(setting):
    with pytest.raises(ValueError):
        RetentionPolicy(**setting)


def test_small_payload_budget_keeps_all_rows_but_only_latest_payload(spark, store):
    payload = json.dumps({"note": "x" * 200})
    fill(
        spark,
        store,
        {EVENTS: [make_event(n, at(seconds=n), payload=payload) for n in range(501)]},
    )
    assert enforce_payload_budget(store, RetentionPolicy(payload_bytes=300)) == 500
    assert collect_sorted_tuples(store.snapshot().read(EVENTS), "id", "payload") == [
        (make_uuid(9000 + n), payload if n == 500 else None) for n in range(501)
    ]


def test_payload_budget_evicts_oldest_regardless_of_size_and_rewrites_only_affected_partitions(
    spark, store
):
    sizes = [None, 10, 500, 10, 90]
    before = fill(
        spark,
        store,
        {
            EVENTS: [
                make_event(n, at(days=n), payload=size and "1" * size)
                for n, size in enumerate(sizes)
            ]
        },
    )
    policy = RetentionPolicy(payload_bytes=100)
    assert enforce_payload_budget(store, policy) == 2
    after = store.snapshot()
    remaining_sizes = [
        payload and len(payload)
        for _, payload in collect_sorted_tuples(after.read(EVENTS), "id", "payload")
    ]
    assert remaining_sizes == [None, None, None, 10, 90]
    assert (
        len(
            set(before.layouts[EVENTS.name].parts)
            & set(after.layouts[EVENTS.name].parts)
        )
        == 3
    )
    assert enforce_payload_budget(store, policy) == 0
    assert store.snapshot().version == after.version


def test_interrupt_before_commit_leaves_store_unchanged(spark, store, monkeypatch):
    fill(spark, store, {LISTINGS: [listing(1)], EVENTS: [make_event(1)]})
    monkeypatch.setattr(Transaction, "commit", stop)
    with pytest.raises(KeyboardInterrupt):
        run_retention(store, at(days=365))
    assert (ids(store, LISTINGS), ids(store, EVENTS)) == (
        [make_uuid(1)],
        [make_uuid(9001)],
    )


def test_cycle_resumes_after_interrupt_between_ingest_and_retention(
    spark, store, monkeypatch
):
    expired_changes = {"meta.lastSeenAt": "2024-01-01T00:00:00Z"}
    deliveries = [
        make_delivery(1, document(1)),
        make_delivery(2, document(2, expired_changes)),
        make_delivery(3, document(3, price=2**31)),
    ]
    deliveries_df = make_df(spark, DELIVERIES, deliveries)
    now = at(days=3)
    policy = RetentionPolicy(payload_bytes=1)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(cycle, "stage_retention", stop)
        cycle.run_cycle(store, deliveries_df, now, policy=policy)

    monkeypatch.setattr(cycle, "stage_deliveries", stop)
    assert collect_sorted_tuples(
        cycle.run_cycle(store, deliveries_df, now, policy=policy)
    ) == [
        ("classified_images", 0, 2, 1),
        ("classified_price_history", 0, 2, 1),
        ("classifieds", 0, 2, 1),
        ("webhook_events", 0, 3, 1),
    ]
    assert ids(store, EVENTS, "payload") == [None]
    assert ids(store, ARRIVALS) == [make_uuid(1), make_uuid(2)]
    assert ids(store, REJECTS, "reason") == []


def test_integrity_check_detects_each_violation_type(spark):
    price_point = {"classified_id": make_uuid(7), "timestamp": NOW, "value": None}
    tables = {
        EVENTS: [
            make_event(1),
            make_event(1),
            make_event(1),
            make_event(2, body_sha256=None, received_at=None),
        ],
        LISTINGS: [
            listing(1),
            listing(1),
            listing(3),
            listing(4, last_webhook_event_id=None),
        ],
        IMAGES: [
            image(number, 1, classified_id=make_uuid(1).upper()) for number in (1, 1, 2)
        ]
        + [image(3, 1)],
        PRICE_POINTS: [price_point, price_point],
    }
    assert violations(
        {table: make_df(spark, table, rows) for table, rows in tables.items()}
    ) == {
        **{(table.name, "primary_key"): 1 for table in STORED_TABLES},
        **{(table.name, "not_null"): 1 for table in (EVENTS, LISTINGS, IMAGES)},
        ("classifieds", "foreign_key"): 1,
        ("classified_images", "foreign_key"): 3,
        ("classified_images", "unique_position"): 1,
        ("classified_price_history", "foreign_key"): 2,
        ("classified_price_history", "not_null"): 2,
    }


def stop(*args, **kwargs):
    raise KeyboardInterrupt


def test_retention_expires_only_old_arrival_markers_of_deleted_listings(spark, store):
    expired_changes = {"meta.lastSeenAt": "2024-01-01T00:00:00Z"}
    deliveries = [
        make_delivery(1, document(1, expired_changes), received_at=at(days=-31)),
        make_delivery(2, document(2, expired_changes), received_at=at(days=-30)),
        make_delivery(3, document(3), received_at=at(days=-31)),
    ]
    ingest_deliveries(store, make_df(spark, DELIVERIES, deliveries))
    run_retention(store, NOW, RetentionPolicy(marker_days=30))
    assert collect_sorted_tuples(store.snapshot().read(ARRIVALS), "id") == [
        (make_uuid(2),),
        (make_uuid(3),),
    ]

    replayed = ingest_deliveries(store, make_df(spark, DELIVERIES, deliveries))
    assert collect_sorted_tuples(replayed.read(LISTINGS), "id") == [
        (make_uuid(1),),
        (make_uuid(3),),
    ]

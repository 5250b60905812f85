"""Tests for schema migrations that add columns to a store. The documents and their extra fields are synthetic."""

from concurrent.futures import ThreadPoolExecutor
from shutil import copytree

import pytest

from hearthfeed.plans.ingest import ingest_deliveries, log_deliveries
from hearthfeed.plans.migration import Migration, NewColumn, migrate
from hearthfeed.plans.repair import repair_store
from hearthfeed.schema.tables import DELIVERIES, EVENTS, IMAGES, LISTINGS, PRICE_POINTS
from hearthfeed.sources.landed import read_table, stream_table
from hearthfeed.sources.store import Transaction, Store
from hearthfeed.sources.views import run_sql
from hearthfeed.streaming.ingest import listing_state
from hearthfeed.streaming.service import full_service
from tests.support.builders import (
    at,
    make_delivery,
    document,
    export,
    make_df,
    image,
    land,
    make_uuid,
)
from tests.support.compare import collect_sorted_tuples

VISITS_COLUMN = NewColumn(LISTINGS, "visits", "int", "stats.visits")
ADD_COLUMNS_MIGRATION = Migration(
    "wider",
    (
        VISITS_COLUMN,
        NewColumn(LISTINGS, "open_house", "timestamp", "openHouse"),
        NewColumn(IMAGES, "caption", "string", "caption"),
        NewColumn(IMAGES, "batch", "string", "$.exportId"),
    ),
)


def test_added_columns_are_backfilled_without_coercion_persist_across_upserts_and_can_be_refilled(
    spark, store, monkeypatch
):
    images = [
        image(1, 1, caption="Kitchen"),
        image(2, 1, caption="Dropped"),
        image(2, 2, caption=5),
    ]
    first_doc = document(
        1,
        {
            "stats.visits": 12.0,
            "openHouse": "2024-06-10T02:00:00.0019+02:00",
            "media.images": images,
        },
    )
    other_docs = [
        document(n, {"stats.visits": visits, "media": None})
        for n, visits in enumerate(["7", 1.5, 2**31, 3], 2)
    ]
    overflow_doc = document(1, {"stats.visits": 99}, price=2**31)
    before = ingest_deliveries(
        store,
        make_df(
            spark,
            DELIVERIES,
            [export(1, [document(1), first_doc, *other_docs, overflow_doc])],
        ),
    )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Transaction, "commit", lambda txn: 1 / 0)
        migrate(store, ADD_COLUMNS_MIGRATION)
    assert store.snapshot().read(LISTINGS).columns == LISTINGS.columns

    after = migrate(store, ADD_COLUMNS_MIGRATION)
    assert migrate(store, ADD_COLUMNS_MIGRATION).version == after.version == 2
    assert collect_sorted_tuples(
        after.read(LISTINGS), *LISTINGS.columns
    ) == collect_sorted_tuples(before.read(LISTINGS))
    assert collect_sorted_tuples(
        run_sql(
            after, "SELECT id, visits, open_house FROM classifieds WHERE visits > 0"
        )
    ) == [
        (make_uuid(1), 12, at(milliseconds=1)),
        (make_uuid(5), 3, None),
    ]
    assert collect_sorted_tuples(after.read(IMAGES), "caption", "batch") == [
        (None, "export-1"),
        ("Kitchen", "export-1"),
    ]

    new_deliveries = [
        make_delivery(n, document(n, {"stats.visits": n})) for n in range(5, 45)
    ]
    total_visits_sql = "SELECT sum(visits) FROM classifieds"
    for state in (
        ingest_deliveries(store, make_df(spark, DELIVERIES, new_deliveries)),
        migrate(store, ADD_COLUMNS_MIGRATION, refill=True),
    ):
        assert collect_sorted_tuples(run_sql(state, total_visits_sql)) == [
            (12 + sum(range(5, 45)),)
        ]
    for conflicting_migration in (
        Migration("wider", (VISITS_COLUMN,)),
        Migration("again", (VISITS_COLUMN,)),
    ):
        with pytest.raises(ValueError, match="another migration"):
            migrate(store, conflicting_migration)


def test_all_ingest_jobs_populate_added_columns_despite_internal_name_collisions(
    spark, tmp_path
):
    colliding_columns = (
        NewColumn(LISTINGS, "reason", "string", "status.reason"),
        NewColumn(LISTINGS, "export_id", "string", "$.exportId"),
        NewColumn(LISTINGS, "images", "int", "media.count"),
        NewColumn(PRICE_POINTS, "item", "string", "id"),
    )
    price_points = [
        {"value": n, "timestamp": f"2024-06-0{day}T00:00:00Z", "id": f"p{n}"}
        for n, day in enumerate("221")
    ]
    images = [
        image(1, 1, caption="Kitchen"),
        image(2, 1, caption="Dropped"),
        image(2, 2, caption="Yard"),
    ]
    export_fields = {
        "status.reason": "moving",
        "media.images": images,
        "media.count": 3,
        "transaction.price.history": price_points,
    }
    notification_fields = {
        "stats.visits": 4,
        "exportId": "none",
        "media": None,
        "transaction.price.history": [],
    }
    deliveries = [
        export(1, [document(1), document(1, export_fields)]),
        make_delivery(2, document(2, notification_fields)),
    ]
    landed_dir = land(tmp_path / "landed", {DELIVERIES: deliveries})
    batch_df = read_table(spark, landed_dir, DELIVERIES)
    stream_df = stream_table(spark, landed_dir, DELIVERIES)
    jobs = {
        "ingest": lambda store: ingest_deliveries(store, batch_df),
        "stream": listing_state(stream_df).catch_up,
        "service": full_service(stream_df).catch_up,
        "repair": lambda store: repair_store(log_deliveries(store, batch_df).store),
    }
    migrated_state = migrate(
        Store(spark, str(tmp_path / "empty")),
        Migration("all", ADD_COLUMNS_MIGRATION.columns + colliding_columns),
    )

    def run_job(name):
        store = Store(spark, str(copytree(migrated_state.store.root, tmp_path / name)))
        jobs[name](store)
        return store.snapshot()

    with ThreadPoolExecutor() as pool:
        for state in pool.map(run_job, jobs):
            assert collect_sorted_tuples(
                state.read(LISTINGS), "id", "visits", "reason", "export_id", "images"
            ) == [
                (make_uuid(1), None, "moving", "export-1", 3),
                (make_uuid(2), 4, None, None, None),
            ]
            assert collect_sorted_tuples(state.read(IMAGES), "caption", "batch") == [
                ("Kitchen", "export-1"),
                ("Yard", "export-1"),
            ]
            assert collect_sorted_tuples(state.read(PRICE_POINTS), "value", "item") == [
                (0, "p0"),
                (2, "p2"),
            ]


@pytest.mark.parametrize(
    "column",
    [
        (EVENTS, "visits", "int", "visits"),
        (LISTINGS, "title", "string", "title"),
        (LISTINGS, "bucket", "int", "bucket"),
        (LISTINGS, "visits", "array<int>", "visits"),
        (LISTINGS, "visits", "int", "visits') --"),
    ],
)
def test_rejects_invalid_column_definition(column):
    with pytest.raises(ValueError):
        NewColumn(*column)

"""Check that each streaming job matches a single-batch run after several micro-batches, a restart and a replay."""

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from hearthfeed.catalog import load_reference_sql, discover_queries
from hearthfeed.functions.addresses import AddressRule
from hearthfeed.functions.times import DAY
from hearthfeed.ingest.admission import Gate
from hearthfeed.ingest.merge import LISTING_TABLES, listings_with_child_counts
from hearthfeed.operators.rows import count_table_rows
from hearthfeed.retention.rules import RetentionPolicy
from hearthfeed.schema.tables import (
    DELIVERIES,
    EVENTS,
    LISTINGS,
    SNAPSHOTS,
    STORED_TABLES,
)
from hearthfeed.sources.landed import stream_table
from hearthfeed.sources.store import Store
from hearthfeed.streaming import (
    alerts,
    expiry,
    ingest,
    retries,
    service,
    summary,
    traffic,
)
from hearthfeed.streaming.runner import StreamJob
from tests.support import expected, sequential
from tests.support.builders import (
    make_arrow_table,
    at,
    make_delivery,
    document,
    make_event,
    land,
    snapshot,
    make_uuid,
)
from tests.support.compare import (
    assert_same_rows,
    read_landed_rows,
    run_duckdb,
    collect_sorted_tuples,
)

PRIVATE_NETWORK_GATE = Gate(address_rule=AddressRule.parse("10.0.0.0/8"))
EXPIRED_CHANGES = {"meta.lastSeenAt": "2024-01-01T00:00:00Z"}


def make_table_reader(table, *drop_columns):
    return lambda store: store.snapshot().read(table).drop(*drop_columns)


def table_sizes(store):
    return count_table_rows(
        {table.name: store.snapshot().read(table) for table in STORED_TABLES}
    )


# Catalog query name -> (input table, job factory, result reader).
JOBS = {
    "stream_full_service": (DELIVERIES, service.full_service, table_sizes),
    "stream_event_log": (
        DELIVERIES,
        lambda df: ingest.event_log(df, PRIVATE_NETWORK_GATE),
        make_table_reader(EVENTS, "error"),
    ),
    "stream_listing_state": (
        DELIVERIES,
        ingest.listing_state,
        lambda store: listings_with_child_counts(store.snapshot()),
    ),
    "stream_events_per_minute": (
        EVENTS,
        traffic.minute_counts,
        make_table_reader(traffic.MINUTE_COUNTS),
    ),
    "stream_error_rate": (
        EVENTS,
        traffic.error_rates,
        make_table_reader(traffic.ERROR_RATES),
    ),
    "stream_sender_sessions": (
        EVENTS,
        traffic.sender_sessions,
        make_table_reader(traffic.SESSIONS),
    ),
    "stream_live_dashboard": (
        SNAPSHOTS,
        summary.market_summary,
        make_table_reader(summary.MARKET_SUMMARY, "priced", "price_sum"),
    ),
    "stream_first_deliveries": (
        DELIVERIES,
        retries.first_deliveries,
        make_table_reader(retries.FIRST_DELIVERIES),
    ),
    "stream_price_alerts": (
        SNAPSHOTS,
        alerts.price_alerts,
        make_table_reader(alerts.PRICE_ALERTS),
    ),
    "stream_state_with_retention": (
        SNAPSHOTS,
        expiry.expiring_state,
        lambda store: expiry.summarize_listing_lifecycles(
            expiry.close_last_hour(store)
        ),
    ),
}


class IncrementalFileSource:
    """A streaming file source where each added Parquet file becomes one micro-batch."""

    def __init__(self, spark, folder: Path, table):
        self.table = table
        self.folder = folder / f"{table.name}.parquet"
        self.folder.mkdir(parents=True)
        self.stream = stream_table(spark, str(folder), table, maxFilesPerTrigger=1)

    def add(self, *batches):
        for rows in batches:
            file_index = len(list(self.folder.iterdir()))
            pq.write_table(
                make_arrow_table(self.table, rows),
                self.folder / f"{file_index}.parquet",
            )
            os.utime(
                self.folder / f"{file_index}.parquet",
                (file_index + 1e9, file_index + 1e9),
            )


def drop_last_checkpoint_commit(job, store):
    """Delete the last checkpoint commit to simulate a crash between the store's commit and Spark's."""
    commits_dir = Path(job.checkpoint(store)) / "commits"
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


def run_in_batches(spark, folder: Path, data_dir: str, name: str):
    table, make_job, read_result = JOBS[name]
    rows = read_landed_rows(data_dir, table)
    Random(4).shuffle(rows)
    batch_size = len(rows) // 3
    source = IncrementalFileSource(spark, folder / "landing", table)
    initial_tables = (
        STORED_TABLES if make_job is service.full_service else LISTING_TABLES
    )
    store = Store.from_landed(spark, str(folder / "store"), data_dir, initial_tables)
    job = replace(make_job(source.stream), compact_every=2)

    # Duplicate some rows in later batches, unless the table's primary key forbids it.
    num_duplicates = 0 if table.primary_key else 5
    source.add(rows[:batch_size], rows[batch_size - num_duplicates : 2 * batch_size])
    job.catch_up(store)
    drop_last_checkpoint_commit(job, store)
    source.add(rows[2 * batch_size :] + rows[:num_duplicates])
    assert job.catch_up(store).marks[f"stream:{job.name}"]["batch"] == 2
    return read_result(store).toArrow()


@pytest.fixture(scope="module")
def service_dir(tmp_path_factory, awkward_dir):
    """Copy the edge-case tables, giving already logged deliveries their event's timestamp as the full service expects."""
    tables = {
        table: read_landed_rows(awkward_dir, table)
        for table in (DELIVERIES, *STORED_TABLES)
    }
    received_at_by_event_id = {row["id"]: row["received_at"] for row in tables[EVENTS]}
    for row in tables[DELIVERIES]:
        row["received_at"] = received_at_by_event_id.get(
            row["delivery_id"], row["received_at"]
        )
    return land(tmp_path_factory.mktemp("service"), tables)


@pytest.fixture(scope="module")
def batched_results(spark, tmp_path_factory, awkward_dir, service_dir):
    input_dirs = dict.fromkeys(JOBS, awkward_dir) | {"stream_full_service": service_dir}
    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(
                run_in_batches, spark, tmp_path_factory.mktemp(name), folder, name
            )
            for name, folder in input_dirs.items()
        }


@pytest.mark.parametrize("name", JOBS)
def test_result_is_unaffected_by_batching_duplicates_and_restart(
    batched_results, awkward_dir, service_dir, name
):
    if reference_sql := load_reference_sql(discover_queries()[name]):
        expected_rows = run_duckdb(reference_sql, awkward_dir).to_pylist()
    elif name in expected.EXPECTED_RESULTS:
        expected_rows = expected.EXPECTED_RESULTS[name](awkward_dir)
    else:
        expected_rows = expected.get_served_table_sizes(service_dir)
    assert_same_rows(batched_results[name].result(), expected_rows)


def test_full_service_query_matches_hourly_reference_on_sample_data(spark, sample_dir):
    row_counts_df = discover_queries()["stream_full_service"](spark, sample_dir)
    assert_same_rows(row_counts_df, expected.get_served_table_sizes(sample_dir))


def test_streaming_query_resumes_from_existing_store_root(spark, tmp_path):
    source = IncrementalFileSource(spark, tmp_path, EVENTS)
    query = discover_queries()["stream_events_per_minute"]
    for number in (1, 2):
        source.add([make_event(number)])
        assert collect_sorted_tuples(
            query(spark, str(tmp_path), root=str(tmp_path / "store"))
        ) == [(at(), number)]


def test_late_event_merges_two_sessions(spark, store, tmp_path):
    source = IncrementalFileSource(spark, tmp_path, EVENTS)
    first, second, after_gap, late = (
        make_event(n, at(minutes=m), request_ip="")
        for n, m in enumerate([0, 20, 30.01, 10])
    )
    source.add([first, second, after_gap], [late | {"error": "x"}])
    sessions_df = (
        traffic.sender_sessions(source.stream).catch_up(store).read(traffic.SESSIONS)
    )
    assert collect_sorted_tuples(sessions_df) == [
        ("", at(), at(minutes=20), 3, 1),
        ("", at(minutes=30.01), at(minutes=30.01), 1, 0),
    ]


def test_minute_counts_drop_events_beyond_max_lateness(spark, store, tmp_path):
    source = IncrementalFileSource(spark, tmp_path, EVENTS)
    job = traffic.minute_counts(source.stream, max_lateness="1 hour")
    for batch in (
        [make_event(1, at()), make_event(2, at(hours=5))],
        [make_event(3, at()), make_event(4, at(hours=5))],
    ):
        source.add(batch)
        job.catch_up(store)
    assert collect_sorted_tuples(store.snapshot().read(traffic.MINUTE_COUNTS)) == [
        (at(), 1),
        (at(hours=5), 2),
    ]


def test_deduplication_evicts_old_state_and_corrects_for_late_deliveries(
    spark, store, tmp_path
):
    source = IncrementalFileSource(spark, tmp_path, DELIVERIES)
    arrivals = zip("aabbac", [0, 1.5, 2.75, 3.5, 0.75, 0.5])
    deliveries = [
        make_delivery(n, body, received_at=at(hours=hours))
        for n, (body, hours) in enumerate(arrivals)
    ]
    source.add(deliveries[:4], deliveries[3:])
    state = retries.first_deliveries(source.stream).catch_up(store)
    ids_by_version = [
        collect_sorted_tuples(
            store_snapshot.read(retries.FIRST_DELIVERIES), "delivery_id"
        )
        for store_snapshot in (store.snapshot(1), state)
    ]
    assert ids_by_version == [
        [(make_uuid(5000 + n),) for n in numbers] for numbers in ([0, 1, 2], [0, 2, 5])
    ]
    assert collect_sorted_tuples(state.read(retries.RECENT_BODIES), "last_at") == [
        (at(hours=3.5),)
    ]


def test_late_snapshot_corrects_alerts_for_its_listing_only(spark, store, tmp_path):
    first, second, third, fourth = (
        snapshot(day, at(days=day), document(1, price=price))
        for day, price in {0: 9, 2: 5, 3: 7, 9: 1}.items()
    )
    other_listing_snapshots = [
        snapshot(20 + day, at(days=day), document(2, price=100 - day))
        for day in (0, 1, 3)
    ]
    source = IncrementalFileSource(spark, tmp_path, SNAPSHOTS)
    source.add([first, third, *other_listing_snapshots], [fourth, second, third])
    state = alerts.price_alerts(source.stream).catch_up(store)
    assert collect_sorted_tuples(
        state.read(alerts.PRICE_ALERTS), "old_price", "new_price"
    ) == [(7, 1), (9, 5), (99, 97), (100, 99)]
    assert collect_sorted_tuples(state.read(alerts.KNOWN_PRICES), "price") == [
        (1,),
        (97,),
    ]
    before, after = (
        list(store_snapshot.layout(alerts.PRICE_ALERTS).parts)
        for store_snapshot in (store.snapshot(1), state)
    )
    assert before[0] == after[0]


def test_late_snapshot_scans_only_history_bucket_for_its_listing(
    spark, store, tmp_path
):
    source = IncrementalFileSource(spark, tmp_path, SNAPSHOTS)
    job = alerts.price_alerts(source.stream)
    history_table = alerts.ARRIVAL_ORDER.history
    source.add(
        [
            snapshot(100 * day + n, at(days=day), document(n, price=9))
            for n in range(40)
            for day in (0, 2)
        ]
    )
    assert len(job.catch_up(store).layout(history_table).parts) == 8
    for bucket_dir in Path(store.root, history_table.name).glob("*/bucket=*"):
        if make_uuid(1) not in pq.read_table(bucket_dir)["listing_id"].to_pylist():
            # Corrupt the bucket so that any scan of it fails.
            next(bucket_dir.glob("*.parquet")).write_bytes(b"no parquet")
    source.add([snapshot(999, at(days=1), document(1, price=12))])
    assert collect_sorted_tuples(
        job.catch_up(store).read(alerts.PRICE_ALERTS), "snapshot_id", "old_price"
    ) == [(201, 12)]


def test_pruned_history_applies_rows_within_max_lateness_and_quarantines_older_rows(
    spark, tmp_path
):
    prices = {0: 9, 1: 8, 2: 5, 3: 7, 9: 6, 10: 4}
    snapshots = {
        day: snapshot(day, at(days=day), document(1, EXPIRED_CHANGES, price=price))
        for day, price in prices.items()
    }
    source = IncrementalFileSource(spark, tmp_path, SNAPSHOTS)
    source.add(
        [snapshots[0], snapshots[1], snapshots[3], snapshots[10]],
        [snapshots[9], snapshots[2], snapshots[10]],
    )
    jobs = [
        make_job(source.stream, max_lateness=DAY)
        for make_job in (alerts.price_alerts, expiry.expiring_state)
    ]
    with ThreadPoolExecutor() as pool:
        alerts_state, expiry_state = pool.map(
            lambda job: job.catch_up(Store(spark, str(tmp_path / job.name))), jobs
        )

    assert collect_sorted_tuples(
        alerts_state.read(alerts.PRICE_ALERTS), "snapshot_id", "old_price"
    ) == [(1, 9), (3, 8), (9, 7), (10, 6)]
    assert collect_sorted_tuples(expiry_state.read(expiry.EXPIRIES), "snapshot_id") == [
        (0,),
        (1,),
        (3,),
        (9,),
    ]
    for state, ordering in (
        (alerts_state, alerts.ARRIVAL_ORDER),
        (expiry_state, expiry.ORDER),
    ):
        assert collect_sorted_tuples(state.read(ordering.history), "snapshot_id") == [
            (3,),
            (9,),
            (10,),
        ]
        assert collect_sorted_tuples(state.read(ordering.too_late), "snapshot_id") == [
            (2,)
        ]


def test_pruned_history_retains_deliveries_needed_for_retry_detection(
    spark, store, tmp_path
):
    arrivals = zip("abcbd", [0, 47.5, 73, 48.25, 47.75], strict=True)
    deliveries = [
        make_delivery(n, body, received_at=at(hours=hours))
        for n, (body, hours) in enumerate(arrivals)
    ]
    source = IncrementalFileSource(spark, tmp_path, DELIVERIES)
    source.add(deliveries[:3], deliveries[3:])
    state = retries.first_deliveries(source.stream, max_lateness=DAY).catch_up(store)
    ids_by_table = [
        collect_sorted_tuples(state.read(table), "delivery_id")
        for table in (retries.FIRST_DELIVERIES, *retries.ORDER.tables)
    ]
    assert ids_by_table == [
        [(make_uuid(5000 + n),) for n in numbers]
        for numbers in ([0, 1, 2], [1, 2, 3], [4])
    ]
    with pytest.raises(ValueError, match="lateness"):
        retries.first_deliveries(source.stream, max_lateness=0 * DAY)


def test_late_snapshot_is_applied_to_already_closed_hour(spark, tmp_path):
    source = IncrementalFileSource(spark, tmp_path, SNAPSHOTS)
    query = discover_queries()["stream_state_with_retention"]
    for number, changes, expected_lifecycle in [
        (1, EXPIRED_CHANGES, (False, 1, at(hours=1))),
        (2, {}, (True, 0, None)),
    ]:
        source.add([snapshot(number, at(minutes=number), document(1, changes))])
        assert collect_sorted_tuples(
            query(spark, str(tmp_path), root=str(tmp_path / "store"))
        ) == [(make_uuid(1), number, *expected_lifecycle)]


def test_periodic_compaction_bounds_directory_count(spark, store, tmp_path):
    source = IncrementalFileSource(spark, tmp_path, EVENTS)
    source.add(*([make_event(number)] for number in range(9)))
    job = StreamJob(
        "copy",
        source.stream,
        lambda txn, batch_df: txn.append(EVENTS, batch_df),
        (EVENTS,),
        compact_every=4,
    )
    state = job.catch_up(store)
    assert (state.read(EVENTS).count(), len(state.layouts[EVENTS.name].parts)) == (9, 2)


def test_retention_runs_before_snapshot_with_same_timestamp(spark, store, tmp_path):
    source = IncrementalFileSource(spark, tmp_path, SNAPSHOTS)
    source.add(
        [snapshot(n, at(), document(n, EXPIRED_CHANGES)) for n in (1, 2)],
        [snapshot(3, at(hours=1), document(1))],
    )
    state = expiry.expiring_state(source.stream).catch_up(store)
    assert collect_sorted_tuples(
        state.read(expiry.EXPIRIES), "snapshot_id", "due_at"
    ) == [(1, at(hours=1)), (2, at(hours=1))]
    assert collect_sorted_tuples(
        state.read(expiry.LIVE_LISTINGS), "listing_id", "snapshot_id"
    ) == [(make_uuid(1), 3)]


def test_full_service_runs_retention_hourly(spark, store, tmp_path):
    source = IncrementalFileSource(spark, tmp_path, DELIVERIES)
    source.add(
        [make_delivery(1, document(1))],
        [make_delivery(2, document(2, EXPIRED_CHANGES))],
        [make_delivery(7300, "[]")],
    )
    policy = RetentionPolicy(event_hours=1, payload_bytes=10)
    final_state = service.full_service(source.stream, policy=policy).catch_up(store)
    assert collect_sorted_tuples(store.snapshot(2).read(LISTINGS), "id") == [
        (make_uuid(1),),
        (make_uuid(2),),
    ]
    assert collect_sorted_tuples(final_state.read(LISTINGS), "id") == [(make_uuid(1),)]
    assert collect_sorted_tuples(final_state.read(EVENTS), "id", "payload") == [
        (make_uuid(5001), None),
        (make_uuid(12300), "[]"),
    ]
    assert collect_sorted_tuples(final_state.read(service.RETENTION_RUNS)) == [
        (at(), 0, 0, 1),
        (at(hours=2), 1, 1, 0),
    ]


def test_full_service_matches_hourly_reference_regardless_of_batching(spark, tmp_path):
    def make_delivery_at(number, hours, body, **columns):
        return make_delivery(number, body, received_at=at(hours=hours), **columns)

    fresh = make_delivery_at(1, 0, document(1))
    superseding = make_delivery_at(2, 1, document(1, EXPIRED_CHANGES))
    first, second, third = (
        make_delivery_at(10 + n, hours, document(2, price=n))
        for n, hours in enumerate([0, 2, 40])
    )
    new = make_delivery_at(20, 40.1, document(3))
    pending_expiry = make_delivery_at(21, 40.2, document(3, EXPIRED_CHANGES))
    rejected = make_delivery_at(30, 400 * 24, document(4), feed="unheard-of")
    deliveries = [
        fresh,
        superseding,
        first,
        second,
        third,
        new,
        pending_expiry,
        rejected,
    ]
    expected_tables = sequential.Tables().serve(sequential.admitted(deliveries)).rows()
    assert [row["id"] for row in expected_tables[LISTINGS.name]] == [
        make_uuid(2),
        make_uuid(3),
    ]
    assert [row["id"] for row in expected_tables[EVENTS.name]] == [
        make_uuid(5000 + number) for number in (11, 12, 20, 21)
    ]

    def run_scenario(name, batches):
        source = IncrementalFileSource(spark, tmp_path / name, DELIVERIES)
        source.add(*batches)
        return service.full_service(source.stream).catch_up(
            Store(spark, str(tmp_path / name / "store"))
        )

    scenarios = {
        "at once": [deliveries],
        "late": [
            [fresh, superseding, first, third, new],
            [rejected],
            [fresh, second, pending_expiry],
        ],
        "backwards": [
            [third, new, pending_expiry],
            [second, superseding],
            [first, fresh],
        ],
    }
    with ThreadPoolExecutor() as pool:
        for state in pool.map(run_scenario, scenarios, scenarios.values()):
            for table in STORED_TABLES:
                assert_same_rows(
                    state.read(table).drop("error"), expected_tables[table.name]
                )

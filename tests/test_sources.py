"""Tests for file, SQL view and JDBC sources. Request bodies and malformed lines are synthetic."""

import math
import os

import pytest
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem, SubTreeFileSystem

from hearthfeed.files import to_arrow_uri
from hearthfeed.ingest.admission import Gate
from hearthfeed.plans.ingest import ingest_deliveries
from hearthfeed.plans.spool import ingest_spool
from hearthfeed.schema.tables import DELIVERIES, EVENTS, LISTINGS, STORED_TABLES
from hearthfeed.sources import body_files
from hearthfeed.sources.json_lines import (
    read_json_lines,
    stream_json_lines,
    write_json_lines,
)
from hearthfeed.sources.queries import table_scan
from hearthfeed.sources.store import open_working_store
from hearthfeed.sources.views import run_sql
from hearthfeed.streaming.ingest import event_log
from tests.support import expected, sequential
from tests.support.builders import (
    NOTIFICATION,
    at,
    make_delivery,
    document,
    make_event,
    make_df,
    land,
    make_uuid,
)
from tests.support.compare import (
    assert_same_rows,
    read_landed_rows,
    collect_sorted_tuples,
)


def test_json_lines_round_trip_and_malformed_lines_are_quarantined(spark, tmp_path):
    deliveries = [
        make_delivery(
            1,
            ' two\r\nlines\N{LINE SEPARATOR}\0 é 😀 "\\',
            request_ip="",
            received_at=at(microseconds=-1),
        ),
        make_delivery(2, "", request_ip=None, seq=2**62),
    ]
    write_json_lines(make_df(spark, DELIVERIES, deliveries), str(tmp_path / "landing"))
    partition_dir = tmp_path / "landing" / "received_day=2024-06-10"
    valid_line = next(partition_dir.glob("*.json")).read_text().strip()
    malformed_lines = [
        valid_line[:-1],
        valid_line.replace(str(2**62), '"x"'),
        valid_line + valid_line,
        '{"seq": 1}',
        "[]",
        "no json",
    ]
    (partition_dir / "damaged.json").write_text("\n".join(malformed_lines))

    deliveries_df = read_json_lines(spark, str(tmp_path / "landing")).quarantine(
        str(tmp_path / "quarantine")
    )
    assert_same_rows(deliveries_df, deliveries)
    quarantined = collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "quarantine"))
    )
    assert [line for _, line in quarantined] == sorted(malformed_lines)
    assert all(
        name.endswith("received_day=2024-06-10/damaged.json") for name, _ in quarantined
    )


def test_json_lines_as_streaming_source(spark, store, tmp_path):
    landing_dir = tmp_path / "landing"
    write_json_lines(
        make_df(spark, DELIVERIES, [make_delivery(1, document(1))] * 2),
        str(landing_dir),
    )
    (landing_dir / "damaged.json").write_text("{")
    events_df = (
        event_log(stream_json_lines(spark, str(landing_dir)).deliveries)
        .catch_up(store)
        .read(EVENTS)
    )
    assert collect_sorted_tuples(events_df, "id", "error") == [(make_uuid(5001), None)]


def test_ingest_spool_reports_every_file_and_is_idempotent(spark, store, tmp_path):
    first_body, second_body = (
        make_delivery(1, document(1, price=price))["body"].encode() for price in (1, 2)
    )
    files = {
        "_a.json": (NOTIFICATION, first_body, ("valid", 1, 0, 0, 0)),
        "_b %41.json": (NOTIFICATION, second_body, ("valid", 1, 1, 1, 1)),
        "empty.json": (NOTIFICATION, b"", ("empty_body", 1, 0, 0, 0)),
        "half.json.tmp": (NOTIFICATION, b"{", ("unfinished", 0, 0, 0, 0)),
        "large.json": ("other", bytes(2001), ("too_large", 0, 0, 0, 0)),
        "latin.json": (
            f"2024-06-13/{NOTIFICATION}",
            b'"' + b"\xe9" * 1998 + b'"',
            ("schema_invalid", 1, 0, 0, 0),
        ),
        "stray.json": ("other", first_body, ("unknown_feed", 0, 0, 0, 0)),
    }
    for index, (name, (feed, content, _)) in enumerate(files.items()):
        path = tmp_path / "a spool" / feed / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
        # All modification times fall within one millisecond, in reverse filename order.
        os.utime(path, ns=(0, int(at().timestamp()) * 10**9 + 900_000 - 1000 * index))

    for _ in range(2):
        results_df = ingest_spool(
            store, str(tmp_path / "a spool"), Gate(max_body_bytes=2000)
        )
        assert collect_sorted_tuples(results_df) == [
            (name, *expected_result) for name, (_, _, expected_result) in files.items()
        ]
    state = store.snapshot()
    assert state.version == 1 and collect_sorted_tuples(
        state.read(LISTINGS), "transaction_price_current"
    ) == [(2,)]
    assert collect_sorted_tuples(
        state.read(EVENTS).filter("error IS NOT NULL"),
        "error",
        "received_at",
        "body_sha256",
    ) == [
        ("invalid_json: empty body", at(), sequential.sha256("")),
        (
            "schema_invalid: $ is invalid",
            at(),
            sequential.sha256('"' + "\N{REPLACEMENT CHARACTER}" * 1998 + '"'),
        ),
    ]


def test_spooled_file_overwrites_more_recently_received_listing(spark, store, tmp_path):
    newer_df = make_df(
        spark,
        DELIVERIES,
        [make_delivery(1, document(1, price=100), received_at=at(days=4))],
    )
    ingest_deliveries(store, newer_df)
    path = tmp_path / "spool" / NOTIFICATION / "older.json"
    path.parent.mkdir(parents=True)
    path.write_text(make_delivery(2, document(1, {"media": None}, price=200))["body"])
    os.utime(path, (0, at(days=3).timestamp()))

    for _ in range(2):
        assert collect_sorted_tuples(ingest_spool(store, str(tmp_path / "spool"))) == [
            ("older.json", "valid", 1, 1, 0, 1)
        ]
    assert store.snapshot().version == 2
    assert collect_sorted_tuples(
        ingest_deliveries(store, newer_df).read(LISTINGS), "transaction_price_current"
    ) == [(200,)]


def test_to_arrow_uri_converts_s3a_paths_using_spark_config(spark, monkeypatch):
    monkeypatch.setenv("AWS_EC2_METADATA_DISABLED", "true")
    session = spark.newSession()
    # The buckets and endpoint are fake; no requests are sent to them.
    session.conf.set("fs.s3a.endpoint.region", "eu-west-3")
    session.conf.set("fs.s3a.bucket.own.endpoint.region", "cellar")
    session.conf.set("fs.s3a.bucket.own.endpoint", "http://objects.example:9000")

    fs, path = FileSystem.from_uri(to_arrow_uri(session, "s3a://feeds/a spool/100%/"))
    assert (fs.type_name, fs.region, path) == ("s3", "eu-west-3", "feeds/a spool/100%")
    fs, path = FileSystem.from_uri(to_arrow_uri(session, "s3a://own/spool"))
    (options,) = fs.__reduce__()[1]
    assert (fs.region, options["scheme"], options["endpoint_override"]) == (
        "cellar",
        "http",
        "objects.example:9000",
    )


def test_non_s3_uris_pass_through_or_fail_fast_if_unsupported(spark, store):
    for uri in (
        "gs://feeds/spool",
        "hdfs://names:8020/spool",
        "abfss://feeds@account.dfs.core.windows.net/spool",
    ):
        assert to_arrow_uri(spark, uri) == uri
    with pytest.raises(ValueError, match="tasks cannot open ftp://"):
        ingest_spool(store, "ftp://files.example/spool")


def test_sql_parameters_are_bound_not_interpolated(spark, awkward_dir):
    snapshot = open_working_store(spark, awkward_dir, STORED_TABLES).snapshot()
    sql = "SELECT count(*) FROM classifieds WHERE id = :id"
    assert [
        run_sql(snapshot, sql, {"id": key}).first()[0]
        for key in (make_uuid(3), "' OR '' = '")
    ] == [1, 0]
    assert collect_sorted_tuples(
        table_scan(spark, awkward_dir, listing_id=make_uuid(3)), "id"
    ) == [(make_uuid(3),)]


def test_sql_day_filter_prunes_event_partitions(spark, store, tmp_path):
    sql = "SELECT id FROM webhook_events WHERE received_day = :day"
    assert run_sql(store.snapshot(), sql, {"day": "2024-06-10"}).collect() == []
    txn = store.begin()
    txn.append(
        EVENTS,
        make_df(
            spark, EVENTS, [make_event(1, at(microseconds=-1)), make_event(2, at())]
        ),
    )
    snapshot = txn.commit()
    # Corrupt the other day's partition so that any scan of it fails.
    (corrupt_file,) = tmp_path.glob(
        "store/webhook_events/*/received_day=2024-06-09/*/*.parquet"
    )
    corrupt_file.write_bytes(b"no parquet")
    assert collect_sorted_tuples(run_sql(snapshot, sql, {"day": "2024-06-10"})) == [
        (make_uuid(9002),)
    ]
    assert snapshot.read(EVENTS).columns == list(EVENTS.columns)


@pytest.fixture(scope="module")
def finite_dir(awkward_dir, tmp_path_factory):
    """Copy the edge-case tables, replacing NaN and infinity with null because Derby cannot store them."""

    def drop_non_finite_values(row):
        return {
            name: value
            for name, value in row.items()
            if not isinstance(value, float) or math.isfinite(value)
        }

    tables = {
        table: map(drop_non_finite_values, read_landed_rows(awkward_dir, table))
        for table in STORED_TABLES
    }
    return land(tmp_path_factory.mktemp("finite"), tables)


def test_local_directory_is_listed_in_batches(tmp_path, monkeypatch):
    batch_sizes = []

    class SpyFileSystem(LocalFileSystem):
        def get_file_info(self, paths):
            batch_sizes.append(len(paths))
            return super().get_file_info(paths)

    def get_sorted_metadata(entries):
        return sorted(
            (entry.base_name, entry.type, entry.size, entry.mtime_ns)
            for entry in entries
        )

    for number in range(6):
        (tmp_path / f".{number}.json").write_bytes(bytes(number))
    (tmp_path / "feed").mkdir()
    monkeypatch.setattr(body_files, "_ENTRIES_PER_BATCH", 3)
    expected_metadata = get_sorted_metadata(
        LocalFileSystem().get_file_info(FileSelector(str(tmp_path)))
    )
    assert get_sorted_metadata(
        body_files.iter_folder_entries(SpyFileSystem(), str(tmp_path))
    ) == expected_metadata and batch_sizes == [3, 3, 1]
    assert (
        get_sorted_metadata(
            body_files.iter_folder_entries(
                SubTreeFileSystem(str(tmp_path), LocalFileSystem()), ""
            )
        )
        == expected_metadata
    )

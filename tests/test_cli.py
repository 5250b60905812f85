import json
from datetime import datetime

import pytest

from hearthfeed.cli import main
from hearthfeed.schema.tables import (
    DELIVERIES,
    EVENTS,
    IMAGES,
    LISTINGS,
    PRICE_POINTS,
    SNAPSHOTS,
)
from tests.support.builders import (
    at,
    make_delivery,
    document,
    make_event,
    land,
    listing,
    snapshot,
    make_uuid,
)


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        assert main([str(arg) for arg in args]) == 0
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


def test_store_lifecycle_end_to_end(run, tmp_path):
    tables = {
        LISTINGS: [listing(1, meta_last_seen_at=at(days=-3))],
        EVENTS: [make_event(1, at(days=-3))],
        IMAGES: [],
        PRICE_POINTS: [],
        DELIVERIES: [make_delivery(2, document(2))],
    }
    store_args = ("--store", tmp_path / "store")
    data_args = ("--data", land(tmp_path / "landed", tables))
    assert run("init", *store_args, *data_args) == [{"version": 1}]
    assert run("ingest", *store_args, *data_args, "--allow", "10.0.0.0/8") == [
        {"version": 2}
    ]

    (counts,) = run(
        "retain", *store_args, "--now", "2024-06-10T02:00+02:00", "--listing-days", 2
    )
    assert (counts["deleted_classifieds"], counts["deleted_webhook_events"]) == (1, 1)
    assert run("trim-payloads", *store_args, "--payload-bytes", 5) == [{"cleared": 1}]
    query = "SELECT id FROM classifieds WHERE provider = :name"
    assert run("sql", query, *store_args, "--param", "name", "feed") == [
        {"id": make_uuid(2)}
    ]
    (record,) = run("show", make_uuid(1), make_uuid(2).upper(), *store_args)
    assert (
        record["id"],
        record["images"][0]["id"],
        record["price_points"][0]["value"],
    ) == (make_uuid(2), make_uuid(2002), 210_000)
    assert [row["violations"] for row in run("check", *store_args)] == [0] * 12
    assert run("repair", *store_args) == [{"quarantined": 0, "replayed": 0}]
    assert run("compact", *store_args) == [{"version": 5}]
    assert run("unused", *store_args, "--keep-commits", 1)[0]["folders"]


def test_all_input_sources_load_into_same_store(run, tmp_path):
    tables = {
        SNAPSHOTS: [snapshot(1, at(), document(1))],
        DELIVERIES: [make_delivery(2, document(2))],
    }
    store_args = ("--store", tmp_path / "store")
    data_args = ("--data", land(tmp_path / "landed", tables))
    (tmp_path / "lines.json").write_text(
        json.dumps(make_delivery(3, document(3)), default=datetime.isoformat)
    )
    run("backfill", *store_args, *data_args)
    run("follow", *store_args, *data_args)
    run(
        "ingest",
        *store_args,
        "--data",
        tmp_path / "lines.json",
        "--format",
        "json-lines",
    )
    assert run("sql", "SELECT id FROM classifieds ORDER BY id", *store_args) == [
        {"id": make_uuid(n)} for n in (1, 2, 3)
    ]
    status_counts = run(
        "migrate",
        *store_args,
        "--name",
        "town",
        "--add",
        "classifieds:town:string:location.city.name",
    )
    assert status_counts == [
        {"status": "no_event", "count": 1},
        {"status": "sourced", "count": 2},
    ]


def test_query_writes_parquet_output(spark, run, awkward_dir, tmp_path):
    assert (
        run(
            "query",
            "parse_validity",
            "--data",
            awkward_dir,
            "--output",
            tmp_path / "out",
        )
        == []
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 2


@pytest.mark.parametrize(
    "line",
    [
        "retain --store s --now 2024-06-10 --max-events -1",
        "retain --store s --now yesterday",
        "trim-payloads --store s --payload-bytes 0",
        "ingest --store s --data d --allow 10.0.0/8",
        "ingest --store s --data d --batch-rows 0",
        "migrate --store s --name wider --add webhook_events:town:string:town",
        "migrate --store s --name ../wider --add classifieds:town:string:town",
        "query market_cube --data d --root s",
    ],
)
def test_rejects_invalid_arguments_before_reading_data(line):
    with pytest.raises(SystemExit) as exc_info:
        main(line.split())
    assert exc_info.value.code == 2

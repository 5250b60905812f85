from datetime import date
from pathlib import Path

import pytest

from hearthfeed import workspace
from hearthfeed.functions.times import epoch_hours_of_day
from hearthfeed.plans import compaction
from hearthfeed.plans.compaction import compact_tables
from hearthfeed.schema.tables import EVENTS, Table, attributes
from hearthfeed.sources.store import ConcurrentCommitError, Store
from tests.support.builders import at, make_event, make_df, land, make_uuid
from tests.support.compare import collect_sorted_tuples

NOTES = Table("notes", attributes(owner="string", text="string"), merge_key=("owner",))


def notes(spark, *pairs):
    return make_df(
        spark, NOTES, [{"owner": owner, "text": text} for owner, text in pairs]
    )


def upsert(store, df, **options):
    txn = store.begin()
    txn.upsert(NOTES, df, **options)
    return txn.commit()


def test_new_store_has_empty_tables_with_declared_schema(store):
    events_df = store.snapshot().read(EVENTS)
    assert events_df.dtypes == [
        (column.name, column.type) for column in EVENTS.attributes
    ]
    assert events_df.isEmpty()


def test_writes_are_visible_only_within_transaction_until_commit(spark, store):
    txn = store.begin()
    txn.replace(NOTES, notes(spark, "a1"))
    txn.append(EVENTS, make_df(spark, EVENTS, [make_event(1)]))
    assert txn.read(NOTES).count() == 1 and not store.snapshot().layouts
    txn.commit()
    assert [store.snapshot().read(table).count() for table in (NOTES, EVENTS)] == [1, 1]


def test_upsert_replaces_all_rows_per_merge_key_and_preserves_earlier_versions(
    spark, store
):
    steps = [
        (["a1", "a2", "b1", "c1"], [], ["a1", "a2", "b1", "c1"]),
        (["a3", "d1"], ["a-", "b-"], ["a3", "c1", "d1"]),
        (["b2", "b3", "a4"], ["d-"], ["a4", "b2", "b3", "c1"]),
        (["d2"], ["c-"], ["a4", "b2", "b3", "d2"]),
    ]
    for rows, delete_keys, _ in steps:
        upsert(store, notes(spark, *rows), cleared=notes(spark, *delete_keys))
    snapshots = [store.snapshot(version) for version in range(1, 5)]
    assert [
        list(map("".join, collect_sorted_tuples(snapshot.read(NOTES))))
        for snapshot in snapshots
    ] == [expected for *_, expected in steps]


def partitions(snapshot, table):
    return [part.partition("/")[2] for part in snapshot.layout(table).parts]


def test_compaction_leaves_one_directory_per_partition_and_preserves_rows(
    spark, store, monkeypatch
):
    for number in range(4):
        txn = store.begin()
        txn.append(NOTES, notes(spark, f"a{number}", f"{number}x"))
        txn.append(
            EVENTS,
            make_df(spark, EVENTS, [make_event(number, at(hours=min(number, 1)))]),
        )
        before = txn.commit()
    with monkeypatch.context() as patch:
        patch.setattr(compaction, "SMALL_FOLDER_BYTES", 10)
        assert compact_tables(store, [NOTES, EVENTS]).layouts == before.layouts

    after = compact_tables(store, [NOTES, EVENTS])
    for table in (NOTES, EVENTS):
        assert collect_sorted_tuples(after.read(table)) == collect_sorted_tuples(
            before.read(table)
        )
        assert sorted(partitions(after, table)) == sorted(
            set(partitions(before, table))
        )
    assert next(iter(after.layout(EVENTS).parts)) == next(
        iter(before.layout(EVENTS).parts)
    )
    assert compact_tables(store, [NOTES, EVENTS]).layouts == after.layouts


def test_second_concurrent_commit_is_rejected(spark, store):
    first_txn = store.begin()
    second_txn = store.begin()
    first_txn.replace(NOTES, notes(spark, "a1"))
    second_txn.replace(NOTES, notes(spark, "a2"))
    first_txn.commit()
    with pytest.raises(ConcurrentCommitError):
        second_txn.commit()
    assert collect_sorted_tuples(store.snapshot().read(NOTES)) == [("a", "1")]


def test_snapshot_defaults_to_latest_version(store):
    for version in range(1, 20):
        store.begin().commit()
        assert store.snapshot().version == version


def test_read_by_day_includes_landed_and_appended_rows_and_prunes_partitions(
    spark, tmp_path
):
    landing_dir = land(
        tmp_path / "landed",
        {EVENTS: [make_event(1, at(microseconds=-1)), make_event(2, at())]},
    )
    txn = Store.from_landed(
        spark, str(tmp_path / "store"), landing_dir, [EVENTS]
    ).begin()
    txn.append(
        EVENTS,
        make_df(
            spark, EVENTS, [make_event(3, at(hours=23)), make_event(4, at(hours=24))]
        ),
    )
    day_df = txn.commit().read(EVENTS, epoch_hours_of_day(date(2024, 6, 10)))
    assert collect_sorted_tuples(day_df, "id") == [
        (make_uuid(9002),),
        (make_uuid(9003),),
    ]
    assert not any("2024-06-11" in path for path in day_df.inputFiles())


def test_unused_folders_excludes_retained_commits_and_in_progress_writes(spark, store):
    batches = (["a1", "b1"], ["a2"], ["a3"])
    v1_parts, v2_parts, v3_parts = (
        upsert(store, notes(spark, *rows)).layout(NOTES).parts.keys()
        for rows in batches
    )
    store.begin().replace(NOTES, notes(spark, "b2"))
    assert store.unused_folders(keep_commits=3) == []
    # Buckets are listed individually while their write is still partly in use; otherwise its whole directory is listed.
    (bucket_dir,), (write_dir,) = v1_parts - v3_parts, {
        part.partition("/")[0] for part in v2_parts - v3_parts
    }
    assert store.unused_folders(keep_commits=1) == [
        f"{store.root}/notes/{folder}" for folder in (bucket_dir, write_dir)
    ]


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    path, *_ = workspace.materialize(spark.range(3)).inputFiles()
    assert Path(spark.conf.get("spark.checkpoint.dir")).as_uri() in path


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    class FakeSparkContext:
        master = "yarn"
        getCheckpointDir = staticmethod(lambda: None)

    class FakeSparkSession:
        sparkContext, conf = FakeSparkContext, {}

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(FakeSparkSession)

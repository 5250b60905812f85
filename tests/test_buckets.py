"""Tests for bucketed tables: the data read, rewritten and shuffled for a batch of keys."""

from collections import Counter
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from hearthfeed.dashboard.queries import dashboard_filter
from hearthfeed.ingest.merge import LISTING_TABLES, listings_with_child_counts
from hearthfeed.plans.compaction import compact_tables
from hearthfeed.plans.ingest import ingest_deliveries
from hearthfeed.plans.queries import listing_upsert
from hearthfeed.plans.retention import run_retention
from hearthfeed.schema.listing import PROPERTY_TYPES
from hearthfeed.schema.tables import (
    ARRIVALS,
    DELIVERIES,
    IMAGES,
    LISTINGS,
    PRICE_POINTS,
    Table,
    attributes,
)
from hearthfeed.sources import buckets
from hearthfeed.sources.buckets import MergeKeySet, bucket_in, buckets_for
from hearthfeed.sources.landed import stream_table
from hearthfeed.sources.store import Transaction, Store, open_working_store
from hearthfeed.sources.views import fetch_listings
from hearthfeed.streaming.ingest import listing_state
from tests.support.builders import (
    NOW,
    make_delivery,
    document,
    export,
    make_df,
    image,
    land,
    listing,
    make_uuid,
)
from tests.support.compare import collect_sorted_tuples
from tests.support.plans import (
    get_formatted_plan,
    plans_run,
    count_scanned_rows,
    get_shuffle_write_bytes,
    get_shuffled_columns,
)

BUCKETED_TABLES = (*LISTING_TABLES, ARRIVALS)
COMPOSITE_KEY_TABLE = Table(
    "marks",
    attributes(owner="bigint", number="bigint"),
    ("owner", "number"),
    ("owner",),
)


def get_file_buckets(state, table) -> dict[Path, int]:
    """Map each of the table's Parquet files to its bucket ID."""
    dir_buckets = {
        Path(state.store.root, table.name, part): bucket_in(part)
        for part in state.layout(table).parts
    }
    return {
        file: bucket
        for directory, bucket in dir_buckets.items()
        for file in directory.glob("*.parquet")
    }


def get_rewritten_buckets(before, after, table) -> set[int]:
    return set(
        map(
            bucket_in,
            before.layout(table).parts.keys() ^ after.layout(table).parts.keys(),
        )
    )


def find_listing_bucket(state, listing_id) -> int:
    files = get_file_buckets(state, LISTINGS)
    (bucket,) = (
        files[file]
        for file in files
        if listing_id in pq.ParquetFile(file).read(["id"])["id"].to_pylist()
    )
    return bucket


def marks(spark, pairs):
    return make_df(
        spark,
        COMPOSITE_KEY_TABLE,
        [{"owner": owner, "number": number} for owner, number in pairs],
    )


@pytest.fixture
def stocked(spark, store):
    """Return a store snapshot with listings in every bucket, including one listing past its retention period."""
    documents = [
        document(0, {"meta.lastSeenAt": "2024-01-01T00:00:00Z"}),
        *map(document, range(1, 80)),
    ]
    state = ingest_deliveries(store, make_df(spark, DELIVERIES, [export(1, documents)]))
    assert [len(state.layout(table).parts) for table in BUCKETED_TABLES] == [
        buckets.FEWEST_BUCKETS
    ] * 4
    return state


def test_streaming_upsert_reads_and_rewrites_one_bucket_per_table(
    spark, stocked, tmp_path
):
    target_bucket = find_listing_bucket(stocked, make_uuid(7))
    files = {
        file: bucket
        for table in BUCKETED_TABLES
        for file, bucket in get_file_buckets(stocked, table).items()
    }
    backups = {
        file: file.read_bytes() for file in files if files[file] != target_bucket
    }
    # Corrupt the files in all other buckets so that any scan of them fails.
    for file in backups:
        file.write_bytes(b"no parquet")
    updated = document(
        7,
        {"media.images": [image(1, 1), image(2, 2)], "transaction.price.history": []},
        price=5,
    )
    landing_dir = land(tmp_path / "landed", {DELIVERIES: [make_delivery(2, updated)]})
    after = listing_state(stream_table(spark, landing_dir, DELIVERIES)).catch_up(
        stocked.store
    )
    fetched_df = fetch_listings(after, make_df(spark, LISTINGS, [listing(7)]))
    assert collect_sorted_tuples(fetched_df, "images.id", "price_points") == [
        ([make_uuid(1), make_uuid(2)], [])
    ]
    for file, content in backups.items():
        file.write_bytes(content)

    assert [
        get_rewritten_buckets(stocked, after, table) for table in BUCKETED_TABLES
    ] == [{target_bucket}] * 4
    actual = collect_sorted_tuples(
        listings_with_child_counts(after),
        "id",
        "transaction_price_current",
        "images",
        "price_points",
    )
    assert actual == [
        (make_uuid(7), 5, 2, 0) if n == 7 else (make_uuid(n), 200_000, 1, 1)
        for n in range(80)
    ]


def test_data_files_contain_no_extra_rows_or_columns(spark, stocked):
    after = ingest_deliveries(
        stocked.store,
        make_df(spark, DELIVERIES, [make_delivery(2, document(7, {"media": None}))]),
    )
    for table in BUCKETED_TABLES:
        arrow_tables = [
            pq.ParquetFile(file).read() for file in get_file_buckets(after, table)
        ]
        assert {tuple(arrow_table.column_names) for arrow_table in arrow_tables} == {
            tuple(table.columns)
        }
        assert (
            sum(map(len, arrow_tables))
            == after.read(table).count()
            == 80 - (table is IMAGES)
        )


def test_retention_rewrites_only_buckets_of_expired_listing_and_child_rows(stocked):
    run_retention(stocked.store, NOW)
    after = stocked.store.snapshot()
    bucket = find_listing_bucket(stocked, make_uuid(0))
    assert [
        get_rewritten_buckets(stocked, after, table) for table in BUCKETED_TABLES
    ] == [{bucket}, {bucket}, {bucket}, set()]
    assert [
        after.read(table).count() for table in (LISTINGS, IMAGES, PRICE_POINTS)
    ] == [79] * 3


def test_stored_listings_are_shuffled_once_for_bucketing_and_never_on_upsert(
    large, sample_dir, tmp_path
):
    def count_target_shuffles(plan: str) -> int:
        """Count shuffles of stored listings. Only they and their replacement rows have a description column."""
        wide_shuffles = sum(
            "description" in columns for columns in get_shuffled_columns(plan)
        )
        # A completed adaptive query prints both its initial and final plans.
        return wide_shuffles // 2 - 1 if "LeftAnti" in plan and wide_shuffles else 0

    with plans_run(large) as plans:
        first_run_df = listing_upsert(large, sample_dir)
    assert sorted(filter(None, map(count_target_shuffles, plans))) == [1]

    compact_tables(
        open_working_store(large, sample_dir, [LISTINGS], str(tmp_path)), [LISTINGS]
    )
    with plans_run(large) as plans:
        merged_df = listing_upsert(large, sample_dir, root=str(tmp_path))
    assert (
        sum("Bucketed: true" in plan and "description" in plan for plan in plans) == 4
    )
    assert not any(map(count_target_shuffles, plans))
    assert not any(
        "title" in columns
        for columns in get_shuffled_columns(get_formatted_plan(merged_df))
    )
    assert collect_sorted_tuples(merged_df) == collect_sorted_tuples(first_run_df)


def test_upsert_delete_and_lookup_match_reference_model_as_bucket_count_grows(
    spark, store, monkeypatch
):
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 2500)
    rng, txn, model, bucket_counts = Random(1), store.begin(), {}, []
    for step, size in enumerate([5, 10, 60, 20, 150, 3]):
        batch = {
            owner: range(step, step + rng.randint(1, 3))
            for owner in rng.sample(range(200), size)
        }
        delete_keys, lookup_keys = rng.sample(range(200), 20), rng.sample(
            range(200), 30
        )
        txn.upsert(
            COMPOSITE_KEY_TABLE,
            marks(
                spark, [(owner, number) for owner in batch for number in batch[owner]]
            ),
        )
        assert (
            txn.delete(
                COMPOSITE_KEY_TABLE, marks(spark, [(owner, 0) for owner in delete_keys])
            )
            == 20
        )
        model = {
            owner: numbers
            for owner, numbers in (model | batch).items()
            if owner not in delete_keys
        }
        expected = [
            (owner, number) for owner in sorted(model) for number in model[owner]
        ]
        # Without a cast, keys of a narrower type would hash to different buckets.
        keys_df = marks(spark, [(owner, 0) for owner in lookup_keys]).selectExpr(
            "int(owner) AS owner"
        )
        assert collect_sorted_tuples(txn.read(COMPOSITE_KEY_TABLE)) == expected
        assert collect_sorted_tuples(txn.lookup(COMPOSITE_KEY_TABLE, keys_df)) == [
            row for row in expected if row[0] in lookup_keys
        ]
        assert len(set(map(bucket_in, txn.layout(COMPOSITE_KEY_TABLE).parts))) == len(
            txn.layout(COMPOSITE_KEY_TABLE).parts
        )
        bucket_counts.append(txn.layout(COMPOSITE_KEY_TABLE).buckets)
    assert (
        bucket_counts == sorted(bucket_counts)
        and bucket_counts[0] == 8 < bucket_counts[-1]
    )


@pytest.mark.parametrize(
    ("write", "replaced"), [(Transaction.upsert, 3), (Transaction.append, 0)]
)
def test_oversized_buckets_are_split_without_shuffle(
    large, tmp_path, monkeypatch, write, replaced
):
    txn = Store(large, str(tmp_path)).begin()
    txn.replace(
        COMPOSITE_KEY_TABLE,
        large.range(100_000).selectExpr("id AS owner", "xxhash64(id) AS number"),
    )
    monkeypatch.setattr(buckets, "BUCKET_BYTES", txn.size(COMPOSITE_KEY_TABLE) // 12)

    bytes_before = get_shuffle_write_bytes(large)
    write(
        txn,
        COMPOSITE_KEY_TABLE,
        large.range(3).selectExpr("id AS owner", "0 AS number"),
    )
    assert (
        get_shuffle_write_bytes(large) - bytes_before
        < txn.size(COMPOSITE_KEY_TABLE) / 100
    )
    assert sorted(map(bucket_in, txn.layout(COMPOSITE_KEY_TABLE).parts)) == list(
        range(16)
    )
    assert (
        txn.lookup(COMPOSITE_KEY_TABLE, large.range(100_000).toDF("owner")).count()
        == 100_003 - replaced
    )
    assert txn.lookup(
        COMPOSITE_KEY_TABLE, large.range(2, 4).toDF("owner")
    ).count() == 3 - bool(replaced)


def test_bucket_count_doubles_with_table_size():
    sizes = [0, 8 * buckets.BUCKET_BYTES, 8 * buckets.BUCKET_BYTES + 1, 2**40, 2**60]
    assert list(map(buckets_for, sizes)) == [8, 8, 16, 16_384, buckets.MAX_BUCKETS]


def test_skewed_bucket_is_rewritten_by_multiple_tasks(large, tmp_path, monkeypatch):
    txn = Store(large, str(tmp_path)).begin()
    monkeypatch.setattr(buckets, "FEWEST_BUCKETS", 32)
    txn.replace(
        COMPOSITE_KEY_TABLE,
        large.range(60_000).selectExpr(
            "if(id % 3 = 0, 0, id) AS owner", "xxhash64(id) AS number"
        ),
    )
    monkeypatch.setattr(buckets, "BUCKET_BYTES", txn.size(COMPOSITE_KEY_TABLE) // 28)
    (skewed_bucket,) = txn.layout(COMPOSITE_KEY_TABLE).crowded_buckets()

    txn.upsert(
        COMPOSITE_KEY_TABLE,
        large.range(1, 300).selectExpr("id AS owner", "0 AS number"),
    )
    row_counts = [
        pq.ParquetFile(file).metadata.num_rows
        for file, bucket in get_file_buckets(txn, COMPOSITE_KEY_TABLE).items()
        if bucket == skewed_bucket
    ]
    assert txn.layout(COMPOSITE_KEY_TABLE).buckets == 32 and sum(
        row_counts
    ) > 20_000 > 4 * max(row_counts)
    assert txn.read(COMPOSITE_KEY_TABLE).count() == 60_099
    matched_df = txn.lookup(COMPOSITE_KEY_TABLE, large.range(3).toDF("owner"))
    assert Counter(owner for owner, _ in collect_sorted_tuples(matched_df)) == {
        0: 20_000,
        1: 1,
        2: 1,
    }


def test_hot_key_in_batch_is_spread_across_tasks(large, tmp_path, monkeypatch):
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 10_000 * buckets.ESTIMATED_ROW_BYTES)
    txn = Store(large, str(tmp_path)).begin()
    txn.replace(
        COMPOSITE_KEY_TABLE,
        large.range(-2, 3).selectExpr("id AS owner", "-1 AS number"),
    )
    batch_df = large.range(150_000, numPartitions=2).selectExpr(
        "if(id % 3 = 0, 0, id % 300) AS owner", "id AS number"
    )

    txn.upsert(COMPOSITE_KEY_TABLE, batch_df)
    assert (
        max(
            pq.ParquetFile(file).metadata.num_rows
            for file in get_file_buckets(txn, COMPOSITE_KEY_TABLE)
        )
        < 50_000 / 3
    )
    assert txn.read(COMPOSITE_KEY_TABLE).count() == 150_002
    counts_df = (
        txn.lookup(COMPOSITE_KEY_TABLE, batch_df.filter("owner < 2"))
        .groupBy("owner")
        .count()
    )
    assert collect_sorted_tuples(counts_df) == [(0, 50_000), (1, 500)]

    keys = MergeKeySet.of(
        COMPOSITE_KEY_TABLE,
        large.range(10**6, numPartitions=2).selectExpr("0 AS owner"),
    )
    bytes_before = get_shuffle_write_bytes(large)
    assert (
        collect_sorted_tuples(keys.beside(8)) == [(0,)]
        and get_shuffle_write_bytes(large) - bytes_before < 1000
    )


def test_empty_upsert_is_noop_and_batches_leave_no_catalog_tables(spark, stocked):
    txn = stocked.draft()
    txn.upsert(LISTINGS, stocked.lookup(LISTINGS, stocked.read(LISTINGS)).limit(0))
    assert txn.layouts == stocked.layouts
    assert [
        table.name for table in spark.catalog.listTables() if not table.isTemporary
    ] == []


def test_dashboard_filter_skips_non_matching_row_groups(spark, store, monkeypatch):
    monkeypatch.setattr(buckets, "ROW_GROUP_ROWS", 100)
    types = [
        (transaction, property_type)
        for transaction in ("rent", "sale")
        for property_type in PROPERTY_TYPES
    ]
    rows = [
        listing(n, transaction_type=types[n % 20][0], property_type=types[n % 20][1])
        for n in range(12_000)
    ]
    txn = store.begin()
    txn.replace(LISTINGS, make_df(spark, LISTINGS, rows[400:]))
    txn.upsert(LISTINGS, make_df(spark, LISTINGS, rows[:400]))
    txn.commit()
    houses_df = dashboard_filter(spark, "", "sale", "house", root=store.root)
    assert houses_df.count() == 600 and count_scanned_rows(houses_df) < 12_000 / 5

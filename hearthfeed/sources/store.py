"""Partitioned Parquet tables with atomic multi-table commits.

Keyed tables are bucketed by merge key, and time-series tables are partitioned by day or hour. Updates are
copy-on-write: Spark rewrites the affected partitions to a new directory. A commit is a small, versioned JSON
manifest listing each table's partitions, so readers see all of a commit's changes or none, and a job that
fails midway leaves the previous commit intact. Files are never overwritten or deleted, and reading a table
is a plain scan of its partition directories.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from hearthfeed.files import Folder
from hearthfeed.operators.rows import union_by_name
from hearthfeed.operators.skew import join_skewed
from hearthfeed.schema.tables import DAY_COLUMN, Table, attributes
from hearthfeed.sources import buckets, periods
from hearthfeed.sources.buckets import (
    MergeKeySet,
    bucket_in,
    buckets_for,
    repartition_by_bucket,
)
from hearthfeed.sources.landed import table_path
from hearthfeed.sources.periods import Hours
from hearthfeed.workspace import new_output_path

_WRITE_PREFIX = "write="

Update = Callable[[DataFrame], DataFrame]


class ConcurrentCommitError(RuntimeError):
    """Another job committed this version first. None of this job's writes are visible, so it is safe to retry."""


@dataclass(frozen=True)
class TableLayout:
    """A table's physical layout: a `landed` table read in place, and `parts`, mapping partition paths to bytes.

    A keyed table is either landed or has `buckets`. `added` holds the columns added by schema migrations.
    """

    landed: str | None = None
    parts: dict[str, int] = field(default_factory=dict)
    buckets: int = 0
    added: dict[str, str] = field(default_factory=dict)

    def without(self, partitions: Iterable[str]) -> dict[str, int]:
        excluded = set(partitions)
        return {
            partition: size
            for partition, size in self.parts.items()
            if partition not in excluded
        }

    def in_hours(self, hours: Hours) -> list[str]:
        return [
            partition
            for partition in self.parts
            if periods.overlaps_hours(partition, hours)
        ]

    def in_buckets(self, bucket_ids: Collection[int]) -> list[str]:
        return [
            partition for partition in self.parts if bucket_in(partition) in bucket_ids
        ]

    def crowded_buckets(self) -> set[int]:
        return buckets.crowded_buckets(self.parts, self.buckets)


class Store:
    """Versioned tables under one root directory. A root that does not exist yet is an empty store."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._commits = Folder(spark, f"{self.root}/_commits")

    @classmethod
    def from_landed(
        cls, spark: SparkSession, root: str, data_dir: str, tables: Iterable[Table]
    ) -> Store:
        """Initialize a store from landed tables, which are never modified and only copied when a job changes their rows.

        A store that already has commits is opened unchanged.
        """
        store = cls(spark, root)
        if store.snapshot().version == 0:
            landing_uri = Folder(spark, str(data_dir)).uri
            store.publish(
                1,
                {
                    table.name: TableLayout(table_path(landing_uri, table))
                    for table in tables
                },
                {},
            )
        return store

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at `version`, defaulting to the latest. Version 0 is the empty store."""
        version = self._latest_version() if version is None else version
        if version == 0:
            return Snapshot(self, 0, {}, {})
        manifest = json.loads(self._commits.read_text(_commit_file_name(version)))
        layouts = {
            name: TableLayout(**layout) for name, layout in manifest["tables"].items()
        }
        return Snapshot(self, version, layouts, manifest["marks"])

    def begin(self) -> Transaction:
        """Begin a transaction on top of the latest commit."""
        return self.snapshot().draft()

    def folder(self, *segments: str) -> Folder:
        return Folder(self.spark, "/".join([self.root, *segments]))

    def unused_folders(self, keep_commits: int) -> list[str]:
        """List data directories not referenced by the last `keep_commits` commits, for the platform's cleanup to delete."""
        if keep_commits < 1:
            raise ValueError("at least the latest commit must be kept")
        latest = self.snapshot()
        oldest_retained = self.snapshot(max(0, latest.version - keep_commits + 1))
        unused_paths = []
        for table_name in latest.layouts:
            referenced = oldest_retained.layouts.get(table_name, TableLayout()).parts
            depths = {path.partition("/")[0]: path.count("/") for path in referenced}
            for write_dir in self.folder(table_name).names(_WRITE_PREFIX):
                # A commit references only its predecessor's directories and its own, whose names include its version.
                if (
                    int(write_dir.removeprefix(_WRITE_PREFIX).split("-")[0])
                    <= oldest_retained.version
                ):
                    paths = (
                        self.folder(table_name).sizes(write_dir, depths[write_dir])
                        if write_dir in depths
                        else [write_dir]
                    )
                    unused_paths += [
                        f"{self.root}/{table_name}/{path}"
                        for path in paths
                        if path not in referenced
                    ]
        return unused_paths

    def publish(
        self,
        version: int,
        layouts: Mapping[str, TableLayout],
        checkpoints: Mapping[str, Any],
    ) -> Snapshot:
        """Write the manifest for `version`, raising `ConcurrentCommitError` if another job already has."""
        manifest = {
            "tables": {name: asdict(layout) for name, layout in layouts.items()},
            "marks": checkpoints,
        }
        try:
            self._commits.create_text(
                _commit_file_name(version), json.dumps(manifest, indent=1)
            )
        except FileExistsError as exc:
            raise ConcurrentCommitError(
                f"{self.root} already has a commit {version}"
            ) from exc
        return Snapshot(self, version, dict(layouts), dict(checkpoints))

    def _latest_version(self) -> int:
        """Find the latest version by exponential search, which relies on version numbers having no gaps."""
        version, step = 0, 1
        while step:
            if self._commits.has(_commit_file_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


def open_working_store(
    spark: SparkSession,
    data_dir: str | None = None,
    tables: Iterable[Table] = (),
    root: str | None = None,
) -> Store:
    """Open the store at `root`, or a new one in the shared directory, seeded from `tables` in `data_dir` if given."""
    root = root or new_output_path(spark, "store")
    return (
        Store(spark, root)
        if data_dir is None
        else Store.from_landed(spark, root, data_dir, tables)
    )


def _commit_file_name(version: int) -> str:
    return f"{version:012d}.json"


@dataclass
class Snapshot:
    """A consistent view of all tables at one version. `marks` holds the progress checkpoints recorded by jobs."""

    store: Store
    version: int
    layouts: dict[str, TableLayout]
    marks: dict[str, Any]

    def has(self, table: Table) -> bool:
        return table.name in self.layouts

    def layout(self, table: Table) -> TableLayout:
        return self.layouts.get(table.name, TableLayout())

    def as_stored(self, table: Table) -> Table:
        """Return `table` with the columns added by migrations. All reads include them, and all writes preserve them."""
        added_columns = {
            name: ddl
            for name, ddl in self.layout(table).added.items()
            if name not in table.columns
        }
        return replace(table, attributes=table.attributes + attributes(**added_columns))

    def size(self, table: Table) -> int:
        """Return the total size of the table's files in bytes."""
        layout = self.layout(table)
        return sum(layout.parts.values()) + (
            Folder(self.store.spark, layout.landed).size() if layout.landed else 0
        )

    def draft(self) -> Transaction:
        """Begin a transaction on top of this snapshot."""
        return Transaction(
            self.store, self.version + 1, dict(self.layouts), dict(self.marks)
        )

    def read(self, table: Table, hours: Hours | None = None) -> DataFrame:
        """Read `table`, which is empty if never written. If given, `hours` filters rows and prunes partitions."""
        return self.read_with_day(table, hours).drop(DAY_COLUMN)

    def read_with_day(self, table: Table, hours: Hours | None = None) -> DataFrame:
        """Like `read`, but keep a time-partitioned table's day column so that filters on it prune partitions."""
        layout = self.layout(table)
        if hours is None:
            return self._scan(table, layout.parts, layout.landed)
        return self._scan(table, layout.in_hours(hours), layout.landed).filter(
            periods.build_hour_range_filter(table, hours)
        )

    def lookup(self, table: Table, keys: DataFrame) -> DataFrame:
        """Return the rows of a keyed table whose merge key is in `keys`, reading only the buckets of those keys."""
        if not self.layout(table).buckets:
            return _join_unbucketed(self.read(table), table, keys, "left_semi")
        return self._join_buckets(
            table, MergeKeySet.of(table, keys), "left_semi", lambda df: df
        )

    def join_by_key(self, table: Table, other_df: DataFrame, how: str) -> DataFrame:
        """Join a keyed table with a narrow DataFrame that is unique on the merge key, without shuffling bucketed rows."""
        layout = self.layout(table)
        join_key = list(table.merge_key)
        if not layout.buckets:
            return self.read(table).join(other_df, join_key, how)
        copartitioned_df = other_df.repartition(layout.buckets, *join_key).hint(
            "shuffle_hash"
        )
        return self._scan_buckets(table, layout.parts).join(
            copartitioned_df, join_key, how
        )

    def _join_buckets(
        self, table: Table, keys: MergeKeySet, how: str, after_shuffle: Update
    ) -> DataFrame:
        """Semi or anti join the affected buckets with `keys`. Only buckets skewed by a hot key are shuffled."""
        layout = self.layout(table)
        affected_buckets = keys.buckets(layout.buckets)
        skewed_buckets = layout.crowded_buckets()
        unskewed_df = self._scan_buckets(
            table, layout.in_buckets(affected_buckets - skewed_buckets)
        )
        joined_df = unskewed_df.join(
            keys.beside(layout.buckets), list(table.merge_key), how
        )
        if skewed_paths := layout.in_buckets(affected_buckets & skewed_buckets):
            joined_df = joined_df.unionByName(
                after_shuffle(
                    _join_unbucketed(
                        self._scan(table, skewed_paths), table, keys.rows, how
                    )
                )
            )
        return joined_df.select(unskewed_df.columns)

    def _scan_buckets(self, table: Table, partitions: Collection[str]) -> DataFrame:
        if not partitions:
            return self._scan(table, partitions)
        base_path = self.store.folder(table.name).uri
        num_buckets = self.layout(table).buckets
        return buckets.scan_buckets(
            self.store.spark, self.as_stored(table), num_buckets, base_path, partitions
        )

    def _scan(
        self, table: Table, partitions: Collection[str], landed_path: str | None = None
    ) -> DataFrame:
        """Read the given partitions and any landed data, including the day column if the table has one."""
        spark, base_path, table = (
            self.store.spark,
            f"{self.store.root}/{table.name}",
            self.as_stored(table),
        )
        dfs = (
            [
                periods.with_day_column(
                    spark.read.schema(table.ddl).parquet(landed_path), table
                )
            ]
            if landed_path
            else []
        )
        if partitions and table.day_of:
            partition_ddl = ", ".join(
                f"{name} {ddl}"
                for name, ddl in periods.get_partition_columns(table).items()
            )
            reader = spark.read.schema(
                f"{table.ddl}, write string, {partition_ddl}"
            ).option("basePath", base_path)
            dfs.append(
                reader.parquet(*(f"{base_path}/{path}" for path in partitions)).drop(
                    "write", periods.HOUR_COLUMN
                )
            )
        elif partitions:
            dfs.append(
                spark.read.schema(table.ddl).parquet(
                    *(f"{base_path}/{path}" for path in partitions)
                )
            )
        elif not landed_path:
            empty_df = spark.sql(
                f"SELECT inline(cast(array() AS array<struct<{table.ddl}>>)) LIMIT 0"
            )
            dfs.append(periods.with_day_column(empty_df, table))
        return union_by_name(dfs)


class Transaction(Snapshot):
    """A pending commit. Writes run eagerly and are visible to its own `read`, but not to others until `commit`.

    Different tables may be written from different threads. Input for a keyed table is evaluated more than once,
    so pass a table scan or a cheap transformation of one.
    """

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with `df`. A keyed table is shuffled into a number of buckets based on its size."""
        if table.merge_key:
            self._lay_out(
                table,
                df,
                buckets_for(
                    max(self.size(table), df.count() * buckets.ESTIMATED_ROW_BYTES)
                ),
            )
        else:
            self._set(table, landed=None, parts=self._write(table, df))

    def append(self, table: Table, df: DataFrame) -> None:
        """Append `df` in new directories. Existing rows are rewritten only if a keyed table needs more buckets."""
        layout = self.layout(table)
        df = self._conform(table, df)
        if table.merge_key:
            num_buckets = self._buckets_with(table, df.count())
            if not layout.buckets:
                self._lay_out(table, self.read(table).unionByName(df), num_buckets)
                return
            df = repartition_by_bucket(df, table, num_buckets)
            if num_buckets > layout.buckets:
                df = self.read(table).unionByName(df)
                layout = replace(layout, parts={}, buckets=num_buckets)
        self._set(
            table,
            parts=layout.parts | self._write(table, df, layout.buckets),
            buckets=layout.buckets,
        )

    def upsert(
        self, table: Table, updates_df: DataFrame, cleared: DataFrame | None = None
    ) -> None:
        """Insert `updates_df`, replacing any existing rows with the same merge key.

        Existing rows whose key is in `cleared` are deleted even if nothing replaces them. Only affected buckets
        are read and rewritten, each by one task that receives its keys and new rows. Existing rows are
        shuffled only when a landed table is first bucketed. Once a table has doubled in size, every
        bucket is split by the task that reads it. New rows for a hot key are written by multiple tasks.
        """
        self._swap(
            table,
            (
                MergeKeySet.of(table, updates_df)
                if cleared is None
                else MergeKeySet.of(table, updates_df, cleared)
            ),
            updates_df,
        )

    def delete(self, table: Table, keys: DataFrame) -> int:
        """Delete the rows matching `keys`, rewriting buckets as `upsert` does. Return the row count of `keys`."""
        key_set = MergeKeySet.of(table, keys)
        self._swap(table, key_set, None)
        return key_set.count

    def update_hours(
        self,
        table: Table,
        hours: Hours,
        transform: Update,
        hourly_from: date = date.min,
    ) -> None:
        """Rewrite the partitions overlapping `hours` with `transform`, which must not change rows outside `hours`.

        Any landed rows are partitioned as part of the write. In an hourly partitioned table,
        rewritten rows dated before `hourly_from` are compacted into daily partitions.
        """
        layout = self.layout(table)
        partitions = layout.in_hours(hours)
        if partitions or layout.landed:
            df = transform(
                self._scan(table, partitions, layout.landed).drop(DAY_COLUMN)
            )
            self._set(
                table,
                landed=None,
                parts=layout.without(partitions)
                | self._write(table, df, 0, hourly_from),
            )

    def regroup(
        self, table: Table, partitions: Collection[str], hourly_from: date = date.min
    ) -> None:
        """Compact the given partition directories into one directory per partition."""
        layout = self.layout(table)
        df = self._scan(table, partitions)
        if table.merge_key:
            df = repartition_by_bucket(df, table, layout.buckets)
        elif table.day_of:
            df = periods.repartition_by_period(df, table)
        self._set(
            table,
            parts=layout.without(partitions)
            | self._write(table, df, layout.buckets, hourly_from),
        )

    def widen(self, table: Table, column_types: Mapping[str, str]) -> None:
        """Add columns to the table's schema. They read as null in existing files and in rows written without them."""
        self._set(table, added=self.layout(table).added | column_types)

    def so_far(self) -> Snapshot:
        """Return a snapshot of the transaction's current state, unaffected by later writes."""
        return Snapshot(self.store, self.version, dict(self.layouts), dict(self.marks))

    def commit(self) -> Snapshot:
        """Atomically publish all writes and progress checkpoints."""
        return self.store.publish(self.version, self.layouts, self.marks)

    def _swap(
        self, table: Table, keys: MergeKeySet, updates_df: DataFrame | None
    ) -> None:
        """Rewrite the affected buckets by anti joining with `keys`, then unioning with `updates_df` if given."""
        if not keys.count:
            return
        layout = self.layout(table)
        num_buckets = self._buckets_with(table, 0 if updates_df is None else keys.count)
        if layout.buckets:
            unchanged_partitions = layout.without(
                layout.in_buckets(keys.buckets(layout.buckets))
            )
            result_df = self._join_buckets(
                table,
                keys,
                "left_anti",
                lambda df: repartition_by_bucket(df, table, num_buckets),
            )
            if num_buckets > layout.buckets:
                # Each new bucket is a subset of one old bucket, so splitting needs no shuffle.
                result_df = result_df.unionByName(
                    self._scan(table, unchanged_partitions)
                )
                unchanged_partitions = {}
        elif table.member_key:
            unchanged_partitions = {}
            result_df = repartition_by_bucket(
                _join_unbucketed(self.read(table), table, keys.rows, "left_anti"),
                table,
                num_buckets,
            )
        else:
            unchanged_partitions = {}
            result_df = self.read(table).join(
                keys.beside(num_buckets), list(table.merge_key), "left_anti"
            )
        if updates_df is not None:
            conformed_df = self._conform(table, updates_df)
            if keys.has_hot_key(num_buckets):
                result_df = result_df.unionByName(
                    repartition_by_bucket(conformed_df, table, num_buckets)
                )
            else:
                result_df = result_df.unionByName(
                    conformed_df.repartition(num_buckets, *table.merge_key)
                )
        self._set(
            table,
            landed=None,
            parts=unchanged_partitions | self._write(table, result_df, num_buckets),
            buckets=num_buckets,
        )

    def _buckets_with(self, table: Table, num_new_rows: int) -> int:
        return max(
            self.layout(table).buckets,
            buckets_for(self.size(table) + num_new_rows * buckets.ESTIMATED_ROW_BYTES),
        )

    def _lay_out(self, table: Table, df: DataFrame, num_buckets: int) -> None:
        bucketed_df = repartition_by_bucket(
            self._conform(table, df), table, num_buckets
        )
        self._set(
            table,
            landed=None,
            parts=self._write(table, bucketed_df, num_buckets),
            buckets=num_buckets,
        )

    def _set(self, table: Table, **changes: Any) -> None:
        self.layouts[table.name] = replace(self.layout(table), **changes)

    def _conform(self, table: Table, df: DataFrame) -> DataFrame:
        """Cast `df` to the stored schema. Runs before every write so that no file has an incompatible schema."""
        null_exprs = [
            f"NULL AS `{name}`"
            for name in self.layout(table).added
            if name not in df.columns
        ]
        return (df.selectExpr("*", *null_exprs) if null_exprs else df).selectExpr(
            *self.as_stored(table).casts
        )

    def _write(
        self,
        table: Table,
        df: DataFrame,
        num_buckets: int = 0,
        hourly_from: date = date.min,
    ) -> dict[str, int]:
        """Write `df` to a new directory and return the size of each partition in bytes."""
        write_dir = f"{_WRITE_PREFIX}{self.version}-{uuid.uuid4().hex}"
        df = self._conform(table, df)
        path = self.store.folder(table.name, write_dir).uri
        if table.merge_key:
            buckets.write_buckets(df, table, num_buckets, path)
        else:
            periods.write_time_partitions(df, table, path, hourly_from)
        return self.store.folder(table.name).sizes(
            write_dir,
            1 if table.merge_key else len(periods.get_partition_columns(table)),
        )


def _join_unbucketed(
    df: DataFrame, table: Table, keys: DataFrame, how: str
) -> DataFrame:
    """Semi or anti join `df` with `keys` when its rows are unbucketed or come from skewed buckets."""
    join_key = list(table.merge_key)
    distinct_keys_df = keys.select(join_key).distinct()
    if table.member_key:
        return join_skewed(
            df, distinct_keys_df, join_key, how, spread_by=table.member_key
        ).select(df.columns)
    return df.join(distinct_keys_df, join_key, how).select(df.columns)

"""Store keyed tables as Spark bucketed tables with one directory per bucket.

A row's bucket is `pmod(hash(key), buckets)`, matching Spark's hash partitioning. The directories let a job read
and rewrite only the buckets that contain its keys, and bucketing lets it join without shuffling stored rows.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthfeed.functions.sql import text_sql
from hearthfeed.operators.rows import union_by_name
from hearthfeed.schema.tables import Table

BUCKET_COLUMN = "bucket"
FEWEST_BUCKETS = 8
MAX_BUCKETS = 2**16
# A table's bucket count doubles when the average bucket exceeds this size.
BUCKET_BYTES = 64 * 2**20
# A bucket that exceeds this multiple of that size indicates a hot key rather than random variation.
SKEW_FACTOR = 4
# Sorted files are split into row groups of this many rows, so that a filter can skip most of a bucket.
ROW_GROUP_ROWS = 50_000
# Assumed size of a row that has not been written yet.
ESTIMATED_ROW_BYTES = 128


@dataclass(frozen=True)
class MergeKeySet:
    """Merge key values for a table, with their row `count` and the `hashes` that determine their buckets.

    `most_alike` is an upper bound on the frequency of any single key.
    """

    rows: DataFrame
    count: int
    hashes: frozenset[int]
    most_alike: int

    @classmethod
    def of(cls, table: Table, *dfs: DataFrame) -> MergeKeySet:
        """Build a key set from `dfs`. Only row counts per bucket, at `MAX_BUCKETS` granularity, reach the driver."""
        column_types = {column.name: column.type for column in table.attributes}
        keys_df = union_by_name(
            df.select(*(F.col(key).cast(column_types[key]) for key in table.merge_key))
            for df in dfs
        )
        bucket_counts = dict(
            keys_df.groupBy(bucket_id(table, MAX_BUCKETS)).count().collect()
        )
        return cls(
            keys_df,
            sum(bucket_counts.values()),
            frozenset(bucket_counts),
            max(bucket_counts.values(), default=0),
        )

    def buckets(self, buckets: int) -> set[int]:
        return {key_hash % buckets for key_hash in self.hashes}

    def has_hot_key(self, buckets: int) -> bool:
        """Return whether a single key may have more rows than one of `buckets` tasks should process."""
        return self.most_alike > max(
            BUCKET_BYTES / ESTIMATED_ROW_BYTES, self.count / buckets
        )

    def beside(self, buckets: int) -> DataFrame:
        """Return the distinct keys, one partition per bucket, as the build side of a shuffle hash join.

        Keys are normally deduplicated after repartitioning, which needs only one shuffle. That would send all
        duplicates of a hot key to one task, so in that case they are deduplicated map-side first.
        """
        if self.has_hot_key(buckets):
            return (
                self.rows.distinct()
                .repartition(buckets, *self.rows.columns)
                .hint("shuffle_hash")
            )
        return (
            self.rows.repartition(buckets, *self.rows.columns)
            .distinct()
            .hint("shuffle_hash")
        )


def buckets_for(size: int) -> int:
    """Return the number of buckets needed for a table of `size` bytes.

    The count is a power of two, so every bucket of a larger table maps to exactly one bucket of a smaller table
    with the same key: a listing's child rows are in the listing's bucket or in a subdivision of it.
    """
    required_buckets = 1 << (max(size - 1, 0) // BUCKET_BYTES).bit_length()
    return min(max(required_buckets, FEWEST_BUCKETS), MAX_BUCKETS)


def bucket_id(table: Table, buckets: int) -> Column:
    return F.pmod(F.hash(*table.merge_key), F.lit(buckets))


def bucket_in(folder: str) -> int:
    """Parse the bucket id from a bucket directory name."""
    return int(folder.rpartition("=")[2])


def crowded_buckets(sizes: dict[str, int], buckets: int) -> set[int]:
    """Return the skewed buckets that are too large for a single task, given the size of each directory."""
    bucket_sizes = defaultdict(int)
    for folder, size in sizes.items():
        bucket_sizes[bucket_in(folder)] += size
    baseline_size = max(BUCKET_BYTES, sum(bucket_sizes.values()) / buckets)
    return {
        bucket
        for bucket, size in bucket_sizes.items()
        if size > SKEW_FACTOR * baseline_size
    }


def repartition_by_bucket(df: DataFrame, table: Table, buckets: int) -> DataFrame:
    """Repartition so that each task writes one or two buckets. A hot key's rows are split across tasks."""
    if table.member_key:
        return df.repartitionByRange(
            buckets, bucket_id(table, buckets), *table.merge_key, *table.member_key
        )
    return df.repartition(buckets, *table.merge_key)


def write_buckets(df: DataFrame, table: Table, buckets: int, path: str) -> None:
    """Write a DataFrame that is already partitioned by bucket to `path`, with each file in the table's sort order."""
    writer = df.withColumn(BUCKET_COLUMN, bucket_id(table, buckets)).write.partitionBy(
        BUCKET_COLUMN
    )
    writer = writer.bucketBy(buckets, *table.merge_key).sortBy(
        *(table.sorted_by or table.merge_key)
    )
    if table.sorted_by:
        writer = writer.option("parquet.block.row.count.limit", ROW_GROUP_ROWS)
    with _temporary_table_name(df.sparkSession) as name:
        writer.saveAsTable(name, format="parquet", path=path)


def scan_buckets(
    spark: SparkSession, table: Table, buckets: int, base: str, folders: Iterable[str]
) -> DataFrame:
    """Read the given bucket directories under `base` as a DataFrame that Spark knows is bucketed by the merge key."""
    buckets_by_write_dir = defaultdict(list)
    for folder in folders:
        buckets_by_write_dir[folder.partition("/")[0]].append(str(bucket_in(folder)))
    path_glob = _glob_alternation(
        f"{write_dir}/{BUCKET_COLUMN}={_glob_alternation(bucket_ids)}"
        for write_dir, bucket_ids in buckets_by_write_dir.items()
    )
    with _temporary_table_name(spark) as name:
        spark.sql(f"""CREATE TABLE {name} ({table.ddl}) USING parquet
                CLUSTERED BY ({", ".join(table.merge_key)}) INTO {buckets} BUCKETS
                LOCATION {text_sql(f"{base}/{path_glob}")}""")
        return spark.table(name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only supports bucketing for catalog tables. The table is external, so dropping it does not delete its files.
    """
    name = f"hearthfeed_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _glob_alternation(patterns: Iterable[str]) -> str:
    return "{" + ",".join(patterns) + "}"

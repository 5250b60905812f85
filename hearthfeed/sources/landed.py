"""Readers for a landing directory of Parquet tables, each a file or directory named `<table>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthfeed.schema.tables import Table

_BATCH_BYTES_PER_CORE = 512 * 2**20


def table_path(data_dir: str, table: Table) -> str:
    return f"{str(data_dir).rstrip('/')}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a landed table using its declared schema."""
    return spark.read.schema(table.ddl).parquet(table_path(data_dir, table))


def stream_table(
    spark: SparkSession, data_dir: str, table: Table, **options: str | int
) -> DataFrame:
    """Read a landed table as a stream. `options` are passed to Spark's file source, e.g. `maxBytesPerTrigger`."""
    # The file source rejects a path to a single file, but accepts a glob that matches one.
    path_glob = table_path(data_dir, table).removesuffix("parquet") + "{parquet}"
    return spark.readStream.schema(table.ddl).options(**options).parquet(path_glob)


def stream_in_batches(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Like `stream_table`, but process any backlog in micro-batches sized to the cluster's parallelism."""
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return stream_table(spark, data_dir, table, maxBytesPerTrigger=batch_bytes)

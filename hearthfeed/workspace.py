"""Storage for job outputs and intermediate tables, and helpers for reusing computation across outputs.

Everything is written under the shared directory set by `spark.checkpoint.dir`, so a job never depends on
executor-local data.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from hearthfeed.files import ScratchFolder
from hearthfeed.session import is_local

T = TypeVar("T")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared working directory. Only a local session falls back to a temporary one."""
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="hearthfeed-"))
    return spark_context.getCheckpointDir()


def new_output_path(spark: SparkSession, name: str) -> str:
    """Return a unique path for the persistent output of a job run."""
    return f"{get_shared_dir(spark)}/hearthfeed/{name}-{uuid.uuid4().hex}"


def write_table(
    rows: DataFrame, path: str, partition_by: list[str] | None = None
) -> DataFrame:
    """Write `rows` as Parquet to a path that must not exist yet, and return the written table."""
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once into a scratch table that lasts until the application ends.

    Besides truncating lineage, this gives the planner accurate size statistics: it broadcasts the table
    only if it is small, and otherwise plans a regular shuffle join whose skewed partitions AQE can split.
    """
    return write_table(rows, f"{_get_scratch_folder(rows.sparkSession).uri}/rows")


@contextmanager
def staged(
    rows: DataFrame, partition_by: list[str] | None = None
) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the table on exit, so that streaming jobs do not accumulate scratch tables."""
    folder = _get_scratch_folder(rows.sparkSession)
    try:
        yield write_table(rows, f"{folder.uri}/rows", partition_by)
    finally:
        folder.discard()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache `rows` for the writes inside the block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _get_scratch_folder(spark: SparkSession) -> ScratchFolder:
    return ScratchFolder(spark, f"{get_shared_dir(spark)}/hearthfeed")

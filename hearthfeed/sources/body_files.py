"""Read request bodies from a spool directory of raw files, one body per file.

Spark's file sources skip empty files and names that start with a dot or an underscore, so tasks
list and read the spool directory through Arrow's file systems (local, HDFS, S3, GCS, Azure) instead.
Paths use the same format as in Spark, such as `s3a://bucket/spool`.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import replace
from itertools import batched
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthfeed.files import to_arrow_uri
from hearthfeed.ingest.admission import Gate
from hearthfeed.operators.rows import union_by_name
from hearthfeed.workspace import materialize

# Writers rename a file to this suffix once it is fully written.
FINISHED_SUFFIX = ".json"

_ENTRIES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 2**25


def list_spool_folder(
    spark: SparkSession, folder: str, percent_encoded: bool = False
) -> DataFrame:
    """Recursively list files in `folder`: `path`, `size`, `modified_at` (millisecond precision), `file_name`, `feed`.

    The feed is the name of the file's parent directory. Directories at each level are listed in parallel, so a
    large spool should be split across many, such as `<day>/<feed>`. With `percent_encoded`, names are decoded,
    and a single percent sign represents the empty name.
    """
    root_uri = to_arrow_uri(spark, folder)

    def get_basename(path: str) -> str:
        name = path.rpartition("/")[2]
        return unquote(name.removesuffix("%")) if percent_encoded else name

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(root_uri)
        for parent in (
            path or root for batch in batches for path in batch["path"].to_pylist()
        ):
            existing_entries = (
                entry
                for entry in iter_folder_entries(fs, parent)
                if entry.type != FileType.NotFound
            )
            for entries in batched(existing_entries, _ENTRIES_PER_BATCH):
                yield pa.record_batch(
                    {
                        "path": [entry.path for entry in entries],
                        "kind": [entry.type.name for entry in entries],
                        "size": [entry.size or 0 for entry in entries],
                        "millis": [(entry.mtime_ns or 0) // 10**6 for entry in entries],
                        "file_name": [get_basename(entry.path) for entry in entries],
                        "feed": [get_basename(parent)] * len(entries),
                    }
                )

    schema = "path string, kind string, size long, millis long, file_name string, feed string"
    levels = []
    pending_folders = spark.sql("SELECT '' AS path")
    while not pending_folders.isEmpty():
        levels.append(materialize(pending_folders.mapInArrow(list_folders, schema)))
        pending_folders = (
            levels[-1]
            .filter("kind = 'Directory'")
            .repartition(spark.sparkContext.defaultParallelism, "path")
        )
    files_df = union_by_name(levels).filter("kind = 'File'")
    return files_df.selectExpr(
        "path", "size", "timestamp_millis(millis) AS modified_at", "file_name", "feed"
    )


def iter_folder_entries(files: FileSystem, folder: str) -> Iterator[FileInfo]:
    """Yield a directory's entries. Local or mounted directories are paginated; Arrow lists others all at once."""
    if not isinstance(files, LocalFileSystem):
        yield from files.get_file_info(FileSelector(folder))
        return
    with os.scandir(folder) as entries:
        for page in batched(entries, _ENTRIES_PER_BATCH):
            yield from files.get_file_info([entry.path for entry in page])


def read_files(files_df: DataFrame, folder: str) -> DataFrame:
    """Add each file's bytes as a `content` column to the output of `list_spool_folder`."""
    spark = files_df.sparkSession
    root_uri = to_arrow_uri(spark, folder)

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, _ = FileSystem.from_uri(root_uri)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for num_read, path in enumerate(batch["path"].to_pylist(), 1):
                with fs.open_input_file(path) as file:
                    contents.append(file.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= _BYTES_PER_BATCH or num_read == len(batch):
                    yield batch[num_read - len(contents) : num_read].append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return files_df.repartition(num_partitions, "path").mapInArrow(
        read_contents, files_df.withColumn("content", F.lit(b"")).schema
    )


def file_id() -> Column:
    """Derive a deterministic event id from the feed and file name, so reruns do not log duplicate events."""
    uuid_regex_args = "'^(.{8})(.{4})(.{4})(.{4})(.{12}).*', '$1-$2-$3-$4-$5'"
    return F.expr(
        f"regexp_replace(sha2(concat(feed, '/', file_name), 256), {uuid_regex_args})"
    )


def files_to_deliveries(
    files: DataFrame, admission_filter: Gate = Gate(), seq: Column | int = 0
) -> DataFrame:
    """Convert completed, admitted files to deliveries, with `file_name` and a `repaired` flag for invalid UTF-8.

    The size limit applies to the raw bytes. These are then always decoded as UTF-8, with invalid sequences
    replaced by U+FFFD. `seq` breaks ties between files with the same timestamp.
    """
    completed_files = files.filter(F.col("file_name").endswith(FINISHED_SUFFIX))
    deliveries = completed_files.withColumns(
        {"delivery_id": file_id(), "seq": F.lit(seq).cast("bigint")}
    ).selectExpr(
        "delivery_id",
        "seq",
        "feed AS event_type",
        "modified_at AS received_at",
        "string(NULL) AS request_ip",
        "string(NULL) AS remote_ip",
        "string(content) AS body",
        "file_name",
    )
    # Files have no sender IP address, so disable the address rule.
    admitted = replace(admission_filter, address_rule=None).admit(deliveries)
    return admitted.withColumns(
        {"repaired": ~F.is_valid_utf8("body"), "body": F.make_valid_utf8("body")}
    )

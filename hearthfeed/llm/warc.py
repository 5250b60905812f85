"""Write pages to WARC archives with payload deduplication, and read archives back.

Executors stream the files through Arrow's file systems (local, HDFS, S3, GCS, Azure), one task per file.
Folders are given as Spark paths, such as `s3a://bucket/crawl`.
"""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hearthfeed.files import Folder, to_arrow_uri
from hearthfeed.llm.frames import Batches, ensure_min_partitions, to_utf8_bytes, written
from hearthfeed.llm.warc_format import read_records, serialize_record, sha1_base32
from hearthfeed.operators.membership import with_bloom_membership
from hearthfeed.operators.skew import join_skewed

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BUFFER_BYTES = 2**22
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "page_id": pa.string(),
        "original_id": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "fault": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> int:
    """Write one record per (`page_id`, `url`, `html`) row to a new or empty folder and return the record count.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is
    written as a response and the others as revisits. Pages that tie on that id are all responses, null ids
    sort lowest, and duplicate rows produce identical records. Null html becomes an empty payload and a null
    url becomes `about:blank`; spaces and control characters in urls are percent-encoded. Other columns are
    ignored, and pages are never split across records.

    Each task writes a temporary file and renames it on completion, so retries are idempotent.
    `_SUCCESS` marks a completed folder, which contains no archives if the input was empty.
    """
    arrow_uri = to_arrow_uri(pages.sparkSession, folder)
    target = Folder(pages.sparkSession, folder)
    if target.names(""):
        raise FileExistsError(f"{target.uri} is not empty")
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    captures = (
        ensure_min_partitions(
            pages.select(
                F.col("page_id").cast("long"),
                "url",
                to_utf8_bytes("html").alias("payload"),
            )
        )
        .withColumn("digest", F.sha2("payload", 256))
        .withColumn("capture", F.md5(F.to_json(F.struct("page_id", "url", "digest"))))
    )

    def write_partition(batches: Batches) -> Batches:
        fs, path = FileSystem.from_uri(arrow_uri)
        temp_path = f"{path}/.draft-{uuid.uuid4().hex}"
        record_count = 0
        fs.create_dir(path)
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as archive:
            for batch in batches:
                record_count += len(batch)
                for capture in batch.to_struct_array():
                    archive.write(_serialize_capture(capture.as_py(), warc_date))
        if record_count:
            fs.move(
                temp_path, f"{path}/pages-{TaskContext.get().partitionId():06}.warc.gz"
            )
        else:
            fs.delete_file(temp_path)
        yield pa.record_batch({"records": [record_count]})

    # Join only the rows that the Bloom filter flags as possible revisits, so other payloads avoid that shuffle.
    revisits = _find_revisits(captures, min_revisit_bytes)
    flagged = with_bloom_membership(captures, revisits, "capture", "may_revisit").drop(
        "digest"
    )
    joined = flagged.where("may_revisit").join(revisits, "capture", "left")
    output_rows = flagged.where("NOT may_revisit").unionByName(
        joined, allowMissingColumns=True
    )
    total_records = (
        output_rows.mapInArrow(write_partition, "records long")
        .agg(F.sum("records"))
        .first()[0]
    )
    target.create_text("_SUCCESS", "")
    return total_records or 0


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `*.warc.gz` files under `folder` as one row per record, with its location, main headers and payload.

    The payload is the record block without any HTTP header. `payload_bytes` and `payload_digest` (SHA-1, base32)
    are computed from it; all three are null for a revisit, which references its `original_id` instead. If a record
    fails decompression, is incorrectly framed or does not match a declared digest, `fault` holds the reason.
    """
    arrow_uri = to_arrow_uri(spark, folder)
    files = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )

    def read_files(batches: Batches) -> Batches:
        rows, buffered_bytes = [], 0
        for row in (
            row
            for batch in batches
            for uri in batch["uri"].to_pylist()
            for row in _read_archive_rows(uri, arrow_uri)
        ):
            rows.append(row)
            buffered_bytes += row["length"] + (row["payload_bytes"] or 0)
            if buffered_bytes >= _BUFFER_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    records = files.selectExpr("_metadata.file_path AS uri").mapInArrow(
        read_files, from_arrow_schema(_RECORD_SCHEMA)
    )
    return records.withColumns(
        {
            "page_id": F.col("page_id").try_cast("long"),
            "date": F.try_to_timestamp("date"),
        }
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Populate each revisit's `payload*` columns from its original, and add the original's page id as `refers_to`.

    These columns stay null if the original is missing or has a `fault`. Drop `payload` first if only its size
    and digest are needed.
    """
    records = written(records)
    payload_columns = [name for name in records.columns if name.startswith("payload")]
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    originals = (
        records.where(~is_revisit & F.col("fault").isNull())
        .select(
            F.col("record_id").alias("original_id"),
            F.col("page_id").alias("refers_to"),
            *payload_columns,
        )
        .dropDuplicates(["original_id"])
    )
    revisits = records.where(is_revisit).drop(*payload_columns)
    resolved = join_skewed(
        revisits, originals, ["original_id"], "left", spread_by=["archive", "offset"]
    )
    return records.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _find_revisits(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Map each duplicate capture to its `original` without shuffling payloads."""
    metadata = written(captures.where(F.length("payload") >= min_bytes).drop("payload"))
    latest_capture = F.max(F.struct("page_id", "capture", "url")).alias("original")
    originals = (
        metadata.groupBy("digest")
        .agg(latest_capture, F.count("*").alias("copies"))
        .where("copies > 1")
    )
    duplicates = join_skewed(metadata, originals, ["digest"], spread_by=["capture"])
    return written(
        duplicates.where("NOT page_id <=> original.page_id")
        .select("capture", "original")
        .distinct()
    )


def _serialize_capture(capture: Mapping, warc_date: str) -> bytes:
    payload = capture["payload"]
    original = capture["original"]
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _format_record_id(capture),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _format_target_uri(capture),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Page-ID": capture["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return serialize_record(headers, http_header.encode() + payload)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _format_record_id(original),
        "WARC-Refers-To-Target-URI": _format_target_uri(original),
        "WARC-Refers-To-Date": warc_date,
    }
    return serialize_record(headers | revisit_headers, http_header.encode())


def _format_record_id(capture: Mapping) -> str:
    return f"<{uuid.UUID(capture['capture'], version=3).urn}>"


def _format_target_uri(capture: Mapping) -> str:
    return re.sub(
        r"[\x00-\x20\x7f]",
        lambda match: quote(match[0]),
        capture["url"] or "about:blank",
    )


def _read_archive_rows(uri: str, arrow_uri: str) -> Iterator[dict]:
    """Yield one row per record of the file at the Spark `uri`, using the Arrow file system for `arrow_uri`."""
    fs, path = FileSystem.from_uri(
        urlsplit(arrow_uri)._replace(path=urlsplit(uri).path).geturl()
    )
    with io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES) as stream:
        for record in read_records(stream):
            get_header = record.headers.get
            payload = None if get_header("warc-type") == "revisit" else record.payload
            yield {
                "archive": uri,
                "offset": record.offset,
                "length": record.length,
                "record_id": get_header("warc-record-id"),
                "record_type": get_header("warc-type"),
                "date": get_header("warc-date"),
                "url": get_header("warc-target-uri"),
                "page_id": get_header("page-id"),
                "original_id": get_header("warc-refers-to"),
                "payload": payload,
                "payload_bytes": None if payload is None else len(payload),
                "payload_digest": None if payload is None else sha1_base32(payload),
                "fault": record.fault,
            }

"""Small-file I/O on any file system Spark is configured for (HDFS, object stores, local)."""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Callable
from urllib.parse import quote, urlencode

from pyspark.sql import SparkSession

# Maps Hadoop file system URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {
    "abfs": "abfs",
    "abfss": "abfss",
    "file": "file",
    "gs": "gs",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "s3n": "s3",
    "viewfs": "viewfs",
}


class Folder:
    """A directory accessed through the Hadoop FileSystem API. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._hadoop_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, independent of the working directory."""
        return self._fs.makeQualified(self._path).toString()

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def names(self, prefix: str) -> list[str]:
        """Return the sorted names of the entries that start with `prefix`."""
        return sorted(
            status.getPath().getName()
            for status in self._fs.globStatus(self._child(f"{prefix}*"))
        )

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._fs.getContentSummary(self._path).getLength()

    def sizes(self, name: str, depth: int) -> dict[str, int]:
        """Return the Parquet size in bytes of each directory `depth` levels under `name`, keyed by relative path."""
        bytes_by_dir = Counter()
        for status in self._fs.globStatus(
            self._child(f"{name}{'/*' * depth}/*.parquet")
        ):
            bytes_by_dir[
                "/".join(status.getPath().toString().split("/")[-depth - 2 : -1])
            ] += status.getLen()
        return dict(sorted(bytes_by_dir.items()))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a text file; raise FileExistsError if it already exists."""
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.uri}/{name}")

    def _child(self, name: str):
        return self._hadoop_path(self._path, name)


class ScratchFolder(Folder):
    """A uniquely named temporary directory under `parent`, deleted on application exit unless discarded earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/scratch-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def discard(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a Spark path to a URI that tasks can pass to `pyarrow.fs.FileSystem.from_uri`.

    File systems that Arrow does not support are rejected here, before any task starts. For S3, the endpoint and
    region come from the session's `fs.s3a` settings. Access keys are never included, because the URI is serialized
    with every task. Arrow resolves credentials as the AWS SDK does, from the executor's environment, profile or role.
    """
    uri = (
        path if re.match(r"[A-Za-z][\w+.-]*://[^/]", path) else Folder(spark, path).uri
    )
    scheme, _, rest = uri.partition(":")
    if scheme.lower() not in _ARROW_SCHEMES:
        raise ValueError(
            f"tasks cannot open {uri}; use a folder on one of {', '.join(_ARROW_SCHEMES)}"
        )
    arrow_uri = (
        f"{_ARROW_SCHEMES[scheme.lower()]}:{quote(rest.rstrip('/'), safe=':/@')}"
    )
    if not arrow_uri.startswith("s3:"):
        return arrow_uri
    options = _get_s3_options(
        spark._jsparkSession.sessionState().newHadoopConf().get,
        bucket=rest.split("/")[2],
    )
    return f"{arrow_uri}?{urlencode(options)}" if options else arrow_uri


def _get_s3_options(
    get_hadoop_conf: Callable[[str], str | None], bucket: str
) -> dict[str, str]:
    """Return the Arrow S3 options for a bucket. As in Hadoop, per-bucket settings override global ones."""

    def get_conf(name: str) -> str:
        return (
            get_hadoop_conf(f"fs.s3a.bucket.{bucket}.{name}")
            or get_hadoop_conf(f"fs.s3a.{name}")
            or ""
        )

    protocol, _, endpoint = get_conf("endpoint").rpartition("://")
    options = {
        "region": get_conf("endpoint.region"),
        "endpoint_override": endpoint.rstrip("/"),
        "scheme": protocol
        or ("http" if get_conf("connection.ssl.enabled").lower() == "false" else ""),
    }
    return {name: value for name, value in options.items() if value}

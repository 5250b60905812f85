"""Read and write deliveries as JSON Lines files partitioned by day, the receiver's landing format."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthfeed.functions.times import utc_day
from hearthfeed.operators.rows import with_column_once
from hearthfeed.schema.tables import DAY_COLUMN, DELIVERIES

# Spark's default format truncates receive times to milliseconds, which would lose arrival order.
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


@dataclass(frozen=True)
class ParsedLines:
    """Parse result: valid records in `deliveries`, and corrupt ones in `damaged` as (`file_name`, `line`)."""

    deliveries: DataFrame
    damaged: DataFrame

    def quarantine(self, path: str) -> DataFrame:
        """Append the corrupt records to the table at `path` and return the valid deliveries."""
        self.damaged.write.mode("append").parquet(path)
        return self.deliveries


def write_json_lines(deliveries: DataFrame, path: str) -> None:
    """Write deliveries as JSON Lines, partitioned by UTC day received. The path must not already exist."""
    dated_df = deliveries.select(
        *DELIVERIES.columns, utc_day("received_at").alias(DAY_COLUMN)
    )
    dated_df.write.partitionBy(DAY_COLUMN).json(
        path, timestampFormat=_TIME_FORMAT, ignoreNullFields=False
    )


def read_json_lines(spark: SparkSession, path: str) -> ParsedLines:
    """Recursively read the files under `path` using the deliveries schema."""
    return _split_valid_and_corrupt(spark.read.text(path, recursiveFileLookup=True))


def stream_json_lines(spark: SparkSession, path: str) -> ParsedLines:
    """Stream the files under `path`. Valid and corrupt records are separate streams, so each needs its own sink."""
    return _split_valid_and_corrupt(
        spark.readStream.text(path, recursiveFileLookup=True)
    )


def _split_valid_and_corrupt(lines_df: DataFrame) -> ParsedLines:
    """Parse lines into valid and corrupt records. Well-formed JSON missing a required column counts as corrupt."""
    options = {"columnNameOfCorruptRecord": "_damaged", "allowSingleQuotes": "false"}
    # If the newline between two records is missing, Spark would silently parse only the first.
    is_single_value = F.expr("json_array_length(concat('[', value, ']')) = 1")
    record = F.when(
        is_single_value,
        F.from_json("value", f"{DELIVERIES.ddl}, _damaged string", options),
    )
    parsed_df = with_column_once(
        lines_df.select("value", F.col("_metadata.file_path").alias("file_name")),
        "record",
        record,
    )
    not_null_sql = " AND ".join(
        f"record.{column.name} IS NOT NULL"
        for column in DELIVERIES.attributes
        if column.required
    )
    is_valid = F.expr(f"record._damaged IS NULL AND {not_null_sql}")
    return ParsedLines(
        parsed_df.filter(is_valid).select("record.*").drop("_damaged"),
        parsed_df.filter(~is_valid).selectExpr("file_name", "value AS line"),
    )


def count_delivery_copies(deliveries: DataFrame) -> DataFrame:
    """Return one row per distinct delivery with its envelope, body hash and number of landed `copies`."""
    hashed_df = deliveries.withColumn("body_sha256", F.sha2("body", 256)).drop("body")
    return hashed_df.groupBy(hashed_df.columns).agg(F.count("*").alias("copies"))

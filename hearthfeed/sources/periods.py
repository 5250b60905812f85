"""Helpers for tables partitioned by UTC day or hour.

Hours are counted from the Unix epoch. In an hourly table, a day that retention has already
pruned has the single partition `received_hour=all`.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthfeed.functions.times import (
    HOUR,
    epoch_hour,
    epoch_hours_of_day,
    micros,
    utc_day,
)
from hearthfeed.schema.tables import DAY_COLUMN, Table

HOUR_COLUMN = "received_hour"
WHOLE_DAY = "all"

# Epoch hours in ascending order, e.g. a range.
Hours = Sequence[int]


def get_partition_columns(table: Table) -> dict[str, str]:
    """Return the name and type of each time partition column, outermost first."""
    if not table.day_of:
        return {}
    return (
        {DAY_COLUMN: "date", HOUR_COLUMN: "string"}
        if table.hourly
        else {DAY_COLUMN: "date"}
    )


def get_partition_hours(partition_path: str) -> range:
    """Return the epoch hours that a partition covers."""
    partition_spec = dict(segment.split("=") for segment in partition_path.split("/"))
    hours = epoch_hours_of_day(date.fromisoformat(partition_spec[DAY_COLUMN]))
    hour = partition_spec.get(HOUR_COLUMN, WHOLE_DAY)
    return hours if hour == WHOLE_DAY else hours[int(hour) : int(hour) + 1]


def overlaps_hours(partition_path: str, hours: Hours) -> bool:
    partition_hours = get_partition_hours(partition_path)
    return bisect_left(hours, partition_hours.start) < bisect_left(
        hours, partition_hours.stop
    )


def build_hour_range_filter(table: Table, hours: Hours) -> Column:
    """Build a predicate spanning the first through the last of `hours` that can be pushed down to Parquet."""
    if not hours:
        return F.lit(False)
    start, end = (
        F.timestamp_micros(F.lit(hour * micros(HOUR)))
        for hour in (hours[0], hours[-1] + 1)
    )
    return (F.col(table.day_of) >= start) & (F.col(table.day_of) < end)


def with_day_column(df: DataFrame, table: Table) -> DataFrame:
    return df.withColumn(DAY_COLUMN, utc_day(table.day_of)) if table.day_of else df


def repartition_by_period(df: DataFrame, table: Table) -> DataFrame:
    """Rebalance shuffled rows by day or hour before a write, so that tasks don't each open a file per partition."""
    period = epoch_hour(table.day_of) if table.hourly else utc_day(table.day_of)
    return df.withColumn("_period", period).hint("rebalance", "_period").drop("_period")


def write_time_partitions(
    df: DataFrame, table: Table, path: str, hourly_from: date
) -> None:
    """Write `df` to `path`, partitioned by time. Days before `hourly_from` are not split by hour."""
    df = with_day_column(df, table)
    if table.hourly:
        hour = F.lpad(
            F.pmod(epoch_hour(table.day_of), F.lit(24)).cast("string"), 2, "0"
        )
        is_before_cutoff = F.expr(f"{DAY_COLUMN} < DATE '{hourly_from}'")
        df = df.withColumn(
            HOUR_COLUMN, F.when(is_before_cutoff, WHOLE_DAY).otherwise(hour)
        )
    df.write.partitionBy(*get_partition_columns(table)).parquet(path)

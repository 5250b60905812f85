"""Process landed deliveries in bounded batches, shuffling each body only once.

The backlog is ordered by hour received, then by a hash of the delivery id, and range-partitioned evenly into
batches and tasks. As a result, duplicates go to the same task, each task writes to only one or two hourly
partitions of the event log, and a large hour is split across as many batches as it needs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthfeed.functions.times import epoch_hour
from hearthfeed.ingest.admission import Gate
from hearthfeed.operators.rows import union_by_name
from hearthfeed.schema.tables import EVENTS
from hearthfeed.sources.store import Snapshot
from hearthfeed.workspace import staged

BATCH_ROWS_PER_CORE = 200_000
_MIN_ROWS_PER_TASK = 50
_MAX_ROWS_PER_TASK = 50_000


def iter_delivery_batches(
    deliveries: DataFrame,
    admission_filter: Gate,
    snapshot: Snapshot,
    *,
    whole_log: bool = False,
    batch_rows: int | None = None,
) -> Iterator[DataFrame]:
    """Yield batches of admitted, deduplicated deliveries, oldest hours first.

    `is_logged` flags deliveries already in the event log of `snapshot`. `batch_rows` is the approximate maximum
    batch size; the default scales with the cluster's parallelism. Regardless of the number of batches, the logged
    ids and the landed bodies are each scanned once: a single pass stages both in a table partitioned by batch.

    Duplicates share a receive time, so the log scan is pruned to the backlog's hours unless `whole_log` is set.
    A landed log has no partitions to prune and is always scanned in full.
    """
    deliveries = deliveries.filter(
        F.col("event_type").isin(admission_filter.feed_names)
    )
    counts_by_hour = dict(
        sorted(deliveries.groupBy(epoch_hour("received_at")).count().collect())
    )
    if not counts_by_hour:
        return
    total_rows = sum(counts_by_hour.values())
    num_cores = deliveries.sparkSession.sparkContext.defaultParallelism
    num_batches = math.ceil(
        total_rows / (batch_rows or BATCH_ROWS_PER_CORE * num_cores)
    )
    rows_per_batch = math.ceil(total_rows / num_batches)
    # Round up to full task waves: every pass over a batch uses this task count, and a partial wave takes as long as a full one.
    num_waves = math.ceil(rows_per_batch / (_MAX_ROWS_PER_TASK * num_cores))
    num_tasks = min(
        num_waves * num_cores, math.ceil(rows_per_batch / _MIN_ROWS_PER_TASK)
    )

    event_log = snapshot.read(
        EVENTS,
        None if whole_log or snapshot.layout(EVENTS).landed else list(counts_by_hour),
    )
    logged_ids = deliveries.select("delivery_id", "received_at").join(
        event_log.selectExpr("id AS delivery_id"), "delivery_id"
    )
    task_id = F.least(
        (
            _estimate_row_offset(counts_by_hour)
            * (num_batches * num_tasks / total_rows)
        ).cast("int"),
        F.lit(num_batches * num_tasks - 1),
    )
    combined_df = union_by_name(
        [admission_filter.admit(deliveries), logged_ids]
    ).withColumn("_task", task_id)
    if num_batches == 1:
        yield _deduplicate_deliveries(combined_df, num_tasks)
        return
    with staged(
        combined_df.withColumn("_batch", F.expr(f"_task DIV {num_tasks}")), ["_batch"]
    ) as backlog:
        for batch_index in range(num_batches):
            yield _deduplicate_deliveries(
                backlog.filter(F.col("_batch") == batch_index).drop("_batch"), num_tasks
            )


def _deduplicate_deliveries(df: DataFrame, num_tasks: int) -> DataFrame:
    """Deduplicate and set `is_logged` in one shuffle, using marker rows for logged ids to avoid joining bodies."""
    is_marker = F.isnull("body")
    markers_first = Window.partitionBy("_task", "delivery_id").orderBy(is_marker.desc())
    return (
        df.repartitionById(num_tasks, "_task")
        .withColumn("is_logged", F.lag(is_marker).over(markers_first))
        .filter(~is_marker & ~F.col("is_logged").eqNullSafe(False))
        .withColumn("is_logged", F.isnotnull("is_logged"))
        .drop("_task")
    )


def _estimate_row_offset(counts_by_hour: dict[int, int]) -> Column:
    """Estimate each row's offset in the backlog when ordered by hour, then by a hash of the delivery id."""
    hour_ranges = zip(
        counts_by_hour.items(),
        accumulate(counts_by_hour.values(), initial=0),
        strict=False,
    )
    map_entries = ", ".join(
        f"{hour}L, array({offset}D, {count}D)" for (hour, count), offset in hour_ranges
    )
    hour_range = F.expr(f"map({map_entries})")[epoch_hour("received_at")]
    return hour_range[0] + hour_range[1] * (F.hash("delivery_id") / 2.0**32 + 0.5)

"""Helpers for inspecting Spark query plans and their shuffle and scan metrics."""

from __future__ import annotations

import re
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def get_formatted_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_shuffled_columns(plan: str) -> list[set[str]]:
    """Return the input columns of each shuffle exchange in a formatted plan."""
    return [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(r"\) Exchange\nInput \[\d+]: (.*)", plan)
    ]


def get_broadcast_columns(plan: str) -> list[set[str]]:
    """Return the input columns of each broadcast exchange in a formatted plan."""
    inputs = re.findall(r"\) BroadcastExchange\nInput \[\d+]: (.*)", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


@contextmanager
def plans_run(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the formatted plan of every query executed in the block. The yielded list is populated on exit."""

    def get_executions():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return spark._jsparkSession.sharedState().statusStore().executionsList()

    spark.conf.set("spark.sql.ui.explainMode", "formatted")
    spark.range(1).collect()
    baseline_id = get_executions().last().executionId()
    plans = []
    yield plans
    newest_first = get_executions().reverseIterator()
    while (execution := newest_first.next()).executionId() > baseline_id:
        plans.append(execution.physicalPlanDescription())


def count_scanned_rows(df: DataFrame) -> int:
    """Execute a shuffle-free query and return its scan's output row count after data skipping."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written by the application so far."""
    context = spark._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    # The status store only refreshes task metrics periodically.
    time.sleep(0.2)
    spark.range(1).collect()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorList(False).head().totalShuffleWrite()

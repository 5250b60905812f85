"""Run one service cycle: ingest the landed deliveries, then apply retention."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from hearthfeed.defaults import PROVIDER
from hearthfeed.functions.sql import array_sql
from hearthfeed.ingest.admission import Gate
from hearthfeed.operators.rows import count_table_rows
from hearthfeed.plans.ingest import stage_deliveries
from hearthfeed.plans.retention import stage_payload_budget, stage_retention
from hearthfeed.retention.rules import RetentionPolicy
from hearthfeed.schema.tables import STORED_TABLES
from hearthfeed.sources.store import Transaction, Snapshot, Store


def run_cycle(
    store: Store,
    deliveries: DataFrame,
    now: datetime,
    admission_filter: Gate = Gate(),
    policy: RetentionPolicy = RetentionPolicy(),
    provider: str = PROVIDER,
) -> DataFrame:
    """Ingest deliveries, apply retention and enforce the payload budget.

    Ingest and retention are one commit each. `now` identifies the cycle: rerunning it after an
    interruption skips the committed steps and reports the same counts.

    Returns each table's row count before ingest, after ingest and after retention.
    """

    def ingest(draft: Transaction) -> None:
        stage_deliveries(draft, deliveries, admission_filter, provider)

    def apply_retention(draft: Transaction) -> None:
        stage_retention(draft, now, policy)
        stage_payload_budget(draft, policy)

    ingest_snapshot = _run_step_once(store, "cycle:ingest", now, ingest)
    retention_snapshot = _run_step_once(store, "cycle:retention", now, apply_retention)
    return _summarize_stage_counts(
        {
            "rows_before": store.snapshot(ingest_snapshot.version - 1),
            "rows_after_ingest": ingest_snapshot,
            "rows_after_retention": retention_snapshot,
        }
    )


def _run_step_once(
    store: Store, step: str, now: datetime, stage_writes: Callable[[Transaction], None]
) -> Snapshot:
    """Run and commit `step` unless it is already checkpointed for `now`, and return its snapshot."""
    draft = store.begin()
    checkpoint = draft.marks.get(step)
    if checkpoint and checkpoint["now"] == now.isoformat():
        return store.snapshot(checkpoint["version"])
    stage_writes(draft)
    draft.marks[step] = {"now": now.isoformat(), "version": draft.version}
    return draft.commit()


def _summarize_stage_counts(stage_snapshots: dict[str, Snapshot]) -> DataFrame:
    counts_df = count_table_rows(
        {
            f"{table.name}_{stage}": snapshot.read(table)
            for table in STORED_TABLES
            for stage, snapshot in stage_snapshots.items()
        }
    )
    row_exprs = (
        f"struct('{table.name}' AS table_name, {', '.join(f'{table.name}_{stage} AS {stage}' for stage in stage_snapshots)})"
        for table in STORED_TABLES
    )
    return counts_df.selectExpr(f"inline({array_sql(row_exprs)})")

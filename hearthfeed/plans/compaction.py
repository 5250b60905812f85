"""Compact the small files that repeated appends leave in a partition. Upserted tables have none."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from datetime import date
from functools import partial

from hearthfeed.schema.tables import Table
from hearthfeed.sources.periods import WHOLE_DAY
from hearthfeed.sources.store import Transaction, TableLayout, Snapshot, Store
from hearthfeed.workspace import run_concurrently

# Larger folders are skipped, so a row is rewritten only a few times however often compaction runs.
SMALL_FOLDER_BYTES = 32 * 2**20


def compact_tables(store: Store, tables: Iterable[Table]) -> Snapshot:
    """Compact each partition's small folders in one commit, without changing any rows.

    A keyed table still in its landed layout is also bucketed, so its first upsert avoids that shuffle.
    """
    draft = store.begin()
    stage_compaction(draft, tables)
    return draft.commit()


def stage_compaction(draft: Transaction, tables: Iterable[Table]) -> None:
    """Stage the writes for `compact_tables` without committing."""

    def compact_table(table: Table) -> None:
        if table.merge_key and draft.layout(table).landed:
            draft.replace(table, draft.read(table))
        fragmented_parts = _find_fragmented_folders(draft.layout(table))
        if daily_parts := [
            part for part in fragmented_parts if part.endswith(f"={WHOLE_DAY}")
        ]:
            draft.regroup(table, daily_parts, hourly_from=date.max)
        if other_parts := [
            part for part in fragmented_parts if part not in daily_parts
        ]:
            draft.regroup(table, other_parts)

    run_concurrently(
        draft.store.spark, *(partial(compact_table, table) for table in tables)
    )


def _find_fragmented_folders(layout: TableLayout) -> list[str]:
    """Return the small folders of every partition that has more than one."""
    small_parts_by_partition = defaultdict(list)
    for part, size in layout.parts.items():
        if size < SMALL_FOLDER_BYTES:
            small_parts_by_partition[part.partition("/")[2]].append(part)
    return [
        part
        for parts in small_parts_by_partition.values()
        if len(parts) > 1
        for part in parts
    ]

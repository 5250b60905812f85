"""Add columns to the listing tables and backfill them from the payloads retained in the event log."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthfeed.audit.differences import get_logged_deliveries
from hearthfeed.ingest.added_columns import MIGRATION_PREFIX, NewColumn
from hearthfeed.ingest.bodies import map_reduce_parsed_bodies
from hearthfeed.ingest.classify import classify
from hearthfeed.ingest.versions import CHILD_ARRAYS, extract_event_versions
from hearthfeed.operators.ranking import latest_per_key
from hearthfeed.operators.rows import spread
from hearthfeed.operators.skew import join_skewed
from hearthfeed.schema.tables import EVENTS, LISTINGS, Table, attributes
from hearthfeed.sources.store import Transaction, Snapshot, Store
from hearthfeed.workspace import run_concurrently, staged

_SOURCE_KEY = ["id", "last_webhook_event_id"]


@dataclass(frozen=True)
class Migration:
    """A set of columns added together. The store records the applied migration under `name`."""

    name: str
    columns: tuple[NewColumn, ...]

    def __post_init__(self) -> None:
        if not re.fullmatch(r"\w+", self.name, re.ASCII):
            raise ValueError(f"{self.name!r} cannot name a migration")
        if not self.columns or len(
            {(column.table, column.name) for column in self.columns}
        ) < len(self.columns):
            raise ValueError("a migration needs one or more distinct columns")

    @property
    def outcomes(self) -> Table:
        """The table holding each listing's backfill `status`: 'no_event', 'no_payload', 'no_source' or 'sourced'."""
        return Table(f"migration_{self.name}", attributes(id="string", status="string"))

    def by_table(self) -> dict[Table, list[NewColumn]]:
        return {
            column.table: [
                other for other in self.columns if other.table == column.table
            ]
            for column in self.columns
        }


def migrate(store: Store, migration: Migration, refill: bool = False) -> Snapshot:
    """Add and backfill the new columns in one commit, preserving all existing rows and values.

    Each listing is backfilled from its last valid version in the event it references, provided that event had
    no error and its payload is still retained and valid. Rows without a source stay null, and buckets with no
    sourced rows are not rewritten. Afterwards, every job that applies deliveries also populates the columns, so
    rerunning a recorded migration is a no-op unless `refill` is set to backfill from events logged since.
    """
    base_snapshot = store.snapshot()
    migration_key = MIGRATION_PREFIX + migration.name
    definition = [column.definition for column in migration.columns]
    if base_snapshot.marks.get(migration_key, definition) != definition:
        raise ValueError(
            f"{store.root} has had another migration named {migration.name}"
        )
    if migration_key not in base_snapshot.marks and any(
        column.name in base_snapshot.layout(column.table).added
        for column in migration.columns
    ):
        raise ValueError(
            f"another migration has already added a column of {migration.name}"
        )
    if migration_key in base_snapshot.marks and not refill:
        return base_snapshot

    draft = base_snapshot.draft()
    source_keys_df = base_snapshot.read(LISTINGS).select(_SOURCE_KEY)
    deduplicate = partial(latest_per_key, keys=_SOURCE_KEY, order=["item_pos"])
    versions_df = map_reduce_parsed_bodies(
        spread(get_logged_deliveries(base_snapshot.read(EVENTS))),
        partial(_extract_new_values, migration),
        deduplicate,
    )
    with staged(versions_df.join(source_keys_df, _SOURCE_KEY, "left_semi")) as sources:
        backfill_tasks = (
            partial(_backfill_columns, draft, table, columns, sources)
            for table, columns in migration.by_table().items()
        )
        run_concurrently(
            store.spark,
            *backfill_tasks,
            lambda: draft.replace(
                migration.outcomes, _summarize_outcomes(base_snapshot, sources)
            ),
        )
    draft.marks[migration_key] = definition
    return draft.commit()


def _extract_new_values(migration: Migration, parsed: DataFrame) -> DataFrame:
    """Return each valid version with one array column per table, holding its row keys and new values."""
    valid_df = extract_event_versions(
        classify(parsed), columns=(), added=migration.columns
    ).filter("reason IS NULL")
    table_exprs = (
        f"{_rows_sql(table, columns)} AS {table.name}"
        for table, columns in migration.by_table().items()
    )
    return valid_df.selectExpr(*_SOURCE_KEY, "arrival.item_pos", *table_exprs)


def _rows_sql(table: Table, columns: list[NewColumn]) -> str:
    """Build SQL for an array with one struct (member key and new values) for each of a version's rows in `table`."""
    fields = ", ".join(
        f"entry.`{name}`"
        for name in (*table.member_key, *(column.name for column in columns))
    )
    return f"transform({CHILD_ARRAYS.get(table, 'array(added)')}, entry -> struct({fields}))"


def _backfill_columns(
    draft: Transaction, table: Table, columns: list[NewColumn], sources: DataFrame
) -> None:
    draft.widen(table, {column.name: column.type for column in columns})
    new_values_df = sources.selectExpr(
        f"id AS {table.merge_key[0]}", f"inline({table.name})"
    )
    existing_df = draft.lookup(table, new_values_df).drop(
        *(column.name for column in columns)
    )
    with staged(
        existing_df.join(new_values_df, list(table.primary_key), "left")
    ) as backfilled_df:
        draft.upsert(table, backfilled_df)


def _summarize_outcomes(snapshot: Snapshot, sources: DataFrame) -> DataFrame:
    events_df = snapshot.read(EVENTS).selectExpr(
        "id AS last_webhook_event_id", "payload IS NOT NULL AS has_payload"
    )
    listing_events_df = join_skewed(
        snapshot.read(LISTINGS).select(_SOURCE_KEY),
        events_df,
        _SOURCE_KEY[1:],
        "left",
        spread_by=["id"],
    )
    status_sql = """CASE WHEN has_payload IS NULL THEN 'no_event' WHEN NOT has_payload THEN 'no_payload'
                     WHEN item_pos IS NULL THEN 'no_source' ELSE 'sourced' END AS status"""
    return listing_events_df.join(
        sources.select("id", "item_pos"), "id", "left"
    ).selectExpr("id", status_sql)

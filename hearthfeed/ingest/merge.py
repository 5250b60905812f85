"""Merge events and versions into the store: append to the event log, upsert listings, replace child rows."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthfeed.defaults import PROVIDER
from hearthfeed.ingest.added_columns import NewColumn, get_added_columns
from hearthfeed.ingest.admission import Gate
from hearthfeed.ingest.bodies import apply_to_parsed_bodies, map_reduce_parsed_bodies
from hearthfeed.ingest.classify import classify, to_log_rows
from hearthfeed.ingest.feeds import LISTING_FEEDS, Feed
from hearthfeed.ingest.versions import (
    CHILD_ARRAYS,
    extract_event_versions,
    prune_child_arrays,
    extract_table_rows,
)
from hearthfeed.operators.ranking import latest_per_key
from hearthfeed.operators.rows import spread, union_by_name
from hearthfeed.schema.tables import (
    ARRIVALS,
    EVENTS,
    IMAGES,
    LISTINGS,
    PRICE_POINTS,
    REJECTS,
    Table,
)
from hearthfeed.sources.store import Transaction, Snapshot
from hearthfeed.workspace import run_concurrently, staged

LISTING_TABLES = (LISTINGS, IMAGES, PRICE_POINTS)
MERGED_TABLES = (*LISTING_TABLES, ARRIVALS, REJECTS)
# Columns that identify a version's source and determine whether it is the latest storable one.
_LINEAGE_COLUMNS = (
    "id",
    "last_webhook_event_id",
    "last_received_at",
    "export_id",
    "arrival",
    "reason",
)


def winners(versions: DataFrame) -> DataFrame:
    """Return each listing's latest storable version by arrival order, ignoring the sender's timestamps.

    Rejected versions are filtered out first so that they cannot mask an earlier storable version.
    """
    return latest_per_key(versions.filter("reason IS NULL"), ["id"], ["arrival"])


def materialize_latest_versions(
    admitted_deliveries: DataFrame,
    feeds: Sequence[Feed] = LISTING_FEEDS,
    provider: str = PROVIDER,
    columns: Collection[str] | None = None,
    added: Sequence[NewColumn] = (),
) -> DataFrame:
    """Materialize each listing's latest storable version, keeping only lineage and `columns` if specified."""

    def extract_versions(parsed: DataFrame) -> DataFrame:
        versions = extract_event_versions(
            classify(parsed, feeds), provider, columns, added
        )
        return (
            versions
            if columns is None
            else versions.select(*dict.fromkeys((*_LINEAGE_COLUMNS, *columns)))
        )

    return map_reduce_parsed_bodies(
        spread(admitted_deliveries), extract_versions, winners
    )


def contenders(versions: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the latest storable version per listing and `per` key, plus the deduplicated rejected versions.

    Reapplying this to the union of per-batch results is equivalent to applying it to all versions at once.
    """
    keyed_versions = versions.withColumn(
        "rejected", F.expr("if(reason IS NOT NULL, arrival, NULL)")
    )
    return latest_per_key(keyed_versions, ["id", "rejected", *per], ["arrival"]).drop(
        "rejected"
    )


@contextmanager
def still_due(latest: DataFrame, snapshot: Snapshot) -> Iterator[DataFrame]:
    """Yield `latest`, a `contenders` result, without storable versions that arrived no later than those in `snapshot`.

    This makes the merge independent of how versions are batched, delayed or replayed. Landed rows are treated as
    older than all versions. The few stale versions are found using only `id` and `arrival`, reading only the
    buckets of the affected listings.
    """
    if not snapshot.has(ARRIVALS):
        yield latest
        return
    incoming_arrivals = latest.filter("reason IS NULL").select("id", "arrival")
    applied_arrivals = snapshot.lookup(ARRIVALS, incoming_arrivals).withColumnRenamed(
        "arrival", "applied"
    )
    with staged(
        incoming_arrivals.join(applied_arrivals, "id")
        .filter("arrival <= applied")
        .drop("applied")
    ) as stale_arrivals:
        yield (
            latest
            if stale_arrivals.isEmpty()
            else latest.join(stale_arrivals, ["id", "arrival"], "left_anti")
        )


def append_events(draft: Transaction, events: DataFrame) -> None:
    """Append events to the event log. The caller must ensure that they are not already logged."""
    draft.append(EVENTS, to_log_rows(events))


class ListingMerger(ExitStack):
    """Stages versions from any number of batches in scratch tables, so that each bucket is rewritten only once."""

    def __init__(self) -> None:
        super().__init__()
        self._gathered: list[DataFrame] = []

    def add(self, versions: DataFrame) -> None:
        self._gathered.append(self.enter_context(staged(contenders(versions))))

    def apply(
        self,
        draft: Transaction,
        tables: Sequence[Table] = LISTING_TABLES,
        after_stored: bool = False,
    ) -> None:
        """Upsert each listing's latest storable version, replace its child rows, and record rejected versions.

        With `after_stored`, a staged version also overwrites a stored version that arrived later. The stored
        arrival marker is preserved, so replaying that later version is still a no-op.
        """
        if not self._gathered:
            return
        if len(self._gathered) > 1:
            self.add(union_by_name(self._gathered))
        with still_due(self._gathered[-1], draft) as pending_versions:
            apply_versions(
                draft,
                self._gathered[-1] if after_stored else pending_versions,
                tables,
                pending_versions,
            )


def merge_versions(draft: Transaction, versions: DataFrame) -> None:
    """Merge one batch of versions into the listing tables."""
    with ListingMerger() as merger:
        merger.add(versions)
        merger.apply(draft)


def merge_deliveries(
    draft: Transaction,
    deliveries: DataFrame,
    admission_filter: Gate = Gate(),
    provider: str = PROVIDER,
    tables: Sequence[Table] = LISTING_TABLES,
) -> None:
    """Merge raw deliveries into `tables` without logging them. Duplicate deliveries do not affect the result."""
    columns = None if LISTINGS in tables else ()

    def stage_versions(parsed: DataFrame) -> None:
        versions = extract_event_versions(
            classify(parsed, admission_filter.feeds),
            provider,
            columns,
            get_added_columns(draft),
        )
        merger.add(prune_child_arrays(versions, tables))

    with ListingMerger() as merger:
        apply_to_parsed_bodies(
            spread(admission_filter.admit(deliveries)), stage_versions
        )
        merger.apply(draft, tables)


def apply_versions(
    draft: Transaction,
    due: DataFrame,
    tables: Sequence[Table],
    newest: DataFrame | None = None,
) -> None:
    """Upsert `due`, a `contenders` result, into all `tables` concurrently, rewriting the affected buckets.

    The listings' arrival markers are updated from `newest`, which defaults to `due`.
    """
    storable_versions, arrival_updates = (
        df.filter("reason IS NULL") for df in (due, due if newest is None else newest)
    )
    rejects = due.filter("reason IS NOT NULL").selectExpr(
        "arrival.*", "id AS classified_id", "reason"
    )
    parent_keys = storable_versions.selectExpr("id AS classified_id")

    def upsert_table(table: Table) -> None:
        draft.upsert(
            table,
            extract_table_rows(storable_versions, table),
            cleared=parent_keys if table in CHILD_ARRAYS else None,
        )

    run_concurrently(
        due.sparkSession,
        *(partial(upsert_table, table) for table in tables),
        partial(draft.upsert, ARRIVALS, arrival_updates),
        partial(draft.upsert, REJECTS, rejects),
    )


def listings_with_child_counts(snapshot: Snapshot) -> DataFrame:
    """Return the listing table with each listing's count of `images` and `price_points`."""
    count_columns = CHILD_ARRAYS.values()
    child_rows = union_by_name(
        snapshot.read(table).selectExpr("classified_id AS id", f"true AS {name}")
        for table, name in CHILD_ARRAYS.items()
    )
    counts = child_rows.groupBy("id").agg(
        *(F.count(name).alias(name) for name in count_columns)
    )
    return snapshot.join_by_key(LISTINGS, counts, "left").withColumns(
        {name: F.zeroifnull(name) for name in count_columns}
    )

"""Restore consistency in a store whose tables were copied at different points in time."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthfeed.audit.differences import get_latest_logged_versions
from hearthfeed.audit.integrity import count_constraint_violations
from hearthfeed.defaults import PROVIDER
from hearthfeed.ingest.added_columns import get_added_columns
from hearthfeed.ingest.merge import LISTING_TABLES, apply_versions
from hearthfeed.operators.rows import union_by_name
from hearthfeed.operators.skew import join_skewed
from hearthfeed.schema.tables import (
    EVENTS,
    IMAGES,
    LISTINGS,
    PRICE_POINTS,
    STORED_TABLES,
    Table,
    attributes,
)
from hearthfeed.sources.store import Transaction, Snapshot, Store
from hearthfeed.workspace import materialize, run_concurrently, staged

# One quarantine table per listing table, holding the complete rows removed by repairs.
QUARANTINE_TABLES = {
    table: Table(
        f"quarantined_{table.name}",
        attributes(table_name="string", reason="string") + table.attributes,
    )
    for table in LISTING_TABLES
}


class UnrepairableStoreError(RuntimeError):
    """Key or referential integrity violations would remain after the repair, so nothing was committed."""


def repair_store(store: Store, provider: str = PROVIDER) -> DataFrame:
    """Quarantine rows that violate a constraint, then replay missing or stale listings from the event log.

    Quarantines listings whose event is missing, child rows whose listing is missing, and images that share a
    position with an image that has a smaller id. A listing is then replayed from its latest valid version among
    the log's valid payloads if it is absent or was received before that version. The log is never modified, and
    nothing is committed if no repair is needed. A listing deleted by retention is restored as long as its
    payload is in the log, so repair before running retention.

    Returns one row per listing id found in any listing table before or after the repair, with its `quarantined`
    row count, whether it was `replayed`, its event and price, and its `images` and `price_points` counts.
    """
    base_snapshot = store.snapshot()
    draft = base_snapshot.draft()
    listings_df = _flag_missing_references(
        draft.read(LISTINGS),
        "last_webhook_event_id",
        draft.read(EVENTS),
        "missing_event",
        "id",
    )
    quarantined_dfs = [_quarantine_rows(draft, LISTINGS, listings_df)]
    images_df, price_points_df = (
        _flag_missing_references(
            draft.read(table),
            "classified_id",
            draft.read(LISTINGS),
            "missing_listing",
            table.primary_key[1],
        )
        for table in (IMAGES, PRICE_POINTS)
    )
    flagged_children = {
        IMAGES: _flag_duplicate_positions(images_df, draft.read(IMAGES)),
        PRICE_POINTS: price_points_df,
    }
    quarantined_dfs += run_concurrently(
        store.spark,
        *(
            partial(_quarantine_rows, draft, *child)
            for child in flagged_children.items()
        ),
    )

    current_df = draft.read(LISTINGS).selectExpr("id", "last_received_at AS shown_at")
    logged_df = get_latest_logged_versions(
        draft.read(EVENTS), provider, added=get_added_columns(draft)
    ).join(current_df, "id", "left")
    replayed_df = materialize(
        logged_df.filter("shown_at IS NULL OR shown_at < last_received_at")
    )
    if not replayed_df.isEmpty():
        apply_versions(draft, replayed_df, LISTING_TABLES)

    violations_df = count_constraint_violations(
        {table: draft.read(table) for table in STORED_TABLES}
    )
    if violated_rules := violations_df.filter(
        "violations > 0 AND rule <> 'not_null'"
    ).collect():
        raise UnrepairableStoreError(
            ", ".join(f"{row.table_name} breaks {row.rule}" for row in violated_rules)
        )
    repaired_snapshot = (
        base_snapshot if draft.layouts == base_snapshot.layouts else draft.commit()
    )
    return _build_repair_report(
        repaired_snapshot, union_by_name(quarantined_dfs), replayed_df
    )


def _flag_missing_references(
    df: DataFrame, foreign_key: str, parent_df: DataFrame, reason: str, spread_by: str
) -> DataFrame:
    """Set `reason` on the rows of `df` whose `foreign_key` matches no id in `parent_df`."""
    parent_keys_df = parent_df.selectExpr(f"id AS {foreign_key}", "true AS is_known")
    joined_df = join_skewed(
        df, parent_keys_df, [foreign_key], "left", spread_by=[spread_by]
    )
    return joined_df.withColumn("reason", F.when(F.isnull("is_known"), reason))


def _flag_duplicate_positions(judged: DataFrame, images_df: DataFrame) -> DataFrame:
    position_key = ["classified_id", "position"]
    duplicates_df = (
        images_df.groupBy(position_key)
        .agg(F.min("id").alias("first"), F.count("*").alias("claims"))
        .filter("claims > 1")
    )
    joined_df = join_skewed(
        judged, materialize(duplicates_df), position_key, "left", spread_by=["id"]
    )
    return joined_df.withColumn(
        "reason", F.expr("coalesce(reason, if(id > first, 'position_taken', NULL))")
    )


def _quarantine_rows(draft: Transaction, table: Table, judged: DataFrame) -> DataFrame:
    """Move rows with a non-null `reason` from `table` to quarantine, and return the listing `id` of each."""
    with staged(judged) as flagged_df:
        invalid_df = materialize(
            flagged_df.filter("reason IS NOT NULL").withColumn(
                "table_name", F.lit(table.name)
            )
        )
        if not invalid_df.isEmpty():
            draft.widen(QUARANTINE_TABLES[table], draft.layout(table).added)
            draft.append(QUARANTINE_TABLES[table], invalid_df)
            draft.replace(table, flagged_df.filter("reason IS NULL"))
    return invalid_df.select(*table.merge_key).toDF("id")


def _build_repair_report(
    snapshot: Snapshot, quarantined_df: DataFrame, replayed_df: DataFrame
) -> DataFrame:
    listing_columns = ("last_webhook_event_id", "transaction_price_current")
    source_dfs = [
        quarantined_df.selectExpr("id", "true AS quarantined"),
        replayed_df.selectExpr("id", "true AS replayed"),
        snapshot.read(LISTINGS).select("id", *listing_columns),
        snapshot.read(IMAGES).selectExpr("classified_id AS id", "true AS images"),
        snapshot.read(PRICE_POINTS).selectExpr(
            "classified_id AS id", "true AS price_points"
        ),
    ]
    by_listing = union_by_name(source_dfs).groupBy("id")
    return by_listing.agg(
        F.count("quarantined").alias("quarantined"),
        (F.count("replayed") > 0).alias("replayed"),
        *(F.max(column).alias(column) for column in listing_columns),
        *(F.count(column).alias(column) for column in ("images", "price_points")),
    )

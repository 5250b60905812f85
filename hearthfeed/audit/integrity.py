"""Check uniqueness, not-null and foreign key constraints in a job, since Parquet does not enforce them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from hearthfeed.functions.sql import any_sql
from hearthfeed.operators.rows import union_by_name
from hearthfeed.schema.tables import (
    EVENTS,
    IMAGES,
    LISTINGS,
    PRICE_POINTS,
    STORED_TABLES,
    Table,
)

# (child table, foreign key column, parent table); the column references the parent's id.
FOREIGN_KEYS = (
    (LISTINGS, "last_webhook_event_id", EVENTS),
    (IMAGES, "classified_id", LISTINGS),
    (PRICE_POINTS, "classified_id", LISTINGS),
)


def count_constraint_violations(dfs_by_table: Mapping[Table, DataFrame]) -> DataFrame:
    """Return one row per constraint on the four stored tables, with its number of `violations`.

    Uniqueness constraints count duplicated key values; the other constraints count rows.
    """
    violations = {
        (IMAGES, "unique_position"): _find_duplicate_keys(
            dfs_by_table[IMAGES], ["classified_id", "position"]
        )
    }
    for table in STORED_TABLES:
        violations[table, "primary_key"] = _find_duplicate_keys(
            dfs_by_table[table], table.primary_key
        )
        violations[table, "not_null"] = _find_incomplete_rows(
            dfs_by_table[table], table
        )
    for table, column, parent_table in FOREIGN_KEYS:
        violations[table, "foreign_key"] = _find_orphaned_rows(
            dfs_by_table[table], column, dfs_by_table[parent_table]
        )
    return union_by_name(
        df.selectExpr(
            f"'{table.name}' AS table_name",
            f"'{rule}' AS rule",
            "zeroifnull(sum(count)) AS violations",
        )
        for (table, rule), df in violations.items()
    )


def _find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    return df.groupBy(*key_columns).count().filter("count > 1").selectExpr("1 AS count")


def _find_incomplete_rows(df: DataFrame, table: Table) -> DataFrame:
    is_incomplete = any_sql(
        f"`{column.name}` IS NULL" for column in table.attributes if column.required
    )
    return df.filter(is_incomplete).selectExpr("1 AS count")


def _find_orphaned_rows(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame
) -> DataFrame:
    reference_counts = (
        child_df.selectExpr(f"{foreign_key} AS id")
        .filter("id IS NOT NULL")
        .groupBy("id")
        .count()
    )
    return reference_counts.join(parent_df.select("id"), "id", "left_anti")

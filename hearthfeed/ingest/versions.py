"""Flatten listing documents into versions: rows that contain everything needed for one upsert.

A version has the columns of the listing table, plus

- `images` and `price_points`: its rows for the two child tables, as arrays;
- `arrival`: the struct that orders the versions of a listing;
- `reason`: why the version cannot be stored, or null;
- `added`: a struct of the listing's added columns, if any were requested. Child rows hold their own added columns.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthfeed.defaults import PROVIDER
from hearthfeed.functions.arrays import (
    deduplicate_images_sql,
    deduplicate_price_points_sql,
)
from hearthfeed.functions.json_text import (
    is_number_sql,
    is_string_sql,
    plain_decimal_sql,
)
from hearthfeed.functions.sql import any_sql, let_sql, text_sql
from hearthfeed.functions.text import is_blank_sql
from hearthfeed.functions.times import truncate_to_millis_sql, parse_time_sql
from hearthfeed.ingest.added_columns import NewColumn
from hearthfeed.ingest.feeds import LISTING_FEEDS
from hearthfeed.operators.rows import with_column_once
from hearthfeed.schema.fields import (
    Kind,
    FieldPath,
    Schema,
    places,
    prune_schema,
    get_scalar_paths,
    to_struct_ddl,
)
from hearthfeed.schema.listing import IMAGE_SCHEMA, LISTING_SCHEMA
from hearthfeed.schema.tables import (
    ARRIVAL_TYPE,
    IMAGES,
    LISTINGS,
    PRICE_POINTS,
    STORED_TYPES,
    Table,
)

# Maps each child table to the array column that holds its rows in a version.
CHILD_ARRAYS = {IMAGES: "images", PRICE_POINTS: "price_points"}
# Parse numbers as doubles, as the sender wrote them, so that overflow can be detected.
PAYLOAD_TYPES = {
    **STORED_TYPES,
    Kind.INT: "double",
    Kind.REAL: "double",
    Kind.TIME: "string",
}
_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1
_INT_RANGE = f"BETWEEN {_INT_MIN} AND {_INT_MAX}"


def extract_listing_documents(
    events: DataFrame, shape: Schema = LISTING_SCHEMA, added: Sequence[NewColumn] = ()
) -> DataFrame:
    """Return one row per valid notification and per item of a valid export, decoded into the `listing` struct.

    With `added` columns, each row also includes the raw `item` as a VARIANT and any export-level values.
    """
    is_notification, is_export = (
        F.isnull("error") & (F.col("event_type") == feed.name) for feed in LISTING_FEEDS
    )
    export_exprs = {
        column.of_export: column.value_sql("document")
        for column in added
        if column.of_export
    }

    def decode_items(ddl: str) -> Column:
        return F.when(
            is_notification, F.array(F.try_variant_get("document", "$", ddl))
        ).when(is_export, F.try_variant_get("document", "$.items", f"array<{ddl}>"))

    envelopes_df = events.withColumns(
        {
            "notification_type": F.when(
                is_notification, extract_notification_type("document")
            ),
            "export_id": F.when(
                is_export, F.try_variant_get("document", "$.exportId", "string")
            ),
            **{
                name: F.when(is_export, F.expr(value))
                for name, value in export_exprs.items()
            },
        }
    )
    envelope_cols = (
        "received_at",
        "seq",
        "delivery_id",
        "notification_type",
        "export_id",
        *export_exprs,
    )
    listings = decode_items(to_struct_ddl(shape, PAYLOAD_TYPES))
    if not added:
        return envelopes_df.select(
            *envelope_cols, F.posexplode(listings).alias("item_pos", "listing")
        )
    exploded = F.posexplode(
        F.arrays_zip(listings.alias("listing"), decode_items("variant").alias("item"))
    )
    return envelopes_df.select(
        *envelope_cols, exploded.alias("item_pos", "decoded")
    ).select(*envelope_cols, "item_pos", "decoded.*")


def extract_event_versions(
    events: DataFrame,
    provider: str = PROVIDER,
    columns: Collection[str] | None = None,
    added: Sequence[NewColumn] = (),
) -> DataFrame:
    """Extract versions from classified events, each with its `export_id` and its `added` column values.

    Catalyst cannot prune the fields of a VARIANT cast, so callers that need only some listing
    columns should pass them in `columns` to skip decoding the rest.
    """

    def is_needed(field_path: FieldPath) -> bool:
        has_storage_check = field_path.field.kind in (Kind.INT, Kind.REAL, Kind.ARRAY)
        return (
            columns is None
            or has_storage_check
            or field_path.column in ("id", *columns)
        )

    shape = prune_schema(LISTING_SCHEMA, is_needed)
    documents = extract_listing_documents(events, shape, added)
    return _flatten_listings(
        documents, shape, provider, validated=True, carried=("export_id",), added=added
    )


def extract_snapshot_versions(
    snapshots: DataFrame, provider: str = PROVIDER
) -> DataFrame:
    """Return one version per snapshot already parsed by another receiver."""
    documents = snapshots.select(
        "received_at",
        "notification_type",
        F.col("snapshot_id").alias("seq"),
        F.col("event_id").alias("delivery_id"),
        F.lit(0).alias("item_pos"),
        F.struct(F.col("listing_id").alias("id"), "listing.*").alias("listing"),
    )
    return _flatten_listings(documents, LISTING_SCHEMA, provider, validated=False)


def prune_child_arrays(versions: DataFrame, tables: Collection[Table]) -> DataFrame:
    """Drop the arrays of child tables not in `tables`, so they are neither computed nor shuffled."""
    return versions.drop(
        *(array_col for table, array_col in CHILD_ARRAYS.items() if table not in tables)
    )


def extract_table_rows(versions: DataFrame, table: Table) -> DataFrame:
    """Extract the rows for one of the listing tables from `versions`."""
    if table in CHILD_ARRAYS:
        return versions.selectExpr(
            "id AS classified_id", f"inline({CHILD_ARRAYS[table]})"
        )
    return (
        versions.select(*table.columns, "added.*")
        if "added" in versions.columns
        else versions.select(table.columns)
    )


def extract_notification_type(document: str) -> Column:
    """Extract the top-level `type`: a non-blank string as is, a number as a decimal string, otherwise null."""
    string_value = "try_cast(sent AS string)"
    type_sql = f"""CASE WHEN {is_string_sql("sent")} THEN if({is_blank_sql(string_value)}, NULL, {string_value})
                       WHEN {is_number_sql("sent")} AND abs(try_cast(sent AS double)) < double('inf')
                       THEN {plain_decimal_sql("sent")} END"""
    return F.expr(let_sql("sent", f"try_variant_get({document}, '$.type')", type_sql))


def _flatten_listings(
    documents: DataFrame,
    shape: Schema,
    provider: str,
    validated: bool,
    carried: tuple[str, ...] = (),
    added: Sequence[NewColumn] = (),
) -> DataFrame:
    """Flatten the `listing` struct. `validated` input came from JSON, with all required fields and string timestamps."""

    def timestamp_sql(value: str) -> str:
        return parse_time_sql(value) if validated else value

    def stored_column_sql(field_path: FieldPath, root: str) -> str:
        value = field_path.sql(root)
        kind = field_path.field.kind
        if kind is Kind.UUID:
            value = f"lower({value})"
        elif kind is Kind.TIME:
            value = truncate_to_millis_sql(timestamp_sql(value))
        elif kind in (Kind.INT, Kind.REAL):
            value = f"try_cast({value} AS {STORED_TYPES[kind]})"
        return f"{value} AS `{field_path.column}`"

    def added_columns_sql(table: Table, source: str) -> str:
        table_columns = (column for column in added if column.table == table)
        return ", ".join(
            f"{column.of_export or column.value_sql(source)} AS `{column.name}`"
            for column in table_columns
        )

    def child_rows_sql(table: Table, entries: str, path: str, fields: str) -> str:
        rows = f"transform({entries}, kept -> struct({fields}))"
        if added_fields := added_columns_sql(table, "all_sent[kept.entry_index]"):
            raw_entries = f"try_variant_get(item, '{path}', 'array<variant>')"
            rows = let_sql(
                "all_sent",
                raw_entries,
                f"transform({entries}, kept -> struct({fields}, {added_fields}))",
            )
        return f"{rows} AS {CHILD_ARRAYS[table]}"

    image_fields = ", ".join(
        stored_column_sql(field_path, "kept.image")
        for field_path in get_scalar_paths(IMAGE_SCHEMA)
    )
    price_point_fields = "kept.timestamp, try_cast(kept.value AS int) AS value"
    if added_listing_fields := added_columns_sql(LISTINGS, "item"):
        carried = (*carried, f"struct({added_listing_fields}) AS added")
    rejection_checks = (
        {} if validated else {"missing_field": _missing_required_sql(shape, "listing")}
    )
    rejection_checks |= _storage_limit_checks(shape)
    reason_cases = " ".join(
        f"WHEN {condition} THEN '{name}'"
        for name, condition in rejection_checks.items()
    )

    children = f"""struct(
        {deduplicate_images_sql("listing.media.images")} AS images,
        {deduplicate_price_points_sql("listing.transaction.price.history", timestamp_sql("point.timestamp"))} AS points)"""
    with_children_df = with_column_once(documents, "children", F.expr(children)).select(
        "*", "children.*"
    )
    return with_children_df.selectExpr(
        *(
            stored_column_sql(field_path, "listing")
            for field_path in get_scalar_paths(shape)
        ),
        f"{text_sql(provider)} AS provider",
        "notification_type",
        "delivery_id AS last_webhook_event_id",
        f"{truncate_to_millis_sql('received_at')} AS last_received_at",
        child_rows_sql(IMAGES, "images", "$.media.images", image_fields),
        child_rows_sql(
            PRICE_POINTS, "points", "$.transaction.price.history", price_point_fields
        ),
        f"cast(struct(received_at, seq, delivery_id, item_pos) AS {ARRIVAL_TYPE}) AS arrival",
        f"CASE {reason_cases} END AS reason",
        *carried,
    )


def _missing_required_sql(shape: Schema, root: str) -> str:
    null_checks = [
        f"{field_path.sql(root)} IS NULL"
        for field_path in places(shape)
        if field_path.field.required
    ]
    null_checks += [
        f"exists({field_path.sql(root)}, entry -> {_missing_required_sql(field_path.field.members, 'entry')})"
        for field_path in places(shape)
        if field_path.field.kind is Kind.ARRAY
    ]
    return any_sql(null_checks)


def _storage_limit_checks(shape: Schema) -> dict[str, str]:
    """Build SQL checks for type overflow and duplicate keys. Images and price points are checked after deduplication."""
    int_fields = ", ".join(
        path.sql("listing")
        for path in get_scalar_paths(shape)
        if path.field.kind is Kind.INT
    )
    real_fields = ", ".join(
        path.sql("listing")
        for path in get_scalar_paths(shape)
        if path.field.kind is Kind.REAL
    )
    return {
        "integer_range": any_sql(
            [
                f"least({int_fields}) < {_INT_MIN} OR greatest({int_fields}) > {_INT_MAX}",
                f"exists(images, kept -> kept.image.position NOT {_INT_RANGE})",
                f"exists(points, kept -> kept.value NOT {_INT_RANGE})",
            ]
        ),
        # NaN sorts above infinity, so this catches both.
        "float_range": f"exists(array({real_fields}), number -> abs(cast(number AS float)) >= float('inf'))",
        "duplicate_image_id": "size(array_distinct(transform(images, kept -> lower(kept.image.id)))) < size(images)",
    }

"""Report validation errors in enough detail for the sender to fix them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthfeed.functions.json_text import is_string_sql
from hearthfeed.functions.validation import shape_faults, schema_errors_sql
from hearthfeed.ingest.bodies import payload
from hearthfeed.operators.rows import with_column_once
from hearthfeed.schema.fields import Schema
from hearthfeed.schema.listing import LISTING_SCHEMA


def failing_deliveries(parsed: DataFrame, shape: Schema) -> DataFrame:
    """Return deliveries whose JSON violates the schema `shape`, with their `payload` and all errors in `faults`."""
    documents = parsed.filter("document IS NOT NULL")
    validated_df = with_column_once(
        documents, "faults", shape_faults(shape, "document", every_entry=True)
    )
    return validated_df.filter("size(faults) > 0").select(
        "delivery_id", "event_type", "received_at", "body_sha256", payload(), "faults"
    )


def export_items(exports: DataFrame) -> DataFrame:
    """Explode parsed exports into one row per item, with item-level and export-level validity flags.

    Exports are accepted or rejected as a whole, so valid items in an invalid export are lost.
    Items are validated before exploding the array, so export validity needs no aggregation.
    """
    validated_items_expr = f"""transform(
        try_variant_get(document, '$.items', 'array<variant>'),
        item -> named_struct('id', try_variant_get(item, '$.id', 'string'),
                             'valid', size({schema_errors_sql(LISTING_SCHEMA, "item")}) = 0))"""
    has_export_id = is_string_sql("try_variant_get(document, '$.exportId')")
    return (
        with_column_once(exports, "items", F.expr(validated_items_expr))
        .withColumn(
            "export_valid",
            F.expr(f"{has_export_id} IS TRUE AND forall(items, item -> item.valid)"),
        )
        .selectExpr(
            "delivery_id", "export_valid", "posexplode(items) AS (item_pos, item)"
        )
        .selectExpr(
            "delivery_id",
            "item_pos",
            "if(item.valid, lower(item.id), NULL) AS listing_id",
            "item.valid AS item_valid",
            "export_valid",
        )
    )

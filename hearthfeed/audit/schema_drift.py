"""Profile the fields and types in delivered payloads to detect schema drift and fields dropped by flattening."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthfeed.functions.extreme_json import places_in
from hearthfeed.functions.sql import text_sql
from hearthfeed.ingest.admission import Gate
from hearthfeed.ingest.bodies import SideOutput, with_parsed_documents
from hearthfeed.ingest.feeds import NOTIFICATIONS
from hearthfeed.operators.membership import with_bloom_membership
from hearthfeed.operators.rows import shared_scan, with_column_once
from hearthfeed.schema.fields import get_json_paths
from hearthfeed.schema.listing import EXPORT_SCHEMA, LISTING_SCHEMA
from hearthfeed.workspace import materialize

# Twice the nesting depth of an export. Deeper bodies fall back to a Python UDF, as do those Spark cannot parse.
MAX_DEPTH = 16


def profile_payload_fields(
    deliveries: DataFrame, admission_filter: Gate = Gate()
) -> DataFrame:
    """Return `occurrences`, `deliveries`, first and last seen times and a `known` flag per feed, `path` and `json_type`.

    Every value in every admitted JSON body is counted, whether or not the body passes validation. Paths start at `$`
    and use `.key` for fields and `[]` for array elements. Dots, brackets and backslashes in keys are backslash-escaped.

    Documents are traversed breadth-first on the map side, so only aggregates are shuffled. Duplicate deliveries
    are detected by id alone and aggregated separately until they are deduplicated.
    """
    duplicate_ids = deliveries.groupBy("delivery_id").count().filter("count > 1")
    admitted = admission_filter.admit(shared_scan(deliveries, "delivery_id"))
    parsed = with_parsed_documents(
        with_bloom_membership(admitted, duplicate_ids, "delivery_id", "may_repeat")
    )
    traversed = with_column_once(parsed, "walk", _extract_paths("document"))
    bodies = SideOutput(
        traversed.withColumn("is_rare", F.expr("is_extreme OR size(walk.next) > 0")),
        "is_rare",
    )
    path_counts = materialize(
        _aggregate_path_counts(
            bodies.ordinary().withColumn("places", F.col("walk.places"))
        )
    )
    if (fallback_bodies := bodies.rare()) is not None:
        path_counts = path_counts.unionByName(
            materialize(
                _aggregate_path_counts(
                    with_column_once(
                        fallback_bodies, "places", _extract_paths_in_python("body")
                    )
                )
            )
        )

    path = F.expr("substring(place, instr(place, ' ') + 1)")
    is_known = F.when(
        F.col("event_type") == NOTIFICATIONS.name,
        path.isin("$.type", *get_json_paths(LISTING_SCHEMA)),
    ).otherwise(path.isin(*get_json_paths(EXPORT_SCHEMA)))
    group_columns = (
        path.alias("path"),
        F.substring_index("place", " ", 1).alias("json_type"),
        is_known.alias("known"),
    )
    return path_counts.groupBy("event_type", *group_columns).agg(*_merge_aggregates())


def _extract_paths(document_column: str) -> Column:
    """Return a struct of `places` (a "<type> <path>" string per value) and `next` (nodes beyond `MAX_DEPTH` still to visit)."""

    def build_node_sql(path: str, value: str) -> str:
        return f"""named_struct('path', {path}, 'value', {value},
                                'fields', try_cast({value} AS map<string, variant>),
                                'entries', try_cast({value} AS array<variant>))"""

    escaped_key_sql = "field.key"
    for char in "\\.[":
        escaped_key_sql = (
            f"replace({escaped_key_sql}, {text_sql(char)}, {text_sql('\\' + char)})"
        )
    children_sql = f"""coalesce(
        transform(map_entries(at.fields), field -> {build_node_sql(f"concat(at.path, '.', {escaped_key_sql})", "field.value")}),
        transform(at.entries, entry -> {build_node_sql("concat(at.path, '[]')", "entry")}),
        array())"""
    json_type_sql = """CASE WHEN at.fields IS NOT NULL THEN 'object' WHEN at.entries IS NOT NULL THEN 'array'
                   WHEN is_variant_null(at.value) THEN 'null'
                   ELSE nvl(map('STRING', 'string', 'BOOLEAN', 'boolean')[schema_of_variant(at.value)], 'number') END"""
    root_sql = f"filter(array({build_node_sql(text_sql('$'), document_column)}), at -> at.value IS NOT NULL)"
    return F.expr(f"""aggregate(
            sequence(1, {MAX_DEPTH}),
            named_struct('places', cast(array() AS array<string>), 'next', {root_sql}),
            (walk, level) -> if(size(walk.next) = 0, walk, named_struct(
                'places', concat(walk.places, transform(walk.next, at -> concat({json_type_sql}, ' ', at.path))),
                'next', flatten(transform(walk.next, at -> {children_sql})))))""")


def _extract_paths_in_python(body_column: str) -> Column:
    @F.arrow_udf("array<string>")
    def extract_paths_udf(bodies: pa.Array) -> pa.Array:
        return pa.array(map(places_in, bodies.to_pylist()), pa.list_(pa.string()))

    return extract_paths_udf(F.make_valid_utf8(body_column))


def _aggregate_path_counts(bodies: DataFrame) -> DataFrame:
    """Count each typed path once per body for `deliveries` and once per appearance for `occurrences`."""
    exploded = bodies.selectExpr(
        "event_type",
        "if(may_repeat, delivery_id, NULL) AS repeated_id",
        "received_at AS first_at",
        "received_at AS last_at",
        "posexplode(array(places, array_distinct(places))) AS (deliveries, places)",
    ).selectExpr(
        "* EXCEPT (places)", "1 - deliveries AS occurrences", "explode(places) AS place"
    )
    counts_with_duplicates = exploded.groupBy("event_type", "place", "repeated_id").agg(
        *_merge_aggregates()
    )
    deduplicated_counts = {
        name: F.expr(f"{name} DIV nvl2(repeated_id, deliveries, 1)")
        for name in ("occurrences", "deliveries")
    }
    return (
        counts_with_duplicates.withColumns(deduplicated_counts)
        .groupBy("event_type", "place")
        .agg(*_merge_aggregates())
    )


def _merge_aggregates() -> list[Column]:
    agg_funcs = {
        "occurrences": F.sum,
        "deliveries": F.sum,
        "first_at": F.min,
        "last_at": F.max,
    }
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]

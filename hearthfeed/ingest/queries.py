"""Predefined queries for the individual ingest stages, over a directory of landed tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthfeed.dashboard.cards import CardFilter, department_prices
from hearthfeed.defaults import SENDER_NETWORK
from hearthfeed.functions.addresses import AddressRule
from hearthfeed.functions.arrays import (
    deduplicate_images_sql,
    deduplicate_price_points_sql,
)
from hearthfeed.ingest.admission import (
    UNSET_RULE,
    Gate,
    compare_address_rules,
    once_each,
)
from hearthfeed.ingest.bodies import map_reduce_parsed_bodies
from hearthfeed.ingest.classify import classify
from hearthfeed.ingest.faults import export_items, failing_deliveries
from hearthfeed.ingest.feeds import EXPORTS, NOTIFICATIONS
from hearthfeed.ingest.merge import materialize_latest_versions, merge_deliveries
from hearthfeed.ingest.value_rules import find_rule_violations
from hearthfeed.ingest.versions import extract_event_versions, extract_notification_type
from hearthfeed.operators.ranking import latest_per_key
from hearthfeed.operators.rows import spread
from hearthfeed.schema.fields import get_scalar_paths
from hearthfeed.schema.listing import IMAGE_SCHEMA, LISTING_SCHEMA
from hearthfeed.schema.tables import (
    ARRIVALS,
    DELIVERIES,
    IMAGES,
    LISTINGS,
    PRICE_POINTS,
    REJECTS,
    SNAPSHOTS,
    Table,
)
from hearthfeed.sources.landed import read_table
from hearthfeed.sources.store import Snapshot, open_working_store
from hearthfeed.workspace import new_output_path, write_table

CANDIDATE_RULES = (
    UNSET_RULE,
    "10.20.0.7",
    "10.0.0.0/8",
    "10.20.0.0/15",
    "2001:db8:a0::1",
    "2001:db8:a0::/44",
)


def ip_allowlist_filter(
    spark: SparkSession, sf_dir: str, rules: Sequence[str] = CANDIDATE_RULES
) -> DataFrame:
    """Count the deliveries that each candidate IP allowlist rule would admit and reject."""
    return compare_address_rules(read_table(spark, sf_dir, DELIVERIES), rules)


def delivery_admission(
    spark: SparkSession, sf_dir: str, address_rule: str = SENDER_NETWORK
) -> DataFrame:
    """Write deliveries partitioned by admission status, and return the rejected ones with their reason."""
    admission_filter = Gate(address_rule=AddressRule.parse(address_rule))
    flagged_df = admission_filter.judge(read_table(spark, sf_dir, DELIVERIES))
    written_df = write_table(
        flagged_df, new_output_path(spark, "admission"), partition_by=["admitted"]
    )
    rejected_df = written_df.filter("NOT admitted").withColumn(
        "body_bytes", F.octet_length("body").cast("bigint")
    )
    return once_each(
        rejected_df.select("delivery_id", "event_type", "body_bytes", "reason")
    )


def body_fingerprint(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the size and SHA-256 hash of every admitted body, whether or not it is valid JSON."""
    admitted_df = Gate().admit(read_table(spark, sf_dir, DELIVERIES))
    return once_each(
        admitted_df.selectExpr(
            "delivery_id",
            "bigint(octet_length(body)) AS body_bytes",
            "sha2(body, 256) AS body_sha256",
        )
    )


def json_parse_classify(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each admitted body, before schema validation, as blank, malformed, or by its top-level JSON type."""
    kind_expr = """CASE WHEN is_blank THEN 'blank' WHEN document IS NULL THEN 'broken'
                   ELSE CASE regexp_extract(schema_of_variant(document), '^[A-Z]+', 0)
                        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'STRING' THEN 'string'
                        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VOID' THEN 'null' ELSE 'number' END END"""
    output_columns = ("delivery_id", "event_type", f"{kind_expr} AS kind")
    return map_reduce_parsed_bodies(
        _read_admitted_deliveries(spark, sf_dir, Gate()),
        lambda parsed: parsed.selectExpr(*output_columns),
        once_each,
    )


def notification_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the declared type of each admitted notification, even if the rest of its body is invalid."""
    output_columns = (
        "delivery_id",
        extract_notification_type("document").alias("notification_type"),
    )
    return map_reduce_parsed_bodies(
        _read_admitted_deliveries(spark, sf_dir, Gate((NOTIFICATIONS,))),
        lambda parsed: parsed.select(*output_columns),
        once_each,
    )


def validate_notification(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine notifications that fail schema validation and return one row per error, with its field path."""
    notifications = _read_admitted_deliveries(spark, sf_dir, Gate((NOTIFICATIONS,)))
    invalid_df = map_reduce_parsed_bodies(
        notifications, partial(failing_deliveries, shape=LISTING_SCHEMA), once_each
    )
    return write_table(invalid_df, new_output_path(spark, "quarantine")).selectExpr(
        "delivery_id", "inline(faults)"
    )


def validate_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every export item with flags for whether the item and its export are valid."""
    return map_reduce_parsed_bodies(
        _read_admitted_deliveries(spark, sf_dir, Gate((EXPORTS,))), export_items
    ).distinct()


def validate_sender_contract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all data contract violations: malformed JSON, schema errors, and failed enum, format or range checks."""
    return map_reduce_parsed_bodies(
        _read_admitted_deliveries(spark, sf_dir, Gate()),
        lambda parsed: find_rule_violations(classify(parsed)),
    ).distinct()


def export_explode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode valid exports into one listing version per item, each with its delivery's id and receive time."""

    def explode_items(parsed: DataFrame) -> DataFrame:
        output_columns = (
            "arrival.delivery_id",
            "arrival.item_pos",
            "export_id",
            "last_received_at",
            "id",
        )
        return extract_event_versions(
            classify(parsed, [EXPORTS]), columns=()
        ).selectExpr(*output_columns, "reason IS NULL AS storable")

    return map_reduce_parsed_bodies(
        _read_admitted_deliveries(spark, sf_dir, Gate((EXPORTS,))), explode_items
    ).distinct()


def listing_flatten(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten every storable version from both feeds into the listing table's columns."""

    def flatten_versions(parsed: DataFrame) -> DataFrame:
        storable_versions = extract_event_versions(classify(parsed)).filter(
            "reason IS NULL"
        )
        return storable_versions.selectExpr("arrival.item_pos", *LISTINGS.columns)

    deduplicate = partial(
        latest_per_key, keys=["last_webhook_event_id", "item_pos"], order=["id"]
    )
    return map_reduce_parsed_bodies(
        _read_admitted_deliveries(spark, sf_dir, Gate()), flatten_versions, deduplicate
    )


def images_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode each snapshot's images into rows, dropping those with a duplicate id or position."""
    image_arrays = _read_snapshot_arrays(spark, sf_dir, "listing.media.images")
    deduplicated_df = image_arrays.selectExpr(
        "snapshot_id", "classified_id", f"inline({deduplicate_images_sql('images')})"
    )
    image_columns = (
        f"{field_path.sql('image')} AS {field_path.column}"
        for field_path in get_scalar_paths(IMAGE_SCHEMA)
    )
    return deduplicated_df.selectExpr(
        "snapshot_id", "entry_index", "classified_id", *image_columns
    )


def price_history_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode each snapshot's price history into rows, keeping the first entry per millisecond."""
    histories = _read_snapshot_arrays(
        spark, sf_dir, "listing.transaction.price.history"
    )
    return histories.selectExpr(
        "snapshot_id",
        "classified_id",
        f"inline({deduplicate_price_points_sql('history')})",
    )


def images_replace(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the deliveries, replacing the images of updated listings, and return the image table."""
    return _merge_child_tables(spark, sf_dir, [IMAGES]).read(IMAGES)


def price_history_replace(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the deliveries, replacing the price histories of updated listings, and return the price history table."""
    return _merge_child_tables(spark, sf_dir, [PRICE_POINTS]).read(PRICE_POINTS)


def upsert_failures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return schema-valid versions that cannot be stored, with the delivery id of each listing's current version."""
    snapshot = _merge_child_tables(spark, sf_dir, [])
    applied_deliveries = snapshot.read(ARRIVALS).selectExpr(
        "id AS classified_id", "arrival.delivery_id AS winning_delivery_id"
    )
    failures = snapshot.read(REJECTS).join(applied_deliveries, "classified_id", "left")
    return failures.select(
        "delivery_id", "item_pos", "classified_id", "reason", "winning_delivery_id"
    )


def raw_to_avg_price(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the departments with the highest mean sale price, computed from the raw bodies of both feeds."""
    admitted_df = Gate().admit(read_table(spark, sf_dir, DELIVERIES))
    required_columns = [
        "transaction_type",
        "location_department",
        "transaction_price_current",
    ]
    latest_versions = materialize_latest_versions(admitted_df, columns=required_columns)
    return department_prices(CardFilter("sale").apply(latest_versions))


def _read_admitted_deliveries(
    spark: SparkSession, sf_dir: str, admission_filter: Gate
) -> DataFrame:
    """Read admitted deliveries, including duplicates. Callers deduplicate their results to avoid shuffling bodies."""
    return spread(admission_filter.admit(read_table(spark, sf_dir, DELIVERIES)))


def _read_snapshot_arrays(
    spark: SparkSession, sf_dir: str, field_path: str
) -> DataFrame:
    arrays = read_table(spark, sf_dir, SNAPSHOTS).selectExpr(
        "snapshot_id", "lower(listing_id) AS classified_id", field_path
    )
    return arrays.dropDuplicates(["snapshot_id"])


def _merge_child_tables(
    spark: SparkSession, sf_dir: str, tables: Sequence[Table]
) -> Snapshot:
    """Merge all deliveries into only the given child tables and return the committed snapshot."""
    transaction = open_working_store(spark, sf_dir, tables).begin()
    merge_deliveries(transaction, read_table(spark, sf_dir, DELIVERIES), tables=tables)
    return transaction.commit()

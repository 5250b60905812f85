"""Read-only reconciliation of the provider's deliveries against the listings table."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthfeed.defaults import PROVIDER
from hearthfeed.functions.sql import array_sql
from hearthfeed.ingest.added_columns import NewColumn
from hearthfeed.ingest.admission import Gate
from hearthfeed.ingest.feeds import EXPORTS
from hearthfeed.ingest.merge import materialize_latest_versions
from hearthfeed.schema.tables import LISTINGS

# Excluded from change detection: these change with every delivery, even when the listing itself does not.
_METADATA_COLUMNS = {
    "provider",
    "notification_type",
    "last_webhook_event_id",
    "last_received_at",
    "meta_last_seen_at",
}


def listing_changes(deliveries: DataFrame, listings: DataFrame) -> DataFrame:
    """Classify each listing the deliveries would upsert as insert, update or unchanged, and list its changed columns."""
    compared_columns = sorted(set(LISTINGS.columns) - _METADATA_COLUMNS - {"id"})
    changed_columns_sql = array_sql(
        f"if(new.{column} <=> old.{column}, NULL, '{column}')"
        for column in compared_columns
    )
    incoming = materialize_latest_versions(
        Gate().admit(deliveries), columns=compared_columns
    )
    joined = incoming.alias("new").join(listings.alias("old"), "id", "left")
    return joined.selectExpr(
        "id",
        "new.last_webhook_event_id AS delivery_id",
        "old.id IS NULL AS is_new",
        f"if(old.id IS NULL, '', array_join({changed_columns_sql}, ',')) AS changed_columns",
        "old.transaction_price_current AS old_price",
        "new.transaction_price_current AS new_price",
    ).selectExpr(
        "id",
        "delivery_id",
        "CASE WHEN is_new THEN 'insert' WHEN changed_columns = '' THEN 'unchanged' ELSE 'update' END AS change",
        "changed_columns",
        "old_price",
        "new_price",
    )


def get_logged_deliveries(events: DataFrame) -> DataFrame:
    """Return valid listing-feed events whose payloads are still retained, reshaped as deliveries."""
    retained = events.filter("error IS NULL AND payload IS NOT NULL").filter(
        F.col("event_type").isin(Gate().feed_names)
    )
    return retained.selectExpr(
        "id AS delivery_id", "0L AS seq", "event_type", "received_at", "payload AS body"
    )


def get_latest_logged_versions(
    events: DataFrame,
    provider: str = PROVIDER,
    columns: Collection[str] | None = None,
    added: Sequence[NewColumn] = (),
) -> DataFrame:
    """Return each listing's latest storable version from the retained payloads that pass revalidation."""
    return materialize_latest_versions(
        get_logged_deliveries(events), provider=provider, columns=columns, added=added
    )


def find_unapplied_events(events: DataFrame, listings: DataFrame) -> DataFrame:
    """Find listings that are 'missing' or 'behind' relative to the valid payloads retained in the event log."""
    logged = get_latest_logged_versions(events, columns=["transaction_price_current"])
    joined = logged.alias("logged").join(listings.alias("stored"), "id", "left")
    is_unapplied = "stored.last_received_at IS NULL OR stored.last_received_at < logged.last_received_at"
    return joined.filter(is_unapplied).selectExpr(
        "id AS listing_id",
        "if(stored.last_received_at IS NULL, 'missing', 'behind') AS finding",
        "logged.last_webhook_event_id AS event_id",
        "logged.transaction_price_current AS logged_price",
        "stored.last_webhook_event_id AS stored_event_id",
        "stored.transaction_price_current AS stored_price",
    )


def reconcile_exports(deliveries: DataFrame, listings: DataFrame) -> DataFrame:
    """Report whether each listing is only in the exports, only in the store, or in both with equal or differing price and status."""

    def select_with_prefix(
        df: DataFrame, prefix: str, *extra_columns: str
    ) -> DataFrame:
        prefixed_columns = (
            f"transaction_price_current AS {prefix}_price",
            f"status_current AS {prefix}_status",
        )
        return df.selectExpr(
            "id", f"true AS in_{prefix}", *extra_columns, *prefixed_columns
        )

    compared_columns = ["transaction_price_current", "status_current"]
    exported = materialize_latest_versions(
        Gate((EXPORTS,)).admit(deliveries), [EXPORTS], columns=compared_columns
    )
    finding_sql = """CASE WHEN in_stored IS NULL THEN 'only_export'
                      WHEN in_export IS NULL THEN 'only_store'
                      WHEN export_price <=> stored_price AND export_status <=> stored_status THEN 'same'
                      ELSE 'differs' END AS finding"""
    joined = select_with_prefix(exported, "export", "export_id").join(
        select_with_prefix(listings, "stored"), "id", "full"
    )
    return joined.selectExpr(
        "id",
        finding_sql,
        "export_id",
        "export_price",
        "export_status",
        "stored_price",
        "stored_status",
    )

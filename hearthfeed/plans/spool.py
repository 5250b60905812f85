"""Ingest a spool folder of request body files and report the status of each file."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthfeed.defaults import PROVIDER
from hearthfeed.ingest.admission import Gate
from hearthfeed.ingest.classify import EMPTY_BODY_ERROR, outcome
from hearthfeed.ingest.merge import listings_with_child_counts
from hearthfeed.operators.timeline import Timeline, sum_before
from hearthfeed.plans.ingest import ingest_deliveries
from hearthfeed.schema.tables import EVENTS
from hearthfeed.sources.body_files import (
    FINISHED_SUFFIX,
    file_id,
    list_spool_folder,
    read_files,
    files_to_deliveries,
)
from hearthfeed.sources.store import Snapshot, Store
from hearthfeed.workspace import materialize, staged

# The size limit applies to the raw file. Decoding expands each malformed byte to this many bytes.
_REPLACEMENT_CHAR_BYTES = 3


def ingest_spool(
    store: Store,
    folder: str,
    admission_filter: Gate = Gate(),
    provider: str = PROVIDER,
    percent_encoded: bool = False,
) -> DataFrame:
    """Log the files at `<folder>/.../<feed>/<name>` and upsert their listings in one commit.

    A file's modification time is used as its receive time, with ties within a millisecond broken by name. Files
    are applied after all stored versions, regardless of timestamp. Only files not yet logged are read, so reruns
    are idempotent. No file is moved or deleted.

    Returns one row per file with its `status` (unfinished, too_large, unknown_feed, empty_body or the body's
    outcome) and counts of its logged `events`, the `current_listings` that reference it, and their `images`
    and `price_points`.
    """
    rejection_reason = (
        F.when(~F.col("file_name").endswith(FINISHED_SUFFIX), "unfinished")
        .when(F.col("size") > admission_filter.max_body_bytes, "too_large")
        .when(~F.col("feed").isin(admission_filter.feed_names), "unknown_feed")
    )
    spool_df = list_spool_folder(store.spark, folder, percent_encoded)
    files_df = materialize(
        spool_df.withColumns(
            {"id": file_id(), "refusal": rejection_reason, "one": F.lit(1)}
        )
    )
    timeline = Timeline.of(
        files_df.filter("refusal IS NULL"), ["modified_at"], ["file_name", "path"]
    )

    snapshot = store.snapshot()
    new_files_df = timeline.measure(seq=sum_before("one")).rows.join(
        snapshot.read(EVENTS), "id", "left_anti"
    )
    with staged(
        files_to_deliveries(
            read_files(new_files_df, folder), admission_filter, F.col("seq")
        ).drop("file_name")
    ) as deliveries_df:
        if not deliveries_df.isEmpty():
            decoded_body_filter = replace(
                admission_filter,
                address_rule=None,
                max_body_bytes=_REPLACEMENT_CHAR_BYTES
                * admission_filter.max_body_bytes,
            )
            snapshot = ingest_deliveries(
                store, deliveries_df, decoded_body_filter, provider, after_stored=True
            )
    return _build_file_report(snapshot, files_df)


def _build_file_report(snapshot: Snapshot, files_df: DataFrame) -> DataFrame:
    result_col = F.when(F.col("error") == EMPTY_BODY_ERROR, "empty_body").otherwise(
        outcome()
    )
    event_summary_df = (
        snapshot.read(EVENTS)
        .groupBy("id")
        .agg(F.count("*").alias("events"), F.max(result_col).alias("result"))
    )
    child_columns = ("images", "price_points")
    listing_counts_df = (
        listings_with_child_counts(snapshot)
        .groupBy(F.col("last_webhook_event_id").alias("id"))
        .agg(
            F.count("*").alias("current_listings"),
            *(F.sum(name).alias(name) for name in child_columns),
        )
    )
    count_columns = (
        F.zeroifnull(name).alias(name)
        for name in ("events", "current_listings", *child_columns)
    )
    joined_df = files_df.join(event_summary_df, "id", "left").join(
        listing_counts_df, "id", "left"
    )
    return joined_df.select(
        "file_name", F.coalesce("refusal", "result").alias("status"), *count_columns
    )

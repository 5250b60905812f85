"""End-to-end model pipelines over a directory of landed tables.

Each run saves its model, its predictions and a `report` of held-out metrics under `path`, which
defaults to a new subdirectory of the shared directory.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from hearthfeed.models.energy import (
    EnergyModel,
    evaluate_label_predictions,
    prepare_labelled_homes,
)
from hearthfeed.models.price import (
    PriceModel,
    evaluate_price_predictions,
    prepare_priced_listings,
)
from hearthfeed.models.rhythm import (
    aggregate_hourly_traffic,
    fit_hourly_baseline,
    score_traffic,
)
from hearthfeed.models.segments import compute_segment_centroids, cluster_sale_listings
from hearthfeed.schema.tables import EVENTS, IMAGES, LISTINGS
from hearthfeed.sources.landed import read_table
from hearthfeed.workspace import materialize, new_output_path, write_table

log = logging.getLogger(__name__)


def price_model(spark: SparkSession, sf_dir: str, path: str | None = None) -> DataFrame:
    """Train the price model and predict an asking price for every listing that has a price and an area."""
    path = path or new_output_path(spark, "price-model")
    listings = prepare_priced_listings(read_table(spark, sf_dir, LISTINGS))
    scored_df = PriceModel.train(listings.filter("NOT held_out"), path).predict(
        listings
    )
    output_cols = ("id", "held_out", "price", "predicted_price")
    predictions = write_table(
        scored_df.select(*output_cols, "transaction_type", "property_type"),
        f"{path}/predictions",
    )
    _report(evaluate_price_predictions(predictions), path)
    return predictions.select(*output_cols)


def energy_label_model(
    spark: SparkSession, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Train the energy model and predict a label for every apartment and house."""
    path = path or new_output_path(spark, "energy-model")
    homes = prepare_labelled_homes(read_table(spark, sf_dir, LISTINGS))
    scored_df = EnergyModel.train(homes.filter("NOT held_out"), path).predict(homes)
    predictions = write_table(
        scored_df.select("id", "held_out", "label", "predicted_label"),
        f"{path}/predictions",
    )
    _report(evaluate_label_predictions(predictions), path)
    return predictions


def market_segments(
    spark: SparkSession, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Cluster sale listings into eight segments, and write each segment's centroid and size."""
    segmented_df = cluster_sale_listings(read_table(spark, sf_dir, LISTINGS))
    write_table(
        compute_segment_centroids(segmented_df),
        f"{path or new_output_path(spark, 'segments')}/centres",
    )
    return segmented_df


def feed_anomaly_model(
    spark: SparkSession, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Fit each feed's hour-of-day baseline and score every hour of the event log against it."""
    traffic = materialize(aggregate_hourly_traffic(read_table(spark, sf_dir, EVENTS)))
    baseline_df = write_table(
        fit_hourly_baseline(traffic),
        f"{path or new_output_path(spark, 'feed-rhythm')}/rhythm",
    )
    return score_traffic(traffic, baseline_df)


def _report(metrics_df: DataFrame, path: str) -> None:
    log.info(
        "model at %s: %s",
        path,
        write_table(metrics_df, f"{path}/report").first().asDict(),
    )

"""Tests that evaluate the models on held-out data."""

import math
import statistics
from random import Random

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from hearthfeed.models import queries
from hearthfeed.models.energy import EnergyModel, prepare_labelled_homes
from hearthfeed.models.price import PriceModel, prepare_priced_listings
from hearthfeed.schema.tables import EVENTS, LISTINGS
from hearthfeed.sources.landed import read_table
from tests.support.builders import at, make_event, land, listing
from tests.support.compare import (
    assert_same_rows,
    read_landed_rows,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.support.expected import PRICE_COLUMN, grouped


@pytest.fixture(scope="module", autouse=True)
def after_an_observed_query(spark):
    """Run a query with an `Observation`, as ingest does; the resulting session state breaks some fitted models."""
    spark.range(1).observe(Observation(), F.count("*")).collect()


def is_held_out(row):
    return row["property_id"][-1] in "012"


def read_listings_with_price_and_area(data_dir):
    return [
        row
        for row in read_landed_rows(data_dir, LISTINGS)
        if row[PRICE_COLUMN] > 0 and 0 < (row["property_area"] or 0) < math.inf
    ]


def read_report(spark, model_path):
    return spark.read.parquet(f"{model_path}/report").first()


@pytest.fixture(scope="module")
def price_run(spark, sample_dir, tmp_path_factory):
    model_path = str(tmp_path_factory.mktemp("price"))
    return model_path, {
        row["id"]: row
        for row in collect_dicts(queries.price_model(spark, sample_dir, model_path))
    }


def test_price_model_outperforms_market_median_baseline_and_reports_both_errors(
    spark, sample_dir, price_run
):
    model_path, predictions = price_run
    listings = read_listings_with_price_and_area(sample_dir)
    assert {listing_id: row["held_out"] for listing_id, row in predictions.items()} == {
        row["id"]: is_held_out(row) for row in listings
    }

    train_rows = [row for row in listings if not is_held_out(row)]
    rows_by_market = grouped(train_rows, "transaction_type", "property_type")

    def median_abs_log_error(predict):
        return statistics.median(
            abs(math.log(predict(row) / row[PRICE_COLUMN]))
            for row in listings
            if is_held_out(row)
        )

    def predict_market_median(row):
        return statistics.median(
            train_row[PRICE_COLUMN]
            for train_row in rows_by_market[
                row["transaction_type"], row["property_type"]
            ]
            or train_rows
        )

    model_error = median_abs_log_error(
        lambda row: predictions[row["id"]]["predicted_price"]
    )
    baseline_error = median_abs_log_error(predict_market_median)
    assert model_error <= 0.75 * baseline_error
    assert read_report(spark, model_path)[1:] == pytest.approx(
        (model_error, baseline_error), rel=0.1
    )


def test_reloaded_price_model_returns_same_predictions(spark, sample_dir, price_run):
    model_path, predictions = price_run
    reloaded_predictions_df = PriceModel.load(spark, model_path).predict(
        prepare_priced_listings(read_table(spark, sample_dir, LISTINGS))
    )
    assert_same_rows(
        reloaded_predictions_df.select("id", "predicted_price"), predictions.values()
    )


def test_held_out_prices_do_not_leak_into_predictions(
    spark, sample_dir, price_run, tmp_path
):
    modified_listings = [
        row | {PRICE_COLUMN: 77} if is_held_out(row) else row
        for row in read_listings_with_price_and_area(sample_dir)
    ]
    predictions_df = queries.price_model(
        spark, land(tmp_path, {LISTINGS: modified_listings})
    )
    assert_same_rows(
        predictions_df.select("id", "predicted_price"), price_run[1].values()
    )


def test_energy_model_outperforms_median_label_baseline_and_can_be_reloaded(
    spark, sample_dir, tmp_path
):
    predictions = collect_dicts(
        queries.energy_label_model(spark, sample_dir, str(tmp_path))
    )
    median_label = statistics.median_low(
        row["label"] for row in predictions if row["label"] and not row["held_out"]
    )
    test_rows = [row for row in predictions if row["label"] and row["held_out"]]
    model_mae = statistics.mean(
        abs(ord(row["label"]) - ord(row["predicted_label"])) for row in test_rows
    )
    baseline_mae = statistics.mean(
        abs(ord(row["label"]) - ord(median_label)) for row in test_rows
    )
    assert model_mae <= 0.9 * baseline_mae
    assert read_report(spark, tmp_path) == pytest.approx(
        (len(test_rows), model_mae, baseline_mae)
    )

    reloaded_predictions_df = EnergyModel.load(str(tmp_path)).predict(
        prepare_labelled_homes(read_table(spark, sample_dir, LISTINGS))
    )
    assert_same_rows(
        reloaded_predictions_df.select("id", "predicted_label"), predictions
    )


@pytest.mark.parametrize("within", [None, 0.01, 0.02])
def test_segments_are_compact_and_points_are_assigned_to_nearest_centroid(
    spark, sample_dir, tmp_path, within
):
    data_dir = sample_dir
    if within:
        factors = np.random.default_rng(8).uniform(1, 1 + within, (400, 2)).tolist()
        low_variance_listings = [
            listing(n, property_area=80 * a, **{PRICE_COLUMN: int(4e5 * a * b)})
            for n, (a, b) in enumerate(factors)
        ]
        data_dir = land(tmp_path / "narrow", {LISTINGS: low_variance_listings})
    rows = collect_dicts(queries.market_segments(spark, data_dir, str(tmp_path)))
    assert {row["id"] for row in rows} == {
        row["id"]
        for row in read_listings_with_price_and_area(data_dir)
        if row["transaction_type"] == "sale"
    }
    points = np.array([(row["log_area"], row["log_unit_price"]) for row in rows])
    segments = np.array([row["segment"] for row in rows])
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(8)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= 0.3 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    assert np.array(collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/centres")))[
        :, 2:
    ] == pytest.approx(centroids)


def test_models_return_valid_predictions_for_edge_case_values(spark, awkward_dir):
    prices = collect_sorted_tuples(
        queries.price_model(spark, awkward_dir), "predicted_price"
    )
    assert len(prices) == len(read_listings_with_price_and_area(awkward_dir)) and all(
        0 < price < math.inf for (price,) in prices
    )
    labels = collect_sorted_tuples(
        queries.energy_label_model(spark, awkward_dir), "label", "predicted_label"
    )
    assert {label for label, _ in labels} == {None, "b", "c", "f"} and {
        prediction for _, prediction in labels
    } <= set("abcdefg")


def test_flags_injected_anomalies_but_not_daily_seasonality(spark, tmp_path):
    rng, events = Random(6), []
    injected_anomalies = {60: "drop", 99: "surge", 135: "errors"}
    for hour in range(24 * 8):
        baseline_volume = 60 if 8 <= hour % 24 < 20 else 4
        volume = {"drop": 0, "surge": 60}.get(
            injected_anomalies.get(hour), baseline_volume + rng.randint(-3, 3)
        )
        error_rate = 0.9 if injected_anomalies.get(hour) == "errors" else 0.05
        for _ in range(volume):
            error = "invalid_json: made up" if rng.random() < error_rate else None
            events.append(
                make_event(len(events), at(hours=hour + rng.random()), error=error)
            )

    scored_df = queries.feed_anomaly_model(spark, land(tmp_path, {EVENTS: events}))
    flagged = collect_sorted_tuples(
        scored_df.filter("anomaly IS NOT NULL"), "period_start", "anomaly"
    )
    assert flagged == [
        (at(hours=hour), anomaly) for hour, anomaly in injected_anomalies.items()
    ]
    assert scored_df.count() == 24 * 8
    assert collect_sorted_tuples(scored_df.filter("is_open"), "period_start") == [
        (at(hours=24 * 8 - 1),)
    ]

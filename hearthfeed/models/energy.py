"""Predict missing energy labels from a building's age, heating source and condition.

Labels are ordinal, so the model regresses on the label's index. This penalises an error of four
letters more than an error of one, which a classifier would not do.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthfeed.functions.sql import array_sql, text_sql
from hearthfeed.models.features import (
    hashed,
    measured,
    three_valued,
    training_examples,
    with_features,
    with_split,
)
from hearthfeed.schema.listing import ENERGY_LABELS
from hearthfeed.workspace import cached

_ENERGY_LABELS_SQL = array_sql(map(text_sql, ENERGY_LABELS))
_FEATURES = (
    # Insulation regulations began in the 1970s, so fit separate slopes for the years before and after.
    *measured("property_construction_year", 1920, 1975),
    *measured("property_construction_year", 1975, 2030),
    *measured("property_renovation_year", 1975, 2030),
    *measured("ln(property_area)", 2, 7),
    *three_valued("property_is_new"),
    *three_valued("property_renovation_is_needed"),
    "property_type = 'house'",
    *hashed("energy_heating_source"),
)


@dataclass(frozen=True)
class EnergyModel:
    """Regression model for the energy label index, from 1 (a) to 7 (g)."""

    regression: LinearRegressionModel

    @classmethod
    def train(cls, homes: DataFrame, path: str) -> EnergyModel:
        """Fit on the rows of `prepare_labelled_homes` with a non-null label, and save the model under `path`."""
        labelled_df = with_features(homes.filter("label IS NOT NULL"), _FEATURES)
        midpoint_index = (len(ENERGY_LABELS) + 1) / 2
        with cached(
            training_examples(
                labelled_df, _FEATURES, _label_index_sql("label"), midpoint_index
            )
        ) as train_df:
            regression = LinearRegression(solver="normal", regParam=0.05).fit(train_df)
        regression.save(f"{path}/regression")
        return cls(regression)

    @classmethod
    def load(cls, path: str) -> EnergyModel:
        return cls(LinearRegressionModel.load(f"{path}/regression"))

    def predict(self, homes: DataFrame) -> DataFrame:
        """Add a `predicted_label` column to `homes`."""
        label_sql = f"element_at({_ENERGY_LABELS_SQL}, int(least(greatest(round(prediction), 1), {len(ENERGY_LABELS)})))"
        scored_df = self.regression.transform(with_features(homes, _FEATURES))
        return scored_df.withColumn("predicted_label", F.expr(label_sql)).drop(
            "features", "prediction"
        )


def prepare_labelled_homes(listings: DataFrame) -> DataFrame:
    """Select apartments and houses and add `label`: the lowercase energy label, or null if it is invalid."""
    label = F.lower("energy_dpe_label")
    homes = with_split(listings).filter("property_type IN ('apartment', 'house')")
    return homes.withColumn("label", F.when(label.isin(*ENERGY_LABELS), label))


def evaluate_label_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with the held-out mean absolute error, in letters, of the model and a median-label baseline."""
    labelled_df = predictions.filter("label IS NOT NULL").withColumn(
        "grade", F.expr(_label_index_sql("label"))
    )
    median_grade = (
        labelled_df.filter("NOT held_out")
        .agg(F.percentile_approx("grade", 0.5))
        .scalar()
    )
    test_df = labelled_df.filter("held_out").withColumn("usual", median_grade)
    return test_df.selectExpr(
        "count(*) AS held_out_rows",
        f"avg(abs({_label_index_sql('predicted_label')} - grade)) AS model_error",
        "avg(abs(usual - grade)) AS baseline_error",
    )


def _label_index_sql(label_col: str) -> str:
    return f"array_position({_ENERGY_LABELS_SQL}, {label_col})"

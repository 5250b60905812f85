"""Estimate a listing's asking price from its features.

The log price per square metre is modelled as a market effect, plus a location effect, plus a linear
term for size, age and amenities. The effects are medians and the linear term uses Huber loss, so both
are robust to outliers such as prices of 1 or two billion, and no rows need to be filtered out.
Effects are stored in lookup tables, so the model scales to any number of towns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthfeed.market.prices import with_unit_price
from hearthfeed.market.supply import AMENITY_COLUMNS
from hearthfeed.models.features import (
    hashed,
    measured,
    training_examples,
    with_features,
    with_split,
)
from hearthfeed.operators.skew import join_skewed
from hearthfeed.workspace import cached, write_table

_FEATURES = (
    *measured("ln(property_area)", 1, 12),
    *measured("property_construction_year", 1900, 2030),
    *AMENITY_COLUMNS,
    *hashed("property_type"),
)
# Shrinkage strength: the row count at which a group's median and its parent's have equal weight.
_PRIOR_WEIGHT = 1


@dataclass(frozen=True)
class _HierarchicalEffect:
    """An additive effect: the median `residual` per `fine` group, shrunk towards that of its `coarse` parent."""

    name: str
    coarse: str
    fine: str

    def fit(self, df: DataFrame) -> DataFrame:
        grouped = df.groupingSets(
            [[self.coarse], [self.coarse, self.fine]], self.coarse, self.fine
        )
        return grouped.agg(
            F.count("*").alias("size"),
            F.percentile_approx("residual", 0.5).alias("median"),
        )

    def subtract(self, df: DataFrame, effect_df: DataFrame) -> DataFrame:
        """Subtract this effect from `residual` and add it to `level`. Unseen values fall back to the parent, then 0."""
        coarse_df = effect_df.filter(F.isnull(self.fine)).selectExpr(
            self.coarse, "median AS _parent"
        )
        fine_df = effect_df.selectExpr(
            self.coarse, self.fine, "median AS _own", "size AS _size"
        )
        term = F.expr(
            f"coalesce((_size * _own + {_PRIOR_WEIGHT} * _parent) / (_size + {_PRIOR_WEIGHT}), _parent, 0D)"
        )
        df = join_skewed(df, coarse_df, [self.coarse], "left", spread_by=["id"])
        return (
            join_skewed(df, fine_df, [self.coarse, self.fine], "left", spread_by=["id"])
            .withColumns(
                {"level": F.col("level") + term, "residual": F.col("residual") - term}
            )
            .drop("_parent", "_own", "_size")
        )


_EFFECTS = (
    _HierarchicalEffect("markets", "transaction_type", "property_type"),
    _HierarchicalEffect("places", "location_department", "location_city_insee_code"),
)


@dataclass(frozen=True)
class PriceModel:
    """One lookup table per hierarchical effect, plus a regression on the remaining residuals."""

    tables: tuple[DataFrame, ...]
    regression: LinearRegressionModel

    @classmethod
    def train(cls, listings: DataFrame, path: str) -> PriceModel:
        """Fit on rows of `prepare_priced_listings` in a fixed number of passes, and save the model under `path`."""
        residuals_df = _init_residuals(listings)
        tables = []
        for effect in _EFFECTS:
            tables.append(
                write_table(effect.fit(residuals_df), f"{path}/{effect.name}")
            )
            residuals_df = effect.subtract(residuals_df, tables[-1])
        with cached(
            training_examples(
                with_features(residuals_df, _FEATURES), _FEATURES, "residual", 0
            )
        ) as train_df:
            regression = LinearRegression(
                loss="huber", regParam=0.1, maxIter=40, tol=1e-4
            ).fit(train_df)
        regression.save(f"{path}/regression")
        return cls(tuple(tables), regression)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PriceModel:
        tables = tuple(
            spark.read.parquet(f"{path}/{effect.name}") for effect in _EFFECTS
        )
        return cls(tables, LinearRegressionModel.load(f"{path}/regression"))

    def predict(self, listings: DataFrame) -> DataFrame:
        """Add a `predicted_price` column to `listings`. The prediction does not depend on the listing's own price."""
        residuals_df = _init_residuals(listings)
        for effect, effect_df in zip(_EFFECTS, self.tables, strict=True):
            residuals_df = effect.subtract(residuals_df, effect_df)
        scored_df = self.regression.transform(with_features(residuals_df, _FEATURES))
        return scored_df.selectExpr(
            *listings.columns,
            "property_area * exp(level + prediction) AS predicted_price",
        )


def prepare_priced_listings(listings: DataFrame) -> DataFrame:
    """Return the listings that have a `price` and an area, for training and evaluation."""
    return with_split(with_unit_price(listings)).withColumnRenamed(
        "transaction_price_current", "price"
    )


def evaluate_price_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with the held-out median absolute log error of the model and a market-median baseline."""
    market_keys = ["transaction_type", "property_type"]
    train_df = predictions.filter("NOT held_out")
    median_price = F.percentile_approx("price", 0.5)
    medians_df = train_df.groupBy(market_keys).agg(median_price.alias("usual"))
    test_df = join_skewed(
        predictions.filter("held_out"),
        medians_df,
        market_keys,
        "left",
        spread_by=["id"],
    )
    return test_df.withColumn(
        "baseline", F.coalesce("usual", train_df.agg(median_price).scalar())
    ).selectExpr(
        "count(*) AS held_out_rows",
        "percentile_approx(abs(ln(predicted_price / price)), 0.5) AS model_error",
        "percentile_approx(abs(ln(baseline / price)), 0.5) AS baseline_error",
    )


def _init_residuals(listings: DataFrame) -> DataFrame:
    return listings.withColumns({"level": F.lit(0.0), "residual": F.ln("unit_price")})

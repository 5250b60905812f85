"""K-means market segmentation by area and unit price."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthfeed.market.prices import with_unit_price
from hearthfeed.models.features import with_features
from hearthfeed.workspace import materialize

_FEATURE_COLUMNS = ("log_area", "log_unit_price")


def cluster_sale_listings(
    listings: DataFrame, num_segments: int = 8, seed: int = 7
) -> DataFrame:
    """Return each sale listing's features and the `segment` with the nearest centroid.

    K-means is fitted on the distinct points, weighted by listing count. Both features are divided by
    the same scale factor, which preserves the clusters but makes the convergence tolerance independent
    of the market's variance.
    """
    sales = with_unit_price(listings).filter("transaction_type = 'sale'")
    points = sales.selectExpr(
        "id", "ln(property_area) AS log_area", "ln(unit_price) AS log_unit_price"
    )
    weighted_df = materialize(
        points.groupBy(*_FEATURE_COLUMNS).agg(F.count("*").alias("weight"))
    )
    scale, *means = weighted_df.agg(
        F.hypot(*map(F.stddev_pop, _FEATURE_COLUMNS)), *map(F.avg, _FEATURE_COLUMNS)
    ).first()
    if not scale:
        # There is at most one distinct point, so assign every row to the same segment.
        return points.withColumn("segment", F.lit(0))
    features = [
        f"({column} - {mean!r}D) / {scale!r}D"
        for column, mean in zip(_FEATURE_COLUMNS, means, strict=True)
    ]
    kmeans = KMeans(
        k=num_segments,
        weightCol="weight",
        predictionCol="segment",
        seed=seed,
        maxIter=100,
        tol=0.005,
    )
    return (
        kmeans.fit(with_features(weighted_df, features))
        .transform(with_features(points, features))
        .drop("features")
    )


def compute_segment_centroids(segmented_df: DataFrame) -> DataFrame:
    """Return the listing count and centroid of each segment."""
    return segmented_df.groupBy("segment").agg(
        F.count("*").alias("listings"),
        *(F.avg(column).alias(column) for column in _FEATURE_COLUMNS),
    )

"""K-means clustering of measured parcel dimensions into size classes."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    least,
    lit,
    log,
    row_number,
)

from parcelyard.session import run_concurrently

SIDE_COLUMNS = ["largo_cu", "ancho_cu", "alto_cu"]

# K-means can converge to a poor local optimum, so fit with several seeds and keep the lowest-cost model.
NUM_INITIALISATIONS = 4


def count_measured_sizes(measurements: DataFrame) -> DataFrame:
    """Count the `measurements` of each distinct size whose three dimensions are all positive."""
    valid_measurements = measurements.dropna(subset=SIDE_COLUMNS).where(
        least(*SIDE_COLUMNS) > 0
    )
    return valid_measurements.groupBy(*SIDE_COLUMNS).agg(
        count("*").alias("measurements")
    )


def classify_sizes(sizes: DataFrame, classes: int) -> DataFrame:
    """Add `size_class`, where 1 is the smallest. Dimensions are log-transformed so that distances reflect ratios."""
    log_sides = [log(side) for side in SIDE_COLUMNS]
    if sizes.limit(classes + 1).count() <= classes:
        return sizes.withColumn(
            "size_class",
            row_number().over(Window.orderBy(sum(log_sides), *SIDE_COLUMNS)),
        )

    points = sizes.withColumn("features", array_to_vector(array(*log_sides)))
    models = run_concurrently(
        sizes.sparkSession,
        [
            partial(_fit_kmeans, points, classes, seed)
            for seed in range(NUM_INITIALISATIONS)
        ],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    centroids = best_model.clusterCenters()
    clusters_by_size = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster].sum()
    )
    size_class = array_position(lit(clusters_by_size), col("prediction")).cast("int")
    return best_model.transform(points).select(
        *sizes.columns, size_class.alias("size_class")
    )


def _fit_kmeans(points: DataFrame, classes: int, seed: int) -> KMeansModel:
    return KMeans(
        k=classes, weightCol="measurements", seed=seed, maxIter=100, tol=1e-4
    ).fit(points)

"""Patient segmentation by healthcare utilization."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careframe.functions.columns import filled
from careframe.functions.numbers import sum_or_zero
from careframe.plans.definitions import PATIENT
from careframe.sources.extracts import read_extract
from careframe.sources.storage import materialize, materialize_with_count

UTILIZATION_MEASURES = ("event_count", "admission_count", "total_cost")

# Grid cell width, in standard deviations. Centroids are fitted on patient counts per cell, so the
# cost of an iteration does not depend on the number of patients.
_CELL_WIDTH = 0.1
_PORTIONS = 10_000
_RESTARTS = 3


def patient_segments(
    spark: SparkSession, source: str, *, segments: int = 5
) -> DataFrame:
    """Cluster patients by their events, admissions and cost with k-means.

    Each measure is log-transformed and standardized. Segments are numbered from lowest to highest
    utilization.
    """
    patients = materialize(
        read_extract(spark, source, "clinical_events")
        .where(filled(PATIENT))
        .groupBy(PATIENT)
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(F.col("event_type") == "ADMISSION").alias("admission_count"),
            sum_or_zero("cost").alias("total_cost"),
        )
    )
    log_measures = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in UTILIZATION_MEASURES
    ]
    means, stddevs = patients.agg(
        F.array(*map(F.avg, log_measures)), F.array(*map(F.stddev_pop, log_measures))
    ).first()
    features = [
        (value - mean) / stddev if stddev else F.lit(0.0)
        for value, mean, stddev in zip(log_measures, means, stddevs)
    ]
    distances = [
        sum((value - coordinate) ** 2 for value, coordinate in zip(features, centroid))
        for centroid in _fit_centroids(patients, features, segments)
    ]
    nearest_index = (
        F.array_position(F.array(*distances), F.array_min(F.array(*distances))) - 1
    )
    return patients.withColumn("segment", nearest_index.cast("int"))


def _fit_centroids(
    patients: DataFrame, features: list[Column], k: int
) -> list[list[float]]:
    """Return the centroids of the lowest-cost k-means run, in ascending order of coordinate sum."""
    cell = F.array(*(F.round(value / _CELL_WIDTH) * _CELL_WIDTH for value in features))
    cells, cell_count = materialize_with_count(
        patients.groupBy(cell.alias("cell")).count().orderBy("cell")
    )
    if cell_count <= k:
        return sorted((row.cell for row in cells.collect()), key=sum) or [
            [0.0] * len(features)
        ]
    # MLlib ignores weights when initializing centroids, so dense cells are split into rows of
    # similar weight; otherwise a few outlier patients would get their own centroids.
    patient_count = cells.agg(F.sum("count")).scalar()
    split_count = F.ceil(F.col("count") * _PORTIONS / patient_count).cast("int")
    weights = F.explode(F.array_repeat(F.col("count") / split_count, split_count))
    training_df = materialize(
        cells.select(array_to_vector("cell").alias("features"), weights.alias("weight"))
    )
    kmeans = KMeans(k=k, weightCol="weight", tol=_CELL_WIDTH / 2)
    models = (kmeans.setSeed(seed).fit(training_df) for seed in range(_RESTARTS))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(
        (centroid.tolist() for centroid in best_model.clusterCenters()), key=sum
    )

"""Fit a regression on a DataFrame's training rows and score all of its rows.

Rows with identical features are first aggregated into one weighted group. Bucketized features
bound the number of groups, so the cost of the optimizer's iterations does not depend on the data
size, no downsampling is needed, and scoring is a join.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from careframe.functions.columns import ColumnOrName, as_column
from careframe.functions.numbers import sum_or_zero
from careframe.operators.skew import broadcast_if_small, lookup
from careframe.sources.storage import materialize

# With feature hashing the model has a fixed size, and categories unseen in training have no effect.
_NUM_HASHED_FEATURES = 1 << 14

_MAX_ITERATIONS = 100
_TOLERANCE = 1e-5


def bucketize(value: ColumnOrName, *thresholds: float) -> Column:
    """Return the number of ``thresholds`` the value exceeds as a string, or "unknown" for null."""
    bucket_index = sum(
        (as_column(value) > threshold).cast("int") for threshold in thresholds
    )
    return F.coalesce(bucket_index.cast("string"), F.lit("unknown"))


def with_probability(
    df: DataFrame,
    features: Sequence[str],
    label_column: str,
    is_training: Column,
    output_column: str,
) -> DataFrame:
    """Fit a logistic regression and add the probability that the 0/1 ``label_column`` is 1.

    Numeric features are continuous, string and boolean features are categorical, and nulls are
    ignored. Unless the training rows contain both classes, every row gets the smoothed base rate.
    """
    groups, stats = _aggregate_by_features(
        df, features, F.when(is_training, F.col(label_column))
    )
    if stats.total in (0, stats.rows):
        return df.withColumn(output_column, F.lit((stats.total + 1) / (stats.rows + 2)))
    class_counts = F.array(F.col("_rows") - F.col("_total"), F.col("_total"))
    training_df = groups.select(
        "features", F.posexplode(class_counts).alias("label", "_weight")
    )
    model = LogisticRegression(**_ridge_options(stats.rows)).fit(
        training_df.where("_weight > 0")
    )
    probability = vector_to_array("probability")[1]
    scores = model.transform(groups).select(*features, probability.alias(output_column))
    return lookup(df, broadcast_if_small(scores, stats.cells), features)


def with_estimate(
    df: DataFrame,
    features: Sequence[str],
    target: Column,
    is_training: Column,
    output_column: str,
) -> DataFrame:
    """Fit a linear regression and add its estimate of ``target``, or 0 without training rows.

    Features are handled as in :func:`with_probability`. Estimates are clipped to the range seen in
    training, however extreme a row's features are.
    """
    groups, stats = _aggregate_by_features(df, features, F.when(is_training, target))
    if stats.lowest == stats.highest:
        return df.withColumn(output_column, F.lit(stats.lowest or 0.0))
    training_df = groups.select(
        "features", F.col("_mean").alias("label"), F.col("_rows").alias("_weight")
    )
    model = LinearRegression(**_ridge_options(stats.rows)).fit(
        training_df.where("_weight > 0")
    )
    estimate = F.least(
        F.greatest("prediction", F.lit(stats.lowest)), F.lit(stats.highest)
    )
    scores = model.transform(groups).select(*features, estimate.alias(output_column))
    return lookup(df, broadcast_if_small(scores, stats.cells), features)


def _aggregate_by_features(
    df: DataFrame, features: Sequence[str], outcome: Column
) -> tuple[DataFrame, Row]:
    """Return each feature combination's vector and non-null outcome aggregates, plus overall stats."""
    groups = materialize(
        df.groupBy(*features).agg(
            F.count(outcome).alias("_rows"),
            sum_or_zero(outcome).alias("_total"),
            F.avg(outcome).alias("_mean"),
        )
    )
    stats = groups.agg(
        F.count("*").alias("cells"),
        sum_or_zero("_rows").alias("rows"),
        sum_or_zero("_total").alias("total"),
        F.min("_mean").alias("lowest"),
        F.max("_mean").alias("highest"),
    ).first()
    hasher = FeatureHasher(
        inputCols=features, outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    return hasher.transform(groups), stats


def _ridge_options(training_row_count: int) -> dict:
    """Return estimator options with an L2 penalty equal to a unit normal prior on each coefficient.

    The penalty stabilizes rare categories and weakens as the training set grows.
    """
    return {
        "weightCol": "_weight",
        "regParam": 1 / training_row_count,
        "standardization": False,
        "maxIter": _MAX_ITERATIONS,
        "tol": _TOLERANCE,
    }

"""A random forest that predicts the probability that a reactor within limits soon breaches one."""

from pyspark.ml import PipelineModel
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count

from hotleg.functions.columns import all_of, is_true
from hotleg.functions.numbers import is_finite
from hotleg.models import training
from hotleg.operators.joins import as_of_join
from hotleg.operators.timeline import build_timeline
from hotleg.operators.trends import is_breach
from hotleg.schema import (
    FLOW,
    FLUX,
    PRESSURE,
    RADIATION,
    SCORED_SENSORS,
    TEMPERATURE,
    TIME,
)

_CHANGE_FEATURES = training.change_features(
    (PRESSURE, TEMPERATURE, FLOW, FLUX, RADIATION), (1, 4)
)


def build_examples(readings: DataFrame, horizon_s: float = 30.0) -> DataFrame:
    """Build examples from readings that are within limits and have finite scored sensors.

    The ``actual`` label is true if a breach follows within ``horizon_s`` seconds.
    """
    within_limits = readings.where(
        ~is_breach() & all_of(map(is_finite, SCORED_SENSORS))
    )
    rows = training.with_change_features(
        build_timeline(within_limits, *SCORED_SENSORS), _CHANGE_FEATURES
    )
    rows = as_of_join(
        rows, readings.where(is_breach()), col(TIME), forward=True, strict=True
    )
    actual = is_true(col("match") - col(TIME) <= horizon_s)
    return rows.withColumns({"actual": actual, "is_test": training.is_test_day()}).drop(
        "match"
    )


def fit(rows: DataFrame, trees: int = 10, depth: int = 6) -> PipelineModel:
    """Fit a model that outputs ``probability`` and the constant baseline ``base_rate``.

    Regression trees on 0/1 labels directly minimize the squared error of the probability.
    """
    train_df = rows.withColumn("label", col("actual").cast("double"))
    (base_rate,) = train_df.agg(avg("label")).first()
    if base_rate is None:
        return training.constant_pipeline("0D AS probability, 0D AS base_rate")
    forest = RandomForestRegressor(
        numTrees=trees, maxDepth=depth, minInstancesPerNode=20, seed=0
    )
    output_sql = f"prediction AS probability, {base_rate!r}D AS base_rate"
    return training.fit_pipeline(
        train_df, [*SCORED_SENSORS, *_CHANGE_FEATURES], forest, output_sql
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compute the mean squared error (Brier score) of the model and the constant baseline."""
    actual = col("actual").cast("double")
    return predictions.agg(
        count("*").alias("examples"),
        avg((col("probability") - actual) ** 2).alias("model_error"),
        avg((col("base_rate") - actual) ** 2).alias("constant_error"),
    )

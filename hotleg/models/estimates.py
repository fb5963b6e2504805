"""Regression trees that estimate each scored sensor from the other fifteen."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, isnull, lit

from hotleg.functions.columns import alias_columns, explode_records, all_not_null
from hotleg.functions.numbers import clamp, finite_or_null
from hotleg.models import training
from hotleg.operators.series import Series, latest
from hotleg.operators.timeline import filter_timeline_readings
from hotleg.schema import REACTOR, SCORED_SENSORS, SENSORS, SEQ

# Far above any real value. Outliers are clamped to this so that sums of squares do not overflow.
_MAX_VALUE = 1e6


def examples(readings: DataFrame) -> DataFrame:
    """Return timeline readings with non-finite values nulled and forward-filled ``known_<sensor>``.

    Missing values are filled per reactor and separately for training and test days, so that test
    data cannot leak into training rows.
    """
    sensor_values = {name: finite_or_null(name).cast("double") for name in SENSORS}
    rows = filter_timeline_readings(readings).select(
        REACTOR,
        SEQ,
        training.is_test_day().alias("is_test"),
        *alias_columns(sensor_values),
    )
    forward_fills = {
        f"known_{name}": latest(clamp(col(name), _MAX_VALUE)) for name in SENSORS
    }
    return (
        Series.of(rows, REACTOR, [SEQ])
        .split_by("is_test")
        .running(**forward_fills)
        .to_frame()
    )


def fit(rows: DataFrame, depth: int = 9) -> PipelineModel:
    """Fit a model that outputs ``estimated_<sensor>`` and the mean baseline ``usual_<sensor>``."""
    means = rows.agg(
        *[avg(clamp(col(s), _MAX_VALUE)).alias(s) for s in SENSORS]
    ).first()
    input_exprs = [
        f"coalesce(known_{name}, {means[name] or 0.0!r}D) AS in_{name}"
        for name in SENSORS
    ]
    mean_exprs = [
        f"try_cast('{means[name]}' AS double) AS usual_{name}"
        for name in SCORED_SENSORS
    ]
    imputer = SQLTransformer(
        statement=f"SELECT *, {', '.join(input_exprs + mean_exprs)} FROM __THIS__"
    )

    def fit_sensor_model(sensor: str) -> PipelineModel:
        if means[sensor] is None:
            return training.constant_pipeline(f"double(NULL) AS estimated_{sensor}")
        feature_cols = [f"in_{name}" for name in SENSORS if name != sensor]
        assembler = VectorAssembler(
            inputCols=feature_cols, outputCol=f"without_{sensor}"
        )
        tree = DecisionTreeRegressor(
            featuresCol=assembler.getOutputCol(),
            predictionCol=f"estimated_{sensor}",
            maxDepth=depth,
            maxBins=128,
            minInstancesPerNode=20,
            seed=0,
        )
        train_df = imputer.transform(rows.where(all_not_null(sensor)))
        return Pipeline(stages=[assembler, tree]).fit(
            train_df.withColumn("label", clamp(col(sensor), _MAX_VALUE))
        )

    return PipelineModel([imputer, *map(fit_sensor_model, SCORED_SENSORS)])


def estimate_sensors(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """Return one estimate row for each scored sensor value that is missing or from a test day."""
    per_sensor = explode_records(
        {
            "sensor": lit(name),
            "actual": col(name),
            "estimate": col(f"estimated_{name}"),
            "usual": col(f"usual_{name}"),
        }
        for name in SCORED_SENSORS
    )
    predictions = model.transform(
        rows.where(col("is_test") | ~all_not_null(*SCORED_SENSORS))
    )
    unpivoted = predictions.select(SEQ, REACTOR, "is_test", per_sensor)
    return unpivoted.where(col("is_test") | isnull("actual")).drop("is_test")


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compute the per-sensor mean squared error of the model and the training-mean baseline."""
    errors = {
        f"{name}_error": avg((col(prediction_col) - col("actual")) ** 2)
        for name, prediction_col in (("model", "estimate"), ("constant", "usual"))
    }
    return predictions.groupBy("sensor").agg(
        count("actual").alias("examples"), *alias_columns(errors)
    )

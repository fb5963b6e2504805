"""Linear regression that forecasts pressure five readings ahead from lagged differences."""

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, lead, lit

from hotleg.functions.numbers import clamp, is_finite
from hotleg.models import training
from hotleg.operators.timeline import build_timeline
from hotleg.plant import SLOPE_WINDOW_ROWS
from hotleg.schema import PRESSURE, TIME

ROWS_AHEAD = 5

_CHANGE_FEATURES = training.change_features([PRESSURE], (1, 2, SLOPE_WINDOW_ROWS))
# MPa per reading. Faster changes are usually spikes, so they are clamped before extrapolating.
_MAX_CHANGE_RATE = 0.15
# Noise floor in MPa. Smaller residuals get the same weight as one of this size.
_NOISE = 0.02
# MPa. Far above any real change; extreme outliers are clamped to this for training.
_MAX_CHANGE = 100.0


def examples(readings: DataFrame) -> DataFrame:
    """Build examples with the pressure five readings ahead as the ``actual`` target.

    Only rows whose target reading is on schedule are kept.
    """

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "actual": lead(PRESSURE, ROWS_AHEAD).over(window),
            "ahead_s": lead(TIME, ROWS_AHEAD).over(window) - col(TIME),
            **training.recent_changes(window, _CHANGE_FEATURES),
        }

    series = build_timeline(readings.where(is_finite(PRESSURE)), PRESSURE)
    df = series.nearby(
        build_window_columns, before=SLOPE_WINDOW_ROWS, after=ROWS_AHEAD
    ).to_frame()
    slope = col(f"{PRESSURE}_change_{SLOPE_WINDOW_ROWS}") / SLOPE_WINDOW_ROWS
    derived = {
        "is_test": training.is_test_day(),
        "straight_line": col(PRESSURE) + slope * ROWS_AHEAD,
        **{
            name: clamp(col(name), lag * _MAX_CHANGE_RATE)
            for name, (_, lag) in _CHANGE_FEATURES.items()
        },
    }
    return df.where(col("ahead_s").between(ROWS_AHEAD - 1, ROWS_AHEAD + 1)).withColumns(
        derived
    )


def fit(rows: DataFrame, passes: int = 3) -> PipelineModel:
    """Fit a pipeline that adds ``predicted``.

    Uses iteratively reweighted least squares to minimise the absolute error.
    """
    model = training.constant_pipeline(f"{PRESSURE} AS predicted")
    if rows.isEmpty():
        return model
    abs_error = F.abs(clamp(col("actual") - col("predicted"), _MAX_CHANGE))
    train_cols = {
        "label": clamp(col("actual") - col(PRESSURE), _MAX_CHANGE),
        "weight": 1 / greatest(abs_error, lit(_NOISE)),
    }
    for _ in range(passes):
        weighted = (
            model.transform(rows)
            .withColumns(train_cols)
            .select(*_CHANGE_FEATURES, *train_cols, PRESSURE)
        )
        regressor = LinearRegression(weightCol="weight", solver="normal", regParam=1e-6)
        model = training.fit_pipeline(
            weighted,
            list(_CHANGE_FEATURES),
            regressor,
            f"{PRESSURE} + prediction AS predicted",
        )
    return model


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the model and the persistence and linear baselines."""
    forecast_cols = {
        "model": "predicted",
        "unchanged": PRESSURE,
        "straight_line": "straight_line",
    }
    errors = [
        avg(F.abs(col(forecast_col) - col("actual"))).alias(f"{name}_error")
        for name, forecast_col in forecast_cols.items()
    ]
    return predictions.agg(count("*").alias("examples"), *errors)

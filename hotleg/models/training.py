"""Shared helpers for supervised models: train/test split, lag features and pipeline fitting.

A model's *examples* contain its features, the ``actual`` target and ``is_test``. Fitting returns a
Spark ML pipeline that adds predictions to such examples and can be saved and loaded.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from hotleg.functions.numbers import grid_cell_index, finite_or_null
from hotleg.functions.times import DAY_S
from hotleg.operators.series import Series
from hotleg.operators.timeline import MAX_STEP_S
from hotleg.schema import TIME

_TEST_DAY_CYCLE = 4


def is_test_day() -> Column:
    """Hold out every fourth day in full, because adjacent readings are near-duplicates."""
    return grid_cell_index(TIME, DAY_S) % _TEST_DAY_CYCLE == 0


def change_features(
    sensors: Sequence[str], lags: Sequence[int]
) -> dict[str, tuple[str, int]]:
    """Map each lagged-difference feature name to its ``(sensor, lag)``, with lags in readings."""
    return {
        f"{sensor}_change_{lag}": (sensor, lag) for sensor in sensors for lag in lags
    }


def recent_changes(
    window: WindowSpec, features: Mapping[str, tuple[str, int]]
) -> dict[str, Column]:
    """Build the :func:`change_features` columns over a timeline window.

    A feature is 0 if the lagged reading is unusable. This includes lags across a gap, and across
    midnight, which could leak test data into training.
    """

    def compute_lag_diff(sensor: str, lag: int) -> Column:
        lagged_time = F.lag(TIME, lag).over(window)
        is_contiguous = col(TIME) - lagged_time <= lag + MAX_STEP_S
        is_same_day = grid_cell_index(lagged_time, DAY_S) == grid_cell_index(
            TIME, DAY_S
        )
        difference = finite_or_null(col(sensor) - F.lag(sensor, lag).over(window))
        return coalesce(when(is_contiguous & is_same_day, difference), lit(0.0))

    return {name: compute_lag_diff(*spec) for name, spec in features.items()}


def with_change_features(
    series: Series, features: Mapping[str, tuple[str, int]]
) -> DataFrame:
    """Return the timeline as a DataFrame with the :func:`recent_changes` columns added."""
    max_lag = max(lag for _, lag in features.values())
    with_features = series.spread().nearby(
        lambda window: recent_changes(window, features), before=max_lag
    )
    return with_features.to_frame()


def fit_pipeline(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    estimator: Estimator,
    output_expr: str,
) -> PipelineModel:
    """Fit the estimator. ``output_expr`` is the SQL that derives the output from ``prediction``."""
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    return Pipeline(
        stages=[assembler, estimator, _add_column_transformer(output_expr)]
    ).fit(train_df)


def constant_pipeline(output_expr: str) -> PipelineModel:
    """Return a fallback model for empty training data that only adds ``output_expr``."""
    return PipelineModel([_add_column_transformer(output_expr)])


def _add_column_transformer(column_expr: str) -> SQLTransformer:
    return SQLTransformer(statement=f"SELECT *, {column_expr} FROM __THIS__")

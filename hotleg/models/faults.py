"""A random forest that classifies a reactor's current fault, if any, from its sensor readings."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit

from hotleg.functions.columns import all_of, translate
from hotleg.functions.numbers import is_finite
from hotleg.models import training
from hotleg.operators.labels import attach_labels
from hotleg.operators.timeline import build_timeline
from hotleg.plant import FAULTS, NONE
from hotleg.schema import FLOW, PRESSURE, RADIATION, SENSORS, TEMPERATURE

CLASSES = (NONE, *FAULTS)

# Raw values cannot separate a fault from the slow recovery after it; the direction of change can.
_CHANGE_FEATURES = training.change_features(
    (
        PRESSURE,
        TEMPERATURE,
        FLOW,
        RADIATION,
        "containment_press_mpa",
        "steam_pressure_mpa",
        "feedwater_flow_kgs",
    ),
    (1, 3),
)


def examples(readings: DataFrame, labels: DataFrame) -> DataFrame:
    """Build examples from readings whose sensors are all finite; ``actual`` is the fault label."""
    series = build_timeline(readings.where(all_of(map(is_finite, SENSORS))), *SENSORS)
    is_valid_label = (
        col("fault").isin(*FAULTS) & is_finite("start_epoch") & is_finite("end_epoch")
    )
    rows = attach_labels(
        training.with_change_features(series, _CHANGE_FEATURES),
        labels.where(is_valid_label),
    )
    output_cols = {
        "actual": coalesce("fault", lit(NONE)),
        "is_test": training.is_test_day(),
    }
    return rows.withColumns(output_cols).drop("label_id", "fault")


def fit(rows: DataFrame, trees: int = 12, depth: int = 7) -> PipelineModel:
    """Fit a model that outputs ``predicted``, with balanced class weights since faults are rare."""
    class_counts = dict(rows.groupBy("actual").count().collect())
    if len(class_counts) < 2:
        return training.constant_pipeline(
            f"'{next(iter(class_counts), NONE)}' AS predicted"
        )
    class_weights = {
        name: max(class_counts.values()) / count for name, count in class_counts.items()
    }
    class_indices = {name: index for index, name in enumerate(CLASSES)}
    train_df = rows.withColumns(
        {
            "label": translate("actual", class_indices),
            "weight": translate("actual", class_weights),
        }
    )
    forest = RandomForestClassifier(
        weightCol="weight",
        numTrees=trees,
        maxDepth=depth,
        minInstancesPerNode=5,
        seed=0,
    )
    output_sql = f"array{CLASSES}[int(prediction)] AS predicted"
    return training.fit_pipeline(
        train_df, [*SENSORS, *_CHANGE_FEATURES], forest, output_sql
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compute the recall of each class."""
    is_correct = (col("predicted") == col("actual")).cast("int")
    return predictions.groupBy("actual").agg(
        F.count("*").alias("examples"), avg(is_correct).alias("recall")
    )

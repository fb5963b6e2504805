"""Jobs that train models on archived data. Each saves its model alongside a report."""

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from hotleg.models import breaches, estimates, faults, normality, pressure, regimes
from hotleg.schema import PRESSURE, REACTOR, SEQ
from hotleg.sources.storage import resolve_output_dir
from hotleg.sources.tables import read_table, write_table


def fault_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a reactor fault classifier on labelled faults and evaluate it on held-out days."""
    examples = faults.examples(
        read_table(spark, data_dir, "readings"),
        read_table(spark, data_dir, "fault_labels"),
    )
    folder = resolve_output_dir(spark, out_dir, "fault_classifier")
    return _train_and_test(
        examples, faults.fit, faults.evaluate, folder, "actual", "predicted"
    )


def breach_predictor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Model the probability of a limit breach within 30 seconds and evaluate on held-out days."""
    examples = breaches.build_examples(read_table(spark, data_dir, "readings"))
    folder = resolve_output_dir(spark, out_dir, "breach_predictor")
    columns = ("actual", "probability", "base_rate")
    return _train_and_test(
        examples, breaches.fit, breaches.evaluate, folder, *columns
    ).drop("base_rate")


def pressure_forecast_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a model to forecast pressure five readings ahead and evaluate it on held-out days."""
    examples = pressure.examples(read_table(spark, data_dir, "readings"))
    folder = resolve_output_dir(spark, out_dir, "pressure_forecast_model")
    columns = (PRESSURE, "actual", "predicted", "straight_line")
    return _train_and_test(
        examples, pressure.fit, pressure.evaluate, folder, *columns
    ).drop("straight_line")


def missing_sensor_estimates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Model each scored sensor from the others, impute its gaps and evaluate on held-out days."""
    folder = resolve_output_dir(spark, out_dir, "missing_sensor_estimates")
    examples = estimates.examples(read_table(spark, data_dir, "readings"))
    saved_examples = write_table(examples, f"{folder}/examples")
    model = estimates.fit(saved_examples.where(~col("is_test")))
    model.save(f"{folder}/model")
    purpose = when(isnull("actual"), "fill").otherwise("test")
    predictions = estimates.estimate_sensors(saved_examples, model).withColumn(
        "purpose", purpose
    )
    predictions = write_table(predictions, f"{folder}/estimates", "purpose")
    estimates.evaluate(predictions).write.json(f"{folder}/report")
    return predictions.select(SEQ, "sensor", REACTOR, "actual", "estimate")


def operating_regimes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster the fleet's readings into six operating regimes and return the assignments."""
    assignments, centroids = regimes.operating_regimes(
        read_table(spark, data_dir, "readings")
    )
    write_table(
        centroids, f"{resolve_output_dir(spark, out_dir, 'operating_regimes')}/regimes"
    )
    return assignments.select(SEQ, REACTOR, "regime", "distance")


def multivariate_anomalies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag anomalous combinations of sensor values that no single threshold would catch."""
    scored, model = normality.multivariate_anomalies(
        read_table(spark, data_dir, "readings"),
        read_table(spark, data_dir, "fault_labels"),
    )
    write_table(
        model.to_frame(spark),
        f"{resolve_output_dir(spark, out_dir, 'multivariate_anomalies')}/model",
    )
    return scored


def _train_and_test(
    examples: DataFrame,
    fit: Callable[[DataFrame], PipelineModel],
    evaluate: Callable[[DataFrame], DataFrame],
    folder: str,
    *columns: str,
) -> DataFrame:
    """Fit and evaluate a model, saving the examples, model, test predictions and report."""
    saved_examples = write_table(examples, f"{folder}/examples")
    model = fit(saved_examples.where(~col("is_test")))
    model.save(f"{folder}/model")
    predictions = model.transform(saved_examples.where("is_test")).select(
        SEQ, REACTOR, *columns
    )
    predictions = write_table(predictions, f"{folder}/predictions")
    evaluate(predictions).write.json(f"{folder}/report")
    return predictions

"""Test ML model predictions, accuracy on held-out days, and saved artifacts."""

import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from hotleg.models import breaches, faults, pressure, training
from hotleg.operators.timeline import build_timeline
from hotleg.plans import models, models_sql
from hotleg.schema import SCORED_SENSORS
from hotleg.session import SLICE_ROWS, session_settings
from hotleg.sources.tables import read_table
from tests.support import (
    START_EPOCH,
    assert_same_rows,
    make_input_df,
    make_reading_rows,
    readings,
    run_sql,
    collect_sorted_tuples,
    write_tables,
)

TEST_DAY = START_EPOCH + 86_400


def test_fault_classifier_recall_on_held_out_days(spark, sample_dir, tmp_path):
    predictions_df = models.fault_classifier(spark, sample_dir, str(tmp_path))
    pdf = predictions_df.toPandas()
    recalls = (pdf.predicted == pdf.actual).groupby(pdf.actual).mean()
    assert recalls.mean() >= 0.85
    assert dict(
        collect_sorted_tuples(spark.read.json(f"{tmp_path}/report"), "actual", "recall")
    ) == pytest.approx(recalls.to_dict())

    held_out_df = spark.read.parquet(f"{tmp_path}/examples").where("is_test")
    assert_same_rows(
        PipelineModel.load(f"{tmp_path}/model")
        .transform(held_out_df)
        .select(*predictions_df.columns),
        predictions_df,
    )


def test_breach_probabilities_outperform_base_rate(spark, sample_dir, tmp_path):
    pdf = models.breach_predictor(spark, sample_dir, str(tmp_path)).toPandas()
    report = spark.read.json(f"{tmp_path}/report").first()
    assert pdf.probability.between(0, 1).all()
    assert report.model_error == pytest.approx(
        ((pdf.probability - pdf.actual) ** 2).mean()
    )
    assert report.model_error < 0.8 * report.constant_error


def test_pressure_forecast_outperforms_both_baselines(spark, sample_dir, tmp_path):
    pdf = models.pressure_forecast_model(spark, sample_dir, str(tmp_path)).toPandas()
    report = spark.read.json(f"{tmp_path}/report").first()
    assert report.model_error == pytest.approx(
        (pdf.predicted - pdf.actual).abs().mean()
    )
    assert report.model_error < min(report.unchanged_error, report.straight_line_error)


def test_example_labels_match_sql_on_edge_case_data(spark, odd_dir, large_scale_plans):
    readings_df, labels_df = (
        read_table(spark, odd_dir, name) for name in ("readings", "fault_labels")
    )
    for examples_df, reference_sql in (
        (faults.examples(readings_df, labels_df), models_sql.FAULT_EXAMPLES),
        (breaches.build_examples(readings_df), models_sql.BREACH_EXAMPLES),
        (pressure.examples(readings_df), models_sql.PRESSURE_EXAMPLES),
    ):
        assert_same_rows(
            examples_df.select("seq", "is_test", "actual"),
            run_sql(reference_sql, odd_dir),
        )


@pytest.mark.parametrize("reactors", [1, 400])
def test_large_input_scales_partitions_without_changing_examples(spark, reactors):
    readings_df = readings(
        spark,
        reactor_id=[f"UNIT-{i * reactors // 4000}" for i in range(4000)],
        pressure_mpa=[15.0 + i % 7 / 8 for i in range(4000)],
    )
    leak_label = {"label_id": 1, "reactor_id": "UNIT-0", "fault": "LEAK"}
    labels_df = make_input_df(
        spark,
        "fault_labels",
        [leak_label | {"start_epoch": START_EPOCH, "end_epoch": START_EPOCH + 900}],
    )
    change_features = training.change_features(["pressure_mpa"], [1, 3])
    for build_df in (
        lambda: training.with_change_features(
            build_timeline(readings_df, "pressure_mpa"), change_features
        ),
        lambda: faults.examples(readings_df, labels_df),
    ):
        with session_settings(spark, {SLICE_ROWS.setting: 25}):
            result = build_df().withColumn("task", spark_partition_id()).toArrow()
        assert np.bincount(result["task"]).max() <= 500
        assert_same_rows(build_df(), result.drop_columns("task"))


def test_features_do_not_leak_across_day_boundary(spark):
    timestamps = [TEST_DAY + 86_399 + second for second in range(8)]
    examples_df = pressure.examples(
        readings(
            spark,
            ts_epoch=timestamps,
            pressure_mpa=[15.0 + step / 8 for step in range(8)],
        )
    )
    assert collect_sorted_tuples(
        examples_df, "seq", "is_test", "pressure_mpa_change_1"
    ) == [
        (1, True, 0),
        (2, False, 0),
        (3, False, 0.125),
    ]


@pytest.mark.parametrize(
    ("job", "column", "answer"),
    [
        (models.fault_classifier, "predicted", "NONE"),
        (models.breach_predictor, "probability", 0.0),
        (models.pressure_forecast_model, "predicted", pytest.approx(15.07)),
    ],
)
@pytest.mark.parametrize("training_rows", [0, 30])
def test_insufficient_training_data_returns_baseline_prediction(
    spark, tmp_path, job, column, answer, training_rows
):
    timestamps = [TEST_DAY + second for second in range(-training_rows, 6)]
    predictions_df = job(
        spark, write_tables(tmp_path, readings=make_reading_rows(ts_epoch=timestamps))
    )
    assert collect_sorted_tuples(predictions_df.select(column).distinct()) == [
        (answer,)
    ]


def load_complete_readings(data_dir):
    return run_sql(models_sql.COMPLETE_READINGS, data_dir).sort_by("seq").to_pandas()


def test_regime_clusters_are_compact_and_match_nearest_centroid(
    spark, sample_dir, tmp_path
):
    assignments = (
        models.operating_regimes(spark, sample_dir, str(tmp_path))
        .orderBy("seq")
        .toPandas()
    )
    values = load_complete_readings(sample_dir)[list(SCORED_SENSORS)].to_numpy()
    points = (values - values.mean(axis=0)) / values.std(axis=0)
    centroids = np.array(
        [points[assignments.regime == regime].mean(axis=0) for regime in range(6)]
    )
    distances = np.linalg.norm(points[:, np.newaxis] - centroids, axis=2)
    assert np.allclose(
        distances[np.arange(len(points)), assignments.regime], assignments.distance
    )
    assert (distances.argmin(axis=1) == assignments.regime).mean() >= 0.99
    assert (assignments.distance**2).mean() <= 2.3
    saved_regimes = collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/regimes"), "regime", "events", *SCORED_SENSORS
    )
    for regime, event_count, *centroid in saved_regimes:
        members = values[assignments.regime == regime]
        assert event_count == len(members) and np.allclose(
            centroid, members.mean(axis=0)
        )


def test_anomaly_scores_match_numpy(spark, odd_dir):
    actual = models.multivariate_anomalies(spark, odd_dir).orderBy("seq").toPandas()
    expected = load_complete_readings(odd_dir)
    values = expected[list(SCORED_SENSORS)].to_numpy()
    normal_values = values[~expected.in_fault]
    deviations = values - normal_values.mean(axis=0)
    scores = (
        deviations @ np.linalg.inv(np.cov(normal_values.T, bias=True)) * deviations
    ).sum(axis=1)
    assert list(actual.in_fault) == list(expected.in_fault)
    assert np.allclose(actual.anomaly_score, scores, rtol=1e-9)
    assert list(actual.is_anomaly) == list(scores > 22.46)


@pytest.mark.parametrize("flows", [[math.nan], [99.9] * 7, [10.0, 20.0, 20.0]])
def test_degenerate_inputs_have_regimes_but_no_anomaly_scores(spark, tmp_path, flows):
    data_dir = write_tables(tmp_path, readings=make_reading_rows(flow_pct=flows))
    finite_count = sum(map(math.isfinite, flows))
    assert (
        collect_sorted_tuples(
            models.multivariate_anomalies(spark, data_dir),
            "anomaly_score",
            "is_anomaly",
        )
        == [(None, None)] * finite_count
    )
    assert (
        collect_sorted_tuples(
            models.operating_regimes(spark, data_dir), F.round("distance", 9)
        )
        == [(0,)] * finite_count
    )


def test_sensor_estimates_outperform_mean_baseline_on_held_out_days(
    spark, sample_dir, tmp_path
):
    pdf = models.missing_sensor_estimates(spark, sample_dir, str(tmp_path)).toPandas()
    assert np.isfinite(pdf.estimate).all() and pdf.actual.isna().any()
    report = spark.read.json(f"{tmp_path}/report").toPandas()
    assert (
        len(report) == 6 and (report.model_error / report.constant_error).mean() <= 0.3
    ), report


def test_estimates_are_null_without_training_days(spark, tmp_path):
    data_dir = write_tables(tmp_path, readings=make_reading_rows(1, ts_epoch=TEST_DAY))
    estimates_df = models.missing_sensor_estimates(spark, data_dir)
    assert collect_sorted_tuples(estimates_df, "estimate") == [(None,)] * 6

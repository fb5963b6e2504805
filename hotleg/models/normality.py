"""Multivariate anomaly detection using the Mahalanobis distance from normal operation."""

from collections.abc import Sequence
from dataclasses import dataclass
from operator import mul

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, covar_pop, lit

from hotleg.functions.columns import all_of, explode_records, all_not_null, sum_of
from hotleg.functions.numbers import is_finite, varies
from hotleg.operators.labels import attach_labels
from hotleg.schema import REACTOR, SCORED_SENSORS, SEQ, TIME
from hotleg.sources.storage import staged

# The 99.9th percentile of the chi-squared distribution with six degrees of freedom.
ANOMALY_THRESHOLD = 22.46
# A correlation matrix with an eigenvalue below this is numerically singular.
_MIN_EIGENVALUE = 1e-12


@dataclass(frozen=True, eq=False)
class NormalModel:
    """Sensor means and population covariances; NaN if the training data is empty."""

    sensors: Sequence[str]
    means: np.ndarray
    covariances: np.ndarray

    @classmethod
    def learn(cls, rows: DataFrame, sensors: Sequence[str]) -> "NormalModel":
        """Fit the model in a single aggregation over rows with no missing sensor values."""
        upper_idx = np.triu_indices(len(sensors))
        means, upper_covariances, varying_flags = rows.agg(
            array(*map(avg, sensors)),
            array(*[covar_pop(sensors[i], sensors[j]) for i, j in zip(*upper_idx)]),
            array(*map(varies, sensors)),
        ).first()
        covariances = np.empty((len(sensors), len(sensors)))
        covariances[upper_idx] = covariances.T[upper_idx] = np.array(
            upper_covariances, dtype=float
        )
        varying_mask = np.array(varying_flags, dtype=float)
        return cls(
            sensors,
            np.array(means, dtype=float),
            covariances * np.outer(varying_mask, varying_mask),
        )

    def squared_distance(self) -> Column:
        """Return the squared Mahalanobis distance, or null if the covariance is not invertible."""
        stddevs = np.sqrt(np.diag(self.covariances))
        if np.isfinite(self.covariances).all() and (stddevs > 0).all():
            eigvals, eigvecs = np.linalg.eigh(
                self.covariances / np.outer(stddevs, stddevs)
            )
            if eigvals.min() > _MIN_EIGENVALUE:
                deviations = [
                    col(name) - mean
                    for name, mean in zip(self.sensors, self.means.tolist())
                ]
                whitening = (eigvecs / np.sqrt(eigvals)).T / stddevs
                components = [
                    sum_of(map(mul, deviations, row)) for row in whitening.tolist()
                ]
                return sum_of(component * component for component in components)
        return lit(None).cast("double")

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per sensor, with its mean and its covariance with each sensor."""
        return spark.range(1, numPartitions=1).select(
            explode_records(
                {
                    "sensor": lit(name),
                    "mean": lit(mean),
                    **dict(zip(self.sensors, map(lit, row))),
                }
                for name, mean, row in zip(
                    self.sensors, self.means.tolist(), self.covariances.tolist()
                )
            )
        )


def multivariate_anomalies(
    readings: DataFrame,
    labels: DataFrame,
    sensors: Sequence[str] = SCORED_SENSORS,
    threshold: float = ANOMALY_THRESHOLD,
) -> tuple[DataFrame, NormalModel]:
    """Score each complete reading against a model fitted on those outside labelled faults."""
    complete = readings.where(all_of(map(is_finite, sensors))).select(
        SEQ, REACTOR, TIME, *sensors
    )
    in_fault = all_not_null("label_id").alias("in_fault")
    labelled = staged(
        attach_labels(complete, labels).select(SEQ, REACTOR, in_fault, *sensors)
    )
    model = NormalModel.learn(labelled.where(~col("in_fault")), sensors)
    scored = labelled.withColumn("anomaly_score", model.squared_distance()).drop(
        *sensors
    )
    return scored.withColumn("is_anomaly", col("anomaly_score") > threshold), model

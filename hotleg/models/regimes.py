"""K-means clustering of standardised sensor values into the fleet's operating regimes."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count,
    lit,
    sqrt,
    stddev_pop,
    when,
)

from hotleg.functions.columns import all_of, alias_columns, sum_of
from hotleg.functions.numbers import grid_cell_index, finite_or_null, is_finite, varies
from hotleg.schema import SCORED_SENSORS
from hotleg.sources.storage import checkpoint_to_shared_dir

# In standard deviations: much smaller than any regime, yet most readings fall into a few cells.
_CELL_WIDTH = 0.1


def operating_regimes(
    readings: DataFrame,
    sensors: Sequence[str] = SCORED_SENSORS,
    k: int = 6,
    n_init: int = 3,
) -> tuple[DataFrame, DataFrame]:
    """Cluster complete readings and return ``(assignments, regimes)``.

    The assignments add each reading's ``regime`` and its ``distance`` from that regime's centroid.
    The regimes table gives each regime's size and its centroid in sensor units.
    """
    feature_cols = [f"_standard_{name}" for name in sensors]
    points = _standardise(readings.where(all_of(map(is_finite, sensors))), sensors)
    centroids = _fit_centroids(points, feature_cols, k, n_init)
    distances = array(
        *[_squared_distance(feature_cols, lit(centroid)) for centroid in centroids]
    )
    nearest = array_position("_distances", array_min("_distances")) - 1
    assigned = points.withColumn("_distances", distances).withColumn("regime", nearest)

    aggregates = {
        "events": count("*"),
        **{name: avg(name) for name in (*sensors, *feature_cols)},
    }
    regimes = checkpoint_to_shared_dir(
        assigned.groupBy("regime").agg(*alias_columns(aggregates))
    )
    for regime, *mean in regimes.select("regime", *feature_cols).collect():
        centroids[regime] = mean
    distance = sqrt(
        _squared_distance(feature_cols, lit(centroids)[col("regime")])
    ).alias("distance")
    return assigned.select(*readings.columns, "regime", distance), regimes.drop(
        *feature_cols
    )


def _standardise(rows: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Add a z-score column for each sensor, using 0 for constant sensors."""
    stddev_exprs = [when(varies(name), stddev_pop(name)) for name in sensors]
    means, stddevs = rows.agg(array(*map(avg, sensors)), array(*stddev_exprs)).first()
    z_scores = {
        f"_standard_{name}": coalesce(
            finite_or_null((col(name) - mean) / (stddev or None)), lit(0.0)
        )
        for name, mean, stddev in zip(sensors, means, stddevs)
    }
    return rows.withColumns(z_scores)


def _fit_centroids(
    points: DataFrame, feature_cols: Sequence[str], k: int, n_init: int
) -> list[list[float]]:
    """Return the lowest-cost centroids from ``n_init`` k-means runs.

    K-means runs on the non-empty cells of a fine grid, weighted by reading count. Every reading
    contributes, but the readings are scanned once instead of once per iteration.
    """
    cell_keys = [
        grid_cell_index(name, _CELL_WIDTH).alias(f"cell{name}") for name in feature_cols
    ]
    centroid = array(*map(avg, feature_cols)).alias("centroid")
    weight = count("*").alias("weight")
    cells = checkpoint_to_shared_dir(
        points.groupBy(*cell_keys).agg(centroid, weight).select("centroid", "weight")
    )
    if len(first_cells := cells.take(k + 1)) <= k:
        return [row.centroid for row in first_cells] or [[0.0] * len(feature_cols)]
    vectors = cells.withColumn("features", array_to_vector(col("centroid")))
    models = [
        KMeans(k=k, weightCol="weight", maxIter=50, tol=1e-3, seed=seed).fit(vectors)
        for seed in range(n_init)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centre.tolist() for centre in best_model.clusterCenters()]


def _squared_distance(feature_cols: Sequence[str], centroid: Column) -> Column:
    deltas = [col(name) - centroid[i] for i, name in enumerate(feature_cols)]
    return sum_of(delta * delta for delta in deltas)

"""SparkSession setup, recommended settings and the library's query plan thresholds."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

# The JVM does not JIT-compile methods larger than this, so Spark should split the generated code.
CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# Performance and housekeeping settings. They do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Allow multiple tasks to parse a small file of JSON payloads.
    "spark.sql.files.openCostInBytes": "256k",
    # Reuse compiled code across queries and micro-batches.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    **CODEGEN_SETTINGS,
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


@dataclass(frozen=True)
class PlanThreshold:
    """A size threshold at which an operator switches query plans. It never affects results."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the threshold from the session config, or the default if unset."""
        return int(spark.conf.get(self.setting, str(self.default)))


# A key with more rows than this is split into slices that are processed by separate tasks.
SLICE_ROWS = PlanThreshold("spark.hotleg.sliceRows", 100_000)
# A lookup table with more rows than this is shuffled instead of broadcast.
BROADCAST_ROWS = PlanThreshold("spark.hotleg.broadcastRows", 200_000)
# A rule catalogue with more conditions than this is joined instead of compiled into the plan.
COMPILED_CONDITIONS = PlanThreshold("spark.hotleg.compiledConditions", 400)
# Approximate bytes per micro-batch when streaming a stored table with no ordering requirement.
BATCH_BYTES = PlanThreshold("spark.hotleg.batchBytes", 256 * 2**30)


def build_session(
    app_name: str = "hotleg",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` under ``spark-submit``, which sets it."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)

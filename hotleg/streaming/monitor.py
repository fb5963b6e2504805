"""Entry point for monitoring the telemetry topic."""

from pyspark.sql import DataFrame, SparkSession

from hotleg.operators.codec import flatten_telemetry
from hotleg.operators.windows import WINDOW_SENSORS
from hotleg.sources.topics import Topic
from hotleg.streaming import feeds, scores, windows
from hotleg.streaming.jobs import run_concurrently

MODES = ("stream", "api")


def run_monitor(
    spark: SparkSession,
    topic: Topic,
    folder: str,
    mode: str = "stream",
    start: str = "latest",
    **trigger: str | bool,
) -> dict[str, DataFrame]:
    """Monitor the topic until a job terminates, and return each job's output by name.

    Each job prints its new output after every trigger and resumes from its own checkpoint under
    ``folder``. If one fails, the others are stopped and the error is raised.

    Args:
        mode: ``stream`` runs the ``display`` job; ``api`` runs ``scores`` and ``windows``.
        start: starting offset for the first run, either ``latest`` or ``earliest``.
        trigger: passed to ``DataStreamWriter.trigger``; ``availableNow=True`` stops once caught up.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")
    messages = topic.subscribe(spark, f"{folder}/{mode}", start, in_order=False)
    if mode == "stream":
        jobs = {"display": feeds.build_display_job(messages, f"{folder}/display")}
    else:
        jobs = {
            "scores": scores.build_score_history_job(messages, f"{folder}/scores"),
            "windows": windows.build_window_stats_job(
                flatten_telemetry(messages, WINDOW_SENSORS), f"{folder}/windows"
            ),
        }
    run_concurrently([job.shown() for job in jobs.values()], **trigger)
    return {name: job.result() for name, job in jobs.items()}

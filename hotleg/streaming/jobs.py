"""Starting and supervising streaming queries."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

BatchHandler = Callable[[DataFrame, int], None]

_POLL_INTERVAL_S = 0.1
# Keep large state on disk and checkpoint only its changes. Applied unless set in the session.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_foreach_batch(
    rows: DataFrame,
    handler: BatchHandler,
    folder: str,
    output_mode: str = "append",
    **trigger: str | bool,
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each micro-batch and its ID.

    The checkpoint is stored in ``folder``. ``trigger`` is passed to ``DataStreamWriter.trigger``.
    """
    writer = rows.writeStream.outputMode(output_mode).foreachBatch(handler)
    if trigger:
        writer = writer.trigger(**trigger)
    with _use_state_store_defaults(rows.sparkSession):
        return writer.option("checkpointLocation", f"{folder}/checkpoint").start()


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, its micro-batch handler and a function that reads its output.

    A job stores its checkpoint and tables in ``folder``. Rebuilding a job with the same folder
    resumes from that checkpoint. ``news`` returns the DataFrames to print to the console for a
    given batch ID.
    """

    rows: DataFrame
    on_batch: BatchHandler
    folder: str
    result: Callable[[], DataFrame]
    output_mode: str = "append"
    news: Callable[[int], Sequence[DataFrame]] | None = None

    def shown(self, rows: int = 20) -> "StreamJob":
        """Return a job that also prints up to ``rows`` rows of each ``news`` output per batch."""

        def handle_and_show(batch: DataFrame, batch_id: int) -> None:
            self.on_batch(batch, batch_id)
            print(f"Micro-batch {batch_id}")
            for df in self.news(batch_id):
                df.show(rows, truncate=False)

        return replace(self, on_batch=handle_and_show) if self.news else self

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        return start_foreach_batch(
            self.rows, self.on_batch, self.folder, self.output_mode, **trigger
        )

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query and return the output so far."""
        run_concurrently([self], availableNow=True)
        return self.result()


def run_concurrently(jobs: Sequence[StreamJob], **trigger: str | bool) -> None:
    """Run jobs concurrently until one terminates, then stop the rest and propagate any failure.

    With ``availableNow``, termination is expected, so every job is allowed to finish.
    """
    with ExitStack() as stack:
        active_queries = []
        for job in jobs:
            active_queries.append(job.start(**trigger))
            stack.callback(active_queries[-1].stop)
        while active_queries and (
            trigger.get("availableNow") or len(active_queries) == len(jobs)
        ):
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_INTERVAL_S)
            ]


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults for any keys the session has not set.

    A query copies the session config on start, so the defaults are only needed until then.
    """
    unset_keys = [
        key for key in _STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

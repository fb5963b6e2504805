"""Streams that pass readings on: shown, deduplicated, or as a table of latest values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, min_by, struct, unix_seconds

from hotleg.functions.columns import all_not_null
from hotleg.functions.times import DAY_S
from hotleg.operators import sensor_stats
from hotleg.operators.codec import decode_telemetry, flatten_telemetry
from hotleg.schema import REACTOR, SENSORS, SEQ, TIME
from hotleg.sources.storage import cached
from hotleg.streaming.jobs import BatchHandler, StreamJob
from hotleg.streaming.sinks import BATCH_ID, AppendTable, UpsertTable, to_unix_day

_DEDUP_COLUMNS = (REACTOR, TIME, *SENSORS)
_ARRIVALS_SCHEMA = f"{BATCH_ID} bigint, first bigint, last bigint"


def show_batch(rows: DataFrame, batch_id: int) -> None:
    """Print a micro-batch's ID and its first 20 rows without truncating values."""
    print(f"Micro-batch {batch_id}")
    rows.show(truncate=False)


def build_display_job(
    messages: DataFrame, folder: str, on_batch: BatchHandler = show_batch
) -> StreamJob:
    """Build a job that decodes and stores each micro-batch, then calls ``on_batch`` with it.

    Each message is written to the table exactly once. After a failure, the callback may receive a
    batch again with the same batch ID.
    """
    readings = flatten_telemetry(messages)
    table = AppendTable(messages.sparkSession, f"{folder}/readings", readings.schema)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        on_batch(table.append(batch, batch_id), batch_id)

    return StreamJob(readings, process_batch, folder, table.read)


def build_dedup_job(
    messages: DataFrame, folder: str, dedup_window_s: int = 3600
) -> StreamJob:
    """Build a job that deduplicates messages on reactor, time and all sensors, keeping the first.

    A duplicate is detected if it arrives within ``dedup_window_s`` seconds of the original. The
    output table doubles as the deduplication state. ``arrivals`` records each micro-batch's arrival
    time range per day, so later micro-batches read only the batches within that window.
    ``dropDuplicatesWithinWatermark`` would keep an arbitrary row in a micro-batch, not the first.
    """
    spark = messages.sparkSession
    arrival_s = unix_seconds("appended_at")
    decoded_df = decode_telemetry(messages).where(all_not_null(REACTOR, "event_time"))
    readings = decoded_df.select(SEQ, *_DEDUP_COLUMNS, "appended_at")
    output_table = AppendTable(spark, f"{folder}/readings", readings.schema)
    arrivals_table = UpsertTable(
        spark,
        f"{folder}/arrivals",
        _ARRIVALS_SCHEMA,
        [BATCH_ID, "first"],
        day=to_unix_day("first"),
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        deduped_df = batch.groupBy(*_DEDUP_COLUMNS).agg(
            F.min(SEQ).alias(SEQ), min_by("appended_at", SEQ).alias("appended_at")
        )
        arrival_bounds = [
            F.min(arrival_s).alias("first"),
            F.max(arrival_s).alias("last"),
        ]
        with cached(batch):
            min_arrival_s, max_arrival_s = batch.agg(*arrival_bounds).first()
            if min_arrival_s is None:
                return
            start = min_arrival_s - dedup_window_s
            end = max_arrival_s + dedup_window_s
            days = [
                day
                for day in arrivals_table.days()
                if start // DAY_S <= day <= end // DAY_S
            ]
            overlapping_batches = arrivals_table.read(before=batch_id, days=days).where(
                (col("first") <= end) & (col("last") >= start)
            )
            if overlapping_ids := overlapping_batches.agg(
                collect_set(BATCH_ID)
            ).first()[0]:
                seen_keys = output_table.read_batches(overlapping_ids).select(
                    struct(*_DEDUP_COLUMNS).alias("seen")
                )
                deduped_df = deduped_df.join(
                    seen_keys, struct(*_DEDUP_COLUMNS) == col("seen"), "left_anti"
                )
            output_table.append(deduped_df, batch_id)
            batch_id_col = lit(batch_id).cast("bigint").alias(BATCH_ID)
            arrivals_table.upsert(
                batch.groupBy(to_unix_day(arrival_s)).agg(
                    batch_id_col, *arrival_bounds
                ),
                batch_id,
            )

    return StreamJob(
        readings, process_batch, folder, lambda: output_table.read().drop("appended_at")
    )


def build_latest_values_job(readings: DataFrame, folder: str) -> StreamJob:
    """Build a job that upserts each sensor's latest finite value by event time.

    Late readings never overwrite newer values.
    """
    latest_values = sensor_stats.get_latest_values(readings)
    keys = [REACTOR, "sensor"]
    table = UpsertTable(
        readings.sparkSession, f"{folder}/values", latest_values.schema, keys
    )
    return StreamJob(latest_values, table.upsert, folder, table.read, "update")

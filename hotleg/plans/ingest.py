"""Jobs that publish, validate and archive telemetry messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_seconds, when

from hotleg.functions.times import utc_day
from hotleg.operators import codec
from hotleg.operators.schema_drift import profile_fields
from hotleg.schema import REACTOR, SENSORS, SEQ, TIME
from hotleg.sources.archive import Archive
from hotleg.sources.storage import resolve_output_dir
from hotleg.sources.tables import DAY, read_table, write_table
from hotleg.sources.topics import FileTopic


def publish_telemetry(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Round snapshot values, publish them as JSON messages keyed by reactor, and read them back.

    The file-backed topic is range-partitioned by ascending ``snapshot_id``, which preserves
    per-reactor message order without sending all of a reactor's messages to one task.
    """
    topic = FileTopic(
        f"{resolve_output_dir(spark, out_dir, 'publish_telemetry')}/topic"
    )
    snapshots = read_table(spark, data_dir, "plant_snapshots").repartitionByRange(
        "snapshot_id"
    )
    topic.publish(codec.encode_telemetry(snapshots, order="snapshot_id"))
    return codec.decode_telemetry(topic.read(spark)).select(
        col(SEQ).alias("snapshot_id"),
        "msg_key",
        "payload",
        TIME,
        "sensor_group",
        REACTOR,
        "status",
        *SENSORS,
    )


def decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the stored topic into flat readings in batch mode."""
    return codec.flatten_telemetry(read_table(spark, data_dir, "telemetry_messages"))


def message_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate messages for all consumers and quarantine invalid ones with a failure reason.

    A single write produces both ``outlet=valid`` and ``outlet=quarantine``, partitioned by day, so
    each message is parsed once and written to exactly one of them. Quarantined rows keep their
    raw payloads.
    """
    is_valid = codec.is_valid()
    validation_cols = [SEQ, "verdict", "missing", "key_mismatch", "payload_bytes"]
    routed_messages = codec.validate_messages(
        read_table(spark, data_dir, "telemetry_messages")
    ).select(
        *validation_cols,
        "msg_key",
        "appended_at",
        when(~is_valid, col("payload")).alias("payload"),
        TIME,
        "event_time",
        REACTOR,
        "status",
        *SENSORS,
        when(is_valid, "valid").otherwise("quarantine").alias("outlet"),
        utc_day(when(is_valid, col(TIME)).otherwise(unix_seconds("appended_at"))).alias(
            DAY
        ),
    )
    path = f"{resolve_output_dir(spark, out_dir, 'message_quarantine')}/messages"
    return write_table(
        routed_messages.hint("rebalance", "outlet", DAY), path, "outlet", DAY
    ).select(*validation_cols)


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by field name and JSON type to detect producer schema drift."""
    return profile_fields(read_table(spark, data_dir, "telemetry_messages"))


def archive_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected readings into the archive, keyed by reactor and timestamp."""
    archive = Archive(spark, resolve_output_dir(spark, out_dir, "archive_merge"))
    archive.load(read_table(spark, data_dir, "readings"))
    archive.merge(
        codec.decode_telemetry(read_table(spark, data_dir, "telemetry_messages"))
    )
    return archive.read().drop(DAY)

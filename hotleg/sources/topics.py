"""Message topics backed by Kafka or by a directory of files.

Both give subscribers a stream of ``(seq, msg_key, payload, appended_at)``. In a file topic, ``seq``
defines a total order. Kafka offsets are ordered only within a partition, and a reactor's messages
may span several, so Kafka messages also have an ``arrival`` column and sort by ``(arrival, seq)``.
"""

import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    current_timestamp,
    lit,
    shiftleft,
    struct,
    unix_micros,
)

from hotleg.functions.columns import arrival_order_columns
from hotleg.schema import ARRIVAL, SEQ, TABLE_SCHEMAS
from hotleg.session import BATCH_BYTES
from hotleg.sources.storage import AtomicDirectory

STARTING_OFFSETS = ("latest", "earliest")
_MESSAGE_SCHEMA = TABLE_SCHEMAS["telemetry_messages"]


class Topic(Protocol):
    """A log of keyed UTF-8 messages."""

    def subscribe(
        self,
        spark: SparkSession,
        consumer_dir: str,
        start: str = "latest",
        in_order: bool = True,
    ) -> DataFrame:
        """Read the topic as a stream. ``start`` applies only to a consumer's first run.

        If ``in_order`` is false, a backlog may be split into smaller micro-batches.
        """

    def publish(self, messages: DataFrame, delivery_id: str | None = None) -> None:
        """Append ``(seq, msg_key, payload)`` rows, raising an error if delivery fails."""


@dataclass(frozen=True)
class FileTopic:
    """A topic stored as Parquet files, with one subdirectory per delivery.

    Deliveries are committed atomically, and a micro-batch reads all available deliveries, so
    subscribers see messages in order as long as ``seq`` increases across deliveries.
    """

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""
        AtomicDirectory(spark, self.path).create()
        return spark.read.schema(_MESSAGE_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def subscribe(
        self,
        spark: SparkSession,
        consumer_dir: str,
        start: str = "latest",
        in_order: bool = True,
    ) -> DataFrame:
        """Read the topic as a stream, persisting the starting offset in ``consumer_dir``."""
        _validate_starting_offset(start)
        offset_dir = AtomicDirectory(spark, consumer_dir)
        if not offset_dir.has("joined_after"):
            skipped_df = self.read(spark).where(lit(start == "latest"))
            offset_dir.add(
                "joined_after",
                skipped_df.agg(F.max(SEQ).alias(SEQ)).write.format("json"),
            )
        (last_skipped_seq,) = spark.read.json(
            offset_dir.child("joined_after"), f"{SEQ} bigint"
        ).first()
        reader = spark.readStream.schema(_MESSAGE_SCHEMA)
        if not in_order:
            reader = reader.option("maxBytesPerTrigger", BATCH_BYTES.of(spark))
        stream = reader.parquet(self.path, recursiveFileLookup=True)
        return (
            stream
            if last_skipped_seq is None
            else stream.where(col(SEQ) > last_skipped_seq)
        )

    def publish(self, messages: DataFrame, delivery_id: str | None = None) -> None:
        """Publish the messages. The write is idempotent when a ``delivery_id`` is given."""
        topic_dir = AtomicDirectory(messages.sparkSession, self.path)
        name = delivery_id or uuid.uuid4().hex
        if "appended_at" not in messages.columns:
            messages = messages.withColumn("appended_at", current_timestamp())
        if not topic_dir.has(name):
            records = messages.select(SEQ, "msg_key", "payload", "appended_at")
            topic_dir.add(
                name, records.sortWithinPartitions(SEQ).write.format("parquet")
            )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package on the cluster.

    ``options`` are passed to Spark's Kafka source and sink, for example ``maxOffsetsPerTrigger``.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def subscribe(
        self,
        spark: SparkSession,
        consumer_dir: str,
        start: str = "latest",
        in_order: bool = True,
    ) -> DataFrame:
        """Read the topic as a stream. Offsets are tracked in each query's checkpoint."""
        _validate_starting_offset(start)
        reader = spark.readStream.format("kafka").options(**self._options())
        return from_kafka_records(
            reader.options(subscribe=self.name, startingOffsets=start).load()
        )

    def publish(self, messages: DataFrame, delivery_id: str | None = None) -> None:
        """Publish with at-least-once delivery. Consumers can deduplicate on the ``seq`` header."""
        writer = (
            to_kafka_records(messages).write.format("kafka").options(**self._options())
        )
        writer.option("topic", self.name).save()

    def _options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def open_topic(address: str) -> Topic:
    """Return a Kafka topic for ``kafka://servers/name``, or a file topic for any other path."""
    if not address.startswith("kafka://"):
        return FileTopic(address)
    servers, _, name = address.removeprefix("kafka://").partition("/")
    if not servers or not name:
        raise ValueError(f"expected kafka://servers/topic, got {address!r}")
    return KafkaTopic(servers, name)


def replay_in_two_batches(messages: DataFrame, topic: Topic) -> Iterator[str]:
    """Publish stored messages in two ordered batches, yielding the delivery ID after each."""
    (split_seq,) = messages.agg(avg(SEQ).cast("bigint")).first()
    for delivery_id, condition in (
        ("replay-1", col(SEQ) <= split_seq),
        ("replay-2", col(SEQ) > split_seq),
    ):
        topic.publish(messages.where(condition), delivery_id)
        yield delivery_id


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema.

    An offset is unique only within its partition, so the partition ID fills the low 16 bits of
    ``seq``. Ordering across partitions uses record timestamps, ideally assigned by the broker.
    """
    return records.select(
        (shiftleft("offset", 16) + col("partition")).alias(SEQ),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("payload"),
        col("timestamp").alias("appended_at"),
        unix_micros("timestamp").alias(ARRIVAL),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records.

    Repartitions by key because Kafka preserves per-key order only within a single producer.
    """
    header = struct(
        lit(SEQ).alias("key"), col(SEQ).cast("string").cast("binary").alias("value")
    )
    return (
        messages.repartition("msg_key")
        .sortWithinPartitions(*arrival_order_columns(messages))
        .select(
            col("msg_key").cast("binary").alias("key"),
            col("payload").cast("binary").alias("value"),
            array(header).alias("headers"),
        )
    )


def _validate_starting_offset(start: str) -> None:
    if start not in STARTING_OFFSETS:
        raise ValueError(f"start must be one of {STARTING_OFFSETS}, got {start!r}")

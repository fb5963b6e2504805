"""An archive table with one reading per reactor and timestamp, corrected through upserts."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_set,
    desc,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from hotleg.functions.columns import is_true, all_not_null
from hotleg.functions.times import is_valid_epoch, utc_day
from hotleg.schema import REACTOR, SENSOR_TYPES, SENSORS, SEQ, TIME
from hotleg.sources.storage import AtomicDirectory, staged
from hotleg.sources.tables import DAY, replace_days

_KEY_COLUMNS = [REACTOR, TIME]
_VALUE_COLUMNS = [SEQ, "status", *SENSORS]
_SCHEMA = (
    "reactor_id string, ts_epoch double, seq bigint, outcome string, status string, "
    + "".join(f"{name} {dtype}, " for name, dtype in SENSOR_TYPES.items())
    + "day date"
)


class Archive:
    """A directory with a ``readings`` table, partitioned by UTC day, and a ``quarantine`` table.

    ``outcome`` records whether a reading was KEPT as loaded, or UPDATED or INSERTED by a merge.

    Overwriting a partition is not atomic, so a merge first writes the replacement partitions to a
    write-ahead journal. If it is interrupted after that, the next merge completes it. Concurrent
    merges are not supported.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._root = AtomicDirectory(spark, path)
        self._journal = AtomicDirectory(spark, self._root.child("journal"))
        self._quarantine = AtomicDirectory(spark, self._root.child("quarantine"))

    def read(self) -> DataFrame:
        """Return the archived readings."""
        return self._spark.read.schema(_SCHEMA).parquet(self._root.child("readings"))

    def load(self, readings: DataFrame) -> None:
        """Run the initial load, unless the ``readings`` table already exists."""
        if self._root.has("readings"):
            return
        self._set_aside(
            readings.withColumn("payload", lit(None).cast("string")), "loaded"
        )
        deduplicated = (
            _get_latest_per_key(readings)
            .withColumn("outcome", lit("KEPT"))
            .hint("rebalance", DAY)
        )
        self._root.add(
            "readings", deduplicated.write.format("parquet").partitionBy(DAY)
        )

    def merge(self, decoded: DataFrame) -> None:
        """Upsert decoded messages, replacing rows from the initial load or with a lower ``seq``.

        New readings are appended, and only partitions with updates are rewritten. The merge is
        idempotent: a rerun writes nothing, and a retry after a failure writes only what is missing.
        """
        quarantine_payload = when(~_has_key(), col("payload")).alias("payload")
        incoming = staged(
            decoded.select(*_KEY_COLUMNS, *_VALUE_COLUMNS, quarantine_payload)
        )
        # Safe to collect: the number of distinct days is bounded by the valid date range.
        fingerprint, days = incoming.agg(
            F.hex(bit_xor(when(~_has_key(), xxhash64(SEQ)))),
            collect_set(utc_day(TIME)).cast("array<string>"),
        ).first()
        if fingerprint:
            self._set_aside(incoming, f"merged-{fingerprint}")
        self._finish_merges()

        table = self.read()
        upserts = self._winners(incoming, self._days_of(table, days))
        writer = upserts.hint("rebalance", "is_known", DAY).write.partitionBy(
            "is_known", DAY
        )
        staging_dir = self._root.draft(writer.format("parquet"))
        try:
            self._correct(table, f"{staging_dir}/is_known=true")
            self._append(f"{staging_dir}/is_known=false")
        finally:
            self._root.discard(staging_dir)

    @staticmethod
    def _winners(incoming: DataFrame, table: DataFrame) -> DataFrame:
        """Return incoming readings that are new or supersede a stored row, with their outcome."""
        stored = table.select(*_KEY_COLUMNS, struct("outcome", SEQ).alias("stored"))
        stored_outcome = col("stored.outcome")
        should_upsert = (
            stored_outcome.isNull()
            | (stored_outcome == "KEPT")
            | (col(SEQ) > col("stored")[SEQ])
        )
        outcome = when(stored_outcome != "INSERTED", "UPDATED").otherwise("INSERTED")
        upserts = (
            _get_latest_per_key(incoming)
            .join(stored, _KEY_COLUMNS, "left")
            .where(should_upsert)
        )
        return upserts.withColumns(
            {"outcome": outcome, "is_known": stored_outcome.isNotNull()}
        ).drop("stored")

    @staticmethod
    def _days_of(table: DataFrame, days: list[str]) -> DataFrame:
        """Filter the table to the given days (e.g. ``2025-01-31``), pruning other partitions."""
        return table.where(col(DAY).cast("string").isin(days))

    def _correct(self, table: DataFrame, updates_dir: str) -> None:
        """Rewrite the day partitions that have updates staged in ``updates_dir``."""
        if days := [
            name.removeprefix(f"{DAY}=") for name in self._root.names(updates_dir)
        ]:
            updates = self._spark.read.schema(_SCHEMA).parquet(
                self._root.child(updates_dir)
            )
            unchanged = self._days_of(table, days).join(
                updates, _KEY_COLUMNS, "left_anti"
            )
            merged = unchanged.unionByName(updates)
            self._journal.add(uuid.uuid4().hex, merged.write.format("parquet"))
            self._finish_merges()

    def _append(self, inserts_dir: str) -> None:
        """Move files staged in ``inserts_dir`` into their day partitions without rereading them."""
        for partition in self._root.names(inserts_dir):
            self._root.create(f"readings/{partition}")
            for name in self._root.names(f"{inserts_dir}/{partition}"):
                self._root.reveal(
                    f"{inserts_dir}/{partition}/{name}", f"readings/{partition}/{name}"
                )

    def _finish_merges(self) -> None:
        for entry in self._journal.names():
            if not self._journal.has(f"_applied-{entry}"):
                pending_rows = self._spark.read.schema(_SCHEMA).parquet(
                    self._journal.child(entry)
                )
                replace_days(pending_rows, self._root.child("readings"))
                self._journal.create(f"_applied-{entry}")
                self._journal.discard(entry)

    def _set_aside(self, readings: DataFrame, name: str) -> None:
        if not self._quarantine.has(f"source={name}"):
            invalid_rows = readings.where(~_has_key()).select(
                *_KEY_COLUMNS, *_VALUE_COLUMNS, "payload"
            )
            self._quarantine.add(f"source={name}", invalid_rows.write.format("parquet"))


def _has_key() -> Column:
    return all_not_null(REACTOR) & is_true(is_valid_epoch(TIME))


def _get_latest_per_key(readings: DataFrame) -> DataFrame:
    """Return the reading with the highest ``seq`` per key, nulling its values if ``seq`` is null.

    Each task deduplicates locally before the shuffle. Unlike a groupBy on the floating-point
    timestamp, the window leaves the rows partitioned and sorted as a join on the key requires.
    """
    # Adding zero normalises -0.0 to 0.0.
    valid_rows = readings.where(_has_key()).withColumn(TIME, col(TIME) + 0.0)
    row_num = row_number().over(Window.partitionBy(*_KEY_COLUMNS).orderBy(desc(SEQ)))
    latest = valid_rows.withColumn("_age", row_num).where(col("_age") == 1)
    value_columns = [
        when(all_not_null(SEQ), col(name)).alias(name) for name in _VALUE_COLUMNS
    ]
    return latest.select(*_KEY_COLUMNS, *value_columns, utc_day(TIME).alias(DAY))

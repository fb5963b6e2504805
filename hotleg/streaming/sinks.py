"""Parquet table sinks with exactly-once micro-batch writes.

Each micro-batch is committed atomically to a directory named after its batch ID. When Spark
replays a batch after a failure, that directory is either complete or absent, so rows are neither
lost nor duplicated.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, floor, lit, max_by, struct
from pyspark.sql.types import StructType

from hotleg.functions.columns import ColumnOrName, to_column
from hotleg.functions.numbers import clamp
from hotleg.functions.times import DAY_S
from hotleg.sources.storage import AtomicDirectory

BATCH_ID = "batch_id"
_DAY = "unix_day"
_MAX_UNIX_DAY = 3e6


def to_unix_day(epoch_s: ColumnOrName) -> Column:
    """Convert epoch seconds to UTC days since 1970, clamping out-of-range values."""
    return floor(clamp(to_column(epoch_s) / DAY_S, _MAX_UNIX_DAY))


def collect_distinct_days(rows: DataFrame, *days: Column) -> list[int]:
    """Collect the distinct values of the given :func:`to_unix_day` expressions.

    The result size is bounded by the number of calendar days.
    """
    return [day for (day,) in rows.select(explode(array(*days))).distinct().collect()]


def force_state_commit(batch_df: DataFrame) -> None:
    """Evaluate an already written batch, since its query would not commit its state otherwise."""
    batch_df.write.format("noop").mode("append").save()


class AppendTable:
    """An append-only table that any Parquet reader sees as partitioned by ``batch_id``."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        self._spark = spark
        self._folder = AtomicDirectory(spark, path)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been written."""
        return self._folder.has(f"{BATCH_ID}={batch_id}")

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write the batch unless it already exists, and return its stored rows."""
        if not self.has(batch_id):
            writer = rows.select(*self._schema.names).write.format("parquet")
            self._folder.add(f"{BATCH_ID}={batch_id}", writer)
        return self.read_batches([batch_id])

    def read(self) -> DataFrame:
        """Read all rows."""
        self._folder.create()
        schema = StructType([*self._schema]).add(BATCH_ID, "long")
        return self._spark.read.schema(schema).parquet(self._folder.path).drop(BATCH_ID)

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read only the given batches."""
        paths = [self._folder.child(f"{BATCH_ID}={batch_id}") for batch_id in batch_ids]
        return self._spark.read.schema(self._schema).parquet(*paths)


class UpsertTable:
    """A merge-on-read table with one row per key, stored as a snapshot plus deltas.

    Each micro-batch writes only its changed rows as a delta. Once ``max_changes`` deltas have
    accumulated, they are compacted into a new snapshot so that reads do not slow down over time.

    A table that grows with history is partitioned by ``day``, a :func:`to_unix_day` expression over
    its keys. Each partition has its own snapshot and deltas, so a late row only requires reading
    and rewriting its own partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        max_changes: int = 256,
        day: Column | None = None,
    ) -> None:
        self._spark = spark
        self._folder = AtomicDirectory(spark, path)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._keys = list(keys)
        self._max_changes = max_changes
        self._day = day

    def is_new(self) -> bool:
        """Return whether nothing has been written yet."""
        return not self._folder.has("")

    def days(self) -> list[int]:
        """Return the days of a partitioned table in ascending order."""
        return sorted(
            int(name.removeprefix(f"{_DAY}=")) for name in self._folder.names()
        )

    def read(
        self,
        before: int | None = None,
        where: Column | None = None,
        days: Iterable[int] | None = None,
    ) -> DataFrame:
        """Read the current table, or its state ``before`` a batch, which that batch must build on.

        ``where`` is pushed down to the scan. It may reference any column if the table is written
        with :meth:`replace`, and only key columns otherwise. ``days`` limits the partitions read.
        """
        if self._day is None:
            return self._read_parts([""], before, where)
        selected_days = self.days() if days is None else days
        return self._read_parts(
            [f"{_DAY}={day}/" for day in selected_days], before, where
        )

    def overwrite(self, rows: DataFrame, batch_id: int) -> None:
        """Overwrite an unpartitioned table with ``rows``."""
        self._write_whole("", rows, batch_id)

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Insert ``rows``, replacing existing rows with the same keys."""
        self._change(rows, batch_id, lit(False))

    def replace(self, old_df: DataFrame, new_df: DataFrame, batch_id: int) -> None:
        """Replace the stored rows ``old_df`` with ``new_df`` without rewriting unchanged rows."""
        columns = self._schema.names
        signed_rows = old_df.select(*columns, lit(-1).alias("_vote")).union(
            new_df.select(*columns, lit(1))
        )
        net_changes = signed_rows.groupBy(*columns).agg(F.sum("_vote").alias("_vote"))
        self._change(net_changes.where(col("_vote") != 0), batch_id, col("_vote") < 0)

    def _read_parts(
        self, partitions: list[str], before: int | None, where: Column | None
    ) -> DataFrame:
        active_dirs = [self._current(partition, before) for partition in partitions]
        rows = self._scan([names[0] for names in active_dirs if len(names) == 1], where)
        # Only partitions with deltas need a shuffle to find the latest version of each row.
        if dirs_to_merge := [
            name for names in active_dirs if len(names) > 1 for name in names
        ]:
            latest_row = max_by(struct(*rows.columns), "_version").alias("_row")
            row_versions = self._scan(dirs_to_merge, where)
            rows = rows.union(
                row_versions.groupBy(*self._keys).agg(latest_row).select("_row.*")
            )
        return rows.where(~col("_removed")).select(*self._schema.names)

    def _scan(self, names: Sequence[str], where: Column | None) -> DataFrame:
        storage_schema = (
            StructType([*self._schema])
            .add("_version", "long")
            .add("_removed", "boolean")
        )
        rows = self._spark.read.schema(storage_schema).parquet(
            *map(self._folder.child, names)
        )
        return rows if where is None else rows.where(where)

    def _change(self, rows: DataFrame, batch_id: int, is_removed: Column) -> None:
        versioned_df = self._marked(rows, batch_id, is_removed)
        name = f"{batch_id:012d}-changes"
        if self._day is None:
            partitions = [""]
            self._write(name, versioned_df)
        else:
            partitions = self._write_by_day(name, versioned_df)
        for partition in partitions if batch_id >= self._max_changes else []:
            if len(self._current(partition, None)) > self._max_changes:
                self._write_whole(
                    partition, self._read_parts([partition], None, None), batch_id
                )

    def _write_whole(self, partition: str, rows: DataFrame, batch_id: int) -> None:
        self._write(
            f"{partition}{batch_id:012d}-whole",
            self._marked(rows, batch_id, lit(False)),
        )
        retained_dirs = self._current(partition, batch_id)
        for name in self._folder.names(partition):
            if retained_dirs and partition + name < retained_dirs[0]:
                self._folder.discard(partition + name)

    def _write(self, name: str, versioned_df: DataFrame) -> None:
        if self._folder.has(name):
            force_state_commit(versioned_df)
        else:
            self._folder.add(name, versioned_df.write.format("parquet"))

    def _write_by_day(self, name: str, versioned_df: DataFrame) -> list[str]:
        """Stage all day partitions in one write, then commit those no earlier attempt committed."""
        partitioned_df = versioned_df.withColumn(_DAY, self._day).hint(
            "rebalance", _DAY
        )
        staging_dir = self._folder.draft(
            partitioned_df.write.format("parquet").partitionBy(_DAY)
        )
        partitions = [f"{day}/" for day in self._folder.names(staging_dir)]
        for partition in partitions:
            if not self._folder.has(partition + name):
                self._folder.create(partition)
                self._folder.reveal(f"{staging_dir}/{partition}", partition + name)
        self._folder.discard(staging_dir)
        return partitions

    def _marked(self, rows: DataFrame, batch_id: int, is_removed: Column) -> DataFrame:
        version = lit(2 * batch_id).cast("bigint") + (~is_removed).cast("int")
        return rows.select(
            *self._schema.names, version.alias("_version"), is_removed.alias("_removed")
        )

    def _current(self, partition: str, before: int | None) -> list[str]:
        """Return the directories of a partition's latest snapshot and subsequent deltas."""
        names = self._folder.names(partition)
        names = [name for name in names if before is None or name < f"{before:012d}"]
        snapshot_indices = [
            index for index, name in enumerate(names) if name.endswith("whole")
        ]
        return [partition + name for name in names[max(snapshot_indices, default=0) :]]

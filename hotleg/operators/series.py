"""Skew-resistant window functions over ordered series.

``Window.partitionBy(reactor)`` processes a reactor's entire history in one task. A
:class:`Series` partitions by key *and slice* instead, and exchanges only the state an operation
needs between slices: a few boundary rows, or one partial aggregate per slice. Results match those
of a plain window, and the plan reduces to a plain window when no key is skewed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    asc,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import StructType

from hotleg.functions.columns import ColumnOrName, all_of, to_column, alias_columns
from hotleg.operators.slicing import MAX_SLICES, SLICE, cut_into_slices
from hotleg.session import get_shuffle_partitions
from hotleg.sources.storage import checkpoint_to_shared_dir

Batches = Iterator[pa.RecordBatch]

_IS_SLICE_START = "_opens_slice"
_OUTPUT_BATCH_ROWS = 10_000
_SLICES_PER_TASK = 4


@dataclass(frozen=True, eq=False)
class Fold:
    """An aggregate that ignores nulls and can be merged from partial results.

    ``aggregate`` reduces either raw values or partial results; ``combine`` merges the result for
    earlier rows with the result for later rows. Order-dependent folds also define
    ``by_position``, which selects a value from unordered rows using their sort keys.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    by_position: Callable[[Column, Column], Column] | None = None


def total(value: ColumnOrName) -> Fold:
    """Return a fold that sums the values."""
    return Fold(
        to_column(value), F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def max_fold(value: ColumnOrName) -> Fold:
    """Return a fold that takes the maximum value."""
    return Fold(to_column(value), F.max, greatest)


def min_fold(value: ColumnOrName) -> Fold:
    """Return a fold that takes the minimum value."""
    return Fold(to_column(value), F.min, least)


def earliest(value: ColumnOrName) -> Fold:
    """Return a fold that takes the first non-null value."""
    return Fold(to_column(value), partial(F.first, ignorenulls=True), coalesce, min_by)


def latest(value: ColumnOrName) -> Fold:
    """Return a fold that takes the last non-null value."""
    last = partial(F.last, ignorenulls=True)
    return Fold(
        to_column(value), last, lambda left, right: coalesce(right, left), max_by
    )


@dataclass(frozen=True, eq=False)
class Series:
    """Rows strictly ordered within each key, with skewed keys split into slices.

    Attributes:
        rows: the data, including the slice ID column.
        keys: the columns that identify a series; null is a valid key.
        order: the sort columns. Their combination must be unique within a series.
        is_cut: a predicate matching at least all keys with multiple slices; ``None`` if none exist.
        volume: the estimated total row count in units of slices; 0 if not measured.
        tasks: the minimum number of tasks for a window, set by :meth:`spread`.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_cut: Column | None
    volume: int = 0
    tasks: int = 0

    @classmethod
    def of(cls, rows: DataFrame, key: str, order: Sequence[str]) -> Series:
        """Detect and split skewed keys. This scans ``rows``, so checkpoint expensive inputs."""
        sliced_df, is_cut, volume = cut_into_slices(rows, key, order)
        return cls(sliced_df, (key,), tuple(order), is_cut, volume)

    @classmethod
    def whole(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> Series:
        """Create a series without skew detection, for keys known to have few rows."""
        return cls(rows.withColumn(SLICE, lit(0)), tuple(keys), tuple(order), None)

    def to_frame(self) -> DataFrame:
        """Return the rows without the slice ID column."""
        return self.rows.drop(SLICE)

    def with_rows(self, rows: DataFrame) -> Series:
        """Return a copy over derived rows, which must preserve the keys, order and slice IDs."""
        return replace(self, rows=rows)

    def where(self, condition: Column) -> Series:
        """Filter the rows by a condition."""
        return self.with_rows(self.rows.where(condition))

    def with_columns(self, **columns: Column) -> Series:
        """Add or replace columns using row-level expressions."""
        return self.with_rows(self.rows.withColumns(columns))

    def select(self, *columns: ColumnOrName) -> Series:
        """Select the given columns along with the key, slice ID and sort columns."""
        return self.with_rows(
            self.rows.select(*self.keys, SLICE, *self.order, *columns)
        )

    def drop(self, *names: str) -> Series:
        """Drop the given columns, which must not be key or sort columns."""
        return self.with_rows(self.rows.drop(*names))

    def split_by(self, name: str) -> Series:
        """Add a key column that has a small, fixed set of values, such as a channel."""
        return replace(self, keys=(*self.keys, name))

    def prepend(self, earlier: DataFrame) -> Series:
        """Add a few rows per series that sort before existing rows; missing columns become null."""
        first_slice = earlier.withColumn(SLICE, lit(0))
        return self.with_rows(
            self.rows.unionByName(first_slice, allowMissingColumns=True)
        )

    def settled(self) -> Series:
        """Checkpoint the rows if any key was split, since each later step then reads them twice."""
        return (
            self
            if self.is_cut is None
            else self.with_rows(checkpoint_to_shared_dir(self.rows))
        )

    def spread(self) -> Series:
        """Limit each task of :meth:`nearby` and the running folds to a few slices' worth of rows.

        Slices bound the rows one key contributes to a task, but with a fixed shuffle partition
        count, task size still grows with the input. Wide rows need more tasks instead.
        """
        return replace(self, tasks=min(self.volume, MAX_SLICES) // _SLICES_PER_TASK)

    def nearby(
        self,
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
        before: int = 0,
        after: int = 0,
    ) -> Series:
        """Add window columns that read up to ``before`` preceding and ``after`` following rows."""
        columns = dict(build_columns(self._window()))
        if self.is_cut is None:
            return self._dealt().with_columns(**columns)
        padded_df = self.rows.withColumn("_lent", lit(False))
        for overlap, forward in ((before, True), (after, False)):
            if overlap:
                padded_df = padded_df.unionByName(self._lent_rows(overlap, forward))
        windowed = self.with_rows(padded_df)._dealt().with_columns(**columns)
        return windowed.where(~col("_lent")).drop("_lent")

    def slice_by_slice(
        self, func: Callable[[Series, str], Series], before: int
    ) -> Series:
        """Apply ``func`` to each slice as a separate series, padded with ``before`` preceding rows.

        ``func`` also receives the name of the overlap flag column, which it must preserve. Results
        are only correct for lookbacks within the overlap, but no cross-slice aggregation is needed.
        """
        padded_df = self.rows.withColumn("_lent", lit(False))
        if self.is_cut is not None:
            padded_df = padded_df.unionByName(self._lent_rows(before, forward=True))
        slices = replace(self.with_rows(padded_df)._dealt(), is_cut=None, tasks=0)
        return (
            self.with_rows(func(slices, "_lent").rows)
            .where(~col("_lent"))
            .drop("_lent")
        )

    def lag(self, offset: int = 1, **columns: ColumnOrName) -> Series:
        """Add each column's value from ``offset`` rows earlier, named after its keyword."""
        return self.nearby(
            lambda w: {
                name: F.lag(value, offset).over(w) for name, value in columns.items()
            },
            before=offset,
        )

    def lead(self, offset: int = 1, **columns: ColumnOrName) -> Series:
        """Add each column's value from ``offset`` rows later, named after its keyword."""
        return self.nearby(
            lambda w: {
                name: F.lead(value, offset).over(w) for name, value in columns.items()
            },
            after=offset,
        )

    def running(self, **folds: Fold) -> Series:
        """Add each fold as a cumulative aggregate that includes the current row."""
        return self._running(folds, Window.currentRow)

    def preceding(self, **folds: Fold) -> Series:
        """Add each fold as a cumulative aggregate that excludes the current row."""
        return self._running(folds, -1)

    def numbered(self, name: str) -> Series:
        """Add a 1-based row number within each series."""
        return self.running(**{name: total(lit(1))})

    def carried_in(self, **folds: Fold) -> Series:
        """Add each fold over all preceding slices (null if there are none). Requires split keys."""
        totals = (
            self.rows.where(self.is_cut)
            .groupBy(*self.keys, SLICE)
            .agg(*self._totals(folds))
        )
        window = Window.partitionBy(*self.keys).orderBy(SLICE)
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        prefixes = {
            name: fold.aggregate(col(name)).over(frame) for name, fold in folds.items()
        }
        numbered_df = totals.withColumns(
            {**prefixes, "_turn": row_number().over(window)}
        )
        return self.join_slices(numbered_df.where(col("_turn") > 1).drop("_turn"))

    def join_slices(self, per_slice_df: DataFrame) -> Series:
        """Left-join a table with one row per slice, excluding the first slice of each series.

        The table's size is bounded by ``MAX_SLICES``, so it is broadcast to avoid a shuffle.
        """
        aliases = {name: f"_their_{name}" for name in (*self.keys, SLICE)}
        condition = all_of(
            col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
        )
        lookup_df = broadcast(per_slice_df.withColumnsRenamed(aliases))
        return self.with_rows(
            self.rows.join(lookup_df, condition, "left").drop(*aliases.values())
        )

    def without_repeats(self, *columns: str) -> Series:
        """Drop consecutive duplicates on the given columns to reduce the input to a later step.

        ``repeats`` holds the run length of each retained row. Slices are deduplicated
        independently, so the first row of each slice is always retained.
        """
        window = self._window()
        values = struct(*columns)
        full_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        temp_columns = {
            "_place": row_number().over(window),
            "_is_repeat": values.eqNullSafe(F.lag(values).over(window)),
            "_size": count("*").over(full_frame),
        }
        repeats = coalesce(F.lead("_place").over(window), col("_size") + 1) - col(
            "_place"
        )
        deduplicated_df = self.rows.withColumns(temp_columns).where(~col("_is_repeat"))
        return self.with_rows(
            deduplicated_df.withColumn("repeats", repeats).drop(*temp_columns)
        )

    def runs(
        self, is_run_start: Column, first: Sequence[str] = (), **folds: Fold
    ) -> Series:
        """Aggregate consecutive rows into runs; ``is_run_start`` flags the first row of each.

        Each run takes its key, sort and ``first`` columns from its first row, and computes the
        folds over all its rows. Rows are pre-aggregated within each slice, so only partial runs
        are merged across slices.
        """
        run_start = when(is_run_start, struct(*self.order, *first))
        frame = self._window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
        tagged_df = self.rows.withColumn(
            "_run", F.last(run_start, ignorenulls=True).over(frame)
        )
        runs_df = tagged_df.groupBy(*self.keys, SLICE, "_run").agg(*self._totals(folds))
        if self.is_cut is not None:
            runs_df = (
                self.with_rows(runs_df)
                .settled()
                .carried_in(_open=max_fold("_run"))
                .rows
            )
            merge_aggs = {
                name: fold.aggregate(col(name)) for name, fold in folds.items()
            }
            runs_df = runs_df.groupBy(
                *self.keys, coalesce("_run", "_open").alias("_run")
            ).agg(F.min(SLICE).alias(SLICE), *alias_columns(merge_aggs))
        return self.with_rows(runs_df.select(*self.keys, SLICE, "_run.*", *folds))

    def map_slices(
        self, func: Callable[[Batches], Batches], schema: StructType
    ) -> Series:
        """Transform each slice with ``func``, which receives it as Arrow batches of bounded size.

        ``applyInArrow`` would open one Arrow stream per slice, which costs more than processing a
        short slice. Instead, a window makes slices contiguous so they share one stream per task.
        """

        def map_partition(batches: Batches) -> Batches:
            slices = groupby(_split_at_slice_starts(batches), key=itemgetter(0))
            return _coalesce_batches(
                out for _, group in slices for out in func(map(itemgetter(1), group))
            )

        sorted_df = self.rows.withColumn(
            _IS_SLICE_START, row_number().over(self._window()) == 1
        )
        return self.with_rows(sorted_df.mapInArrow(map_partition, schema))

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, SLICE).orderBy(*self.order)

    def _dealt(self) -> Series:
        """Repartition ahead of a window if the session has too few shuffle partitions."""
        if not self.tasks or self.tasks <= get_shuffle_partitions(
            self.rows.sparkSession
        ):
            return self
        # If no key was split, the slice ID is constant and Spark drops it from the partition keys.
        keys = self.keys if self.is_cut is None else (*self.keys, SLICE)
        return self.with_rows(self.rows.repartition(self.tasks, *keys))

    def _totals(self, folds: Mapping[str, Fold]) -> list[Column]:
        """Convert the folds to aggregates for ``groupBy``, which does not guarantee row order."""
        sort_key = struct(*self.order)
        return [
            (
                fold.by_position(
                    fold.value, when(fold.value.isNotNull(), sort_key)
                ).alias(name)
                if fold.by_position
                else fold.aggregate(fold.value).alias(name)
            )
            for name, fold in folds.items()
        ]

    def _running(self, folds: Mapping[str, Fold], end: int) -> Series:
        frame = self._window().rowsBetween(Window.unboundedPreceding, end)
        local = {
            name: fold.aggregate(fold.value).over(frame) for name, fold in folds.items()
        }
        if self.is_cut is None:
            return self._dealt().with_columns(**local)
        carry_folds = {f"_carry_{name}": fold for name, fold in folds.items()}
        combined = {
            name: fold.combine(col(f"_carry_{name}"), local[name])
            for name, fold in folds.items()
        }
        return (
            self.carried_in(**carry_folds)
            ._dealt()
            .with_columns(**combined)
            .drop(*carry_folds)
        )

    def _lent_rows(self, overlap: int, forward: bool) -> DataFrame:
        """Replicate the rows at one boundary of each slice to the slices that need them.

        A slice may be shorter than ``overlap``, so each row is copied to every slice that appears
        among the next ``overlap`` boundary rows.
        """
        direction, reverse = (asc, desc) if forward else (desc, asc)
        slice_window = Window.partitionBy(*self.keys, SLICE).orderBy(
            *map(reverse, self.order)
        )
        key_window = Window.partitionBy(*self.keys).orderBy(*map(direction, self.order))
        return (
            self.rows.where(self.is_cut)
            .withColumn("_depth", row_number().over(slice_window))
            .where(col("_depth") <= overlap)
            .withColumn(
                "_borrowers",
                collect_set(SLICE).over(key_window.rowsBetween(1, overlap)),
            )
            .withColumn(SLICE, explode(array_remove("_borrowers", col(SLICE))))
            .select(*self.rows.columns, lit(True).alias("_lent"))
        )


def _split_at_slice_starts(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches at slice boundaries, yielding each chunk with a sequential slice number."""
    slice_number = 0
    for batch in batches:
        is_start = batch[_IS_SLICE_START].to_numpy(zero_copy_only=False)
        rows = batch.drop_columns(_IS_SLICE_START)
        for start, end in pairwise(
            [0, *(np.flatnonzero(is_start[1:]) + 1).tolist(), len(batch)]
        ):
            slice_number += int(is_start[start])
            yield slice_number, rows[start:end]


def _coalesce_batches(batches: Batches) -> Batches:
    """Concatenate small batches into larger ones."""
    buffer, buffered_rows = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= _OUTPUT_BATCH_ROWS:
            yield pa.concat_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)

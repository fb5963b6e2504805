"""Test helpers for building small input datasets and comparing results."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import replace
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hotleg.schema import TABLE_SCHEMAS
from hotleg.session import BROADCAST_ROWS, COMPILED_CONDITIONS, SLICE_ROWS
from hotleg.streaming.jobs import StreamJob

START_EPOCH = 1_704_067_200.0
NOMINAL = {
    "neutron_flux_pct": 59.0,
    "control_rods_out_pct": 55.0,
    "boron_ppm": 700,
    "temp_hot_c": 305.4,
    "temp_cold_c": 285.0,
    "pressure_mpa": 15.07,
    "flow_pct": 100.0,
    "steam_pressure_mpa": 5.2,
    "steam_temp_c": 265.0,
    "feedwater_flow_kgs": 1100.0,
    "turbine_rpm": 3000.0,
    "power_mwe": 600.0,
    "grid_freq_hz": 50.0,
    "containment_press_mpa": 0.101,
    "radiation_usvh": 0.12,
    "ambient_temp_c": 22.0,
}

# Low thresholds force operators to use the query plans intended for large inputs.
LARGE_SCALE_SETTINGS = {
    SLICE_ROWS.setting: 25,
    BROADCAST_ROWS.setting: 0,
    COMPILED_CONDITIONS.setting: 0,
}

Rows = Sequence[Mapping[str, object]]


def new_session(spark: SparkSession, settings: Mapping[str, object]) -> SparkSession:
    """Create a session with isolated settings so that checks can run concurrently."""
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, str(value))
    return session


@contextmanager
def side_by_side(
    request: pytest.FixtureRequest, check: Callable[..., None]
) -> Iterator[dict[str, Future]]:
    """Run ``check`` with the parameters of each selected test that uses the requesting fixture.

    Small Spark jobs leave most cores idle, so checks run concurrently. Yields futures by test ID.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    try:
        yield {
            test.nodeid: pool.submit(check, **test.callspec.params) for test in tests
        }
    finally:
        pool.shutdown(cancel_futures=True)


def fail_before_commit(job: StreamJob) -> StreamJob:
    """Return a copy of the job that fails after processing a batch, before Spark commits it."""

    def process_then_fail(batch_df: DataFrame, batch_id: int) -> None:
        job.on_batch(batch_df, batch_id)
        raise RuntimeError("made-up crash")

    return replace(job, on_batch=process_then_fail)


def with_read_counter(rows: DataFrame, read_counter: Accumulator) -> DataFrame:
    """Return the rows unchanged, incrementing ``read_counter`` each time Spark reads one."""

    def increment_counter() -> bool:
        read_counter.add(1)
        return True

    return rows.where(
        udf(increment_counter, "boolean", useArrow=False).asNondeterministic()()
    )


def make_arrow_table(table_name: str, rows: Rows) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Missing fields are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    )


def make_input_df(spark: SparkSession, table_name: str, rows: Rows) -> DataFrame:
    """Build a DataFrame with the named input table's schema."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(folder: Path, **tables: Rows) -> str:
    """Write all input tables to ``folder`` and return its path. Omitted tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def read_input_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def make_reading_rows(count: int | None = None, **overrides: object) -> list[dict]:
    """Build nominal readings for one reactor at one-second intervals, with ``seq`` starting at 1.

    Each column override is either a scalar applied to all rows or a list with one value per row.
    """
    per_row_overrides = {
        name: values for name, values in overrides.items() if isinstance(values, list)
    }
    count = count or len(next(iter(per_row_overrides.values())))
    return [
        {"seq": i + 1, "reactor_id": "UNIT-0", "ts_epoch": START_EPOCH + i, **NOMINAL}
        | overrides
        | {name: values[i] for name, values in per_row_overrides.items()}
        for i in range(count)
    ]


def readings(
    spark: SparkSession, count: int | None = None, **overrides: object
) -> DataFrame:
    """Return the output of :func:`make_reading_rows` as a DataFrame."""
    return make_input_df(spark, "readings", make_reading_rows(count, **overrides))


def collect_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        map(tuple, rows.select(*(columns or rows.columns)).collect()), key=_sort_key
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in filter(Path.is_file, Path(data_dir).glob("*.parquet")):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that columns and rows match, ignoring row order and treating NaNs as equal."""
    actual_table, expected_table = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual_table.column_names == expected_table.column_names
    actual_rows = _sorted_rows(actual_table)
    expected_rows = _sorted_rows(expected_table)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row and not all(
            _is_close(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        ):
            raise AssertionError(
                f"columns {actual_table.column_names}\n    got {actual_row}\n wanted {expected_row}"
            )
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, wanted {len(expected_rows)}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        (
            column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        ).to_pylist()
        for column in table.columns
    ]
    return sorted(zip(*columns), key=_sort_key)


def _sort_key(row: tuple) -> list[tuple]:
    return [
        (0,) if value is None else (2,) if value != value else (1, value)
        for value in row
    ]


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected

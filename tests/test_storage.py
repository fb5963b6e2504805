"""Tests for the shared directory, streaming sink tables and the archive."""

import math
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from hotleg.operators.codec import decode_telemetry, encode_telemetry
from hotleg.sources import archive as archive_module
from hotleg.sources.archive import Archive
from hotleg.sources.storage import AtomicDirectory, get_shared_dir, staged
from hotleg.sources.tables import replace_days
from hotleg.streaming.sinks import AppendTable, UpsertTable
from tests.support import (
    START_EPOCH,
    with_read_counter,
    make_input_df,
    readings,
    collect_sorted_tuples,
)

SCHEMA = "key string, value int"
DAYS = [START_EPOCH, START_EPOCH + 86_400, START_EPOCH + 2 * 86_400]


def make_stub_cluster_session(conf):
    """Return a minimal stub of a SparkSession running on a cluster."""
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_cluster_requires_configured_shared_dir():
    assert (
        get_shared_dir(
            make_stub_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_stub_cluster_session({}))


def test_atomic_directory_deletes_only_entries_it_created(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    directory = AtomicDirectory(spark, str(tmp_path))
    directory.add("ours", spark.range(1).write)
    with pytest.raises(FileExistsError):
        directory.add("theirs", spark.range(1).write)
    for name in ("ours", "theirs"):
        directory.discard(name)
    assert directory.names() == ["theirs"]


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    for value in (1, 2):
        table.append(spark.createDataFrame([("a", value)], SCHEMA), 0)
    assert collect_sorted_tuples(table.read()) == [("a", 1)]


def test_upsert_table_compacts_changes_and_retains_previous_version(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"], max_changes=2)
    for batch_id, key in enumerate(["a", None, "a", "b", None, "c", "a"]):
        table.upsert(
            spark.createDataFrame([(key, batch_id)], SCHEMA).coalesce(1), batch_id
        )
    assert collect_sorted_tuples(table.read()) == [
        (None, 4),
        ("a", 6),
        ("b", 3),
        ("c", 5),
    ]
    assert collect_sorted_tuples(table.read(before=6)) == [
        (None, 4),
        ("a", 2),
        ("b", 3),
        ("c", 5),
    ]
    assert len(list(tmp_path.iterdir())) <= 4


def test_late_upsert_reads_and_compacts_only_its_day_partition(spark, tmp_path):
    schema = "day bigint, value int"
    table = UpsertTable(
        spark, str(tmp_path), schema, ["day"], max_changes=2, day=col("day")
    )
    table.upsert(spark.createDataFrame([(1, 0), (2, 0)], schema), 0)
    other_day_files = list_data_files(tmp_path / "unix_day=2")
    for batch_id in (1, 2, 2, 3, 4):
        table.upsert(spark.createDataFrame([(1, batch_id)], schema), batch_id)
    assert list_data_files(tmp_path / "unix_day=2") == other_day_files
    assert ["unix_day=1/" in file for file in table.read(days=[1]).inputFiles()] == [
        True
    ]
    assert collect_sorted_tuples(table.read()) == [(1, 4), (2, 0)]
    assert collect_sorted_tuples(table.read(before=4, days=[1, 7])) == [(1, 3)]


def test_filtered_read_excludes_replaced_rows(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"])
    for batch_id, rows in enumerate(
        [[("a", 1), ("b", 1), ("c", 1)], [("a", 9), ("c", 1)]]
    ):
        table.replace(table.read(), spark.createDataFrame(rows, SCHEMA), batch_id)
    assert collect_sorted_tuples(table.read()) == [("a", 9), ("c", 1)]
    assert collect_sorted_tuples(table.read(where="value < 5")) == [("c", 1)]


@pytest.fixture
def archive(spark, tmp_path):
    target_archive = Archive(spark, str(tmp_path))
    target_archive.load(
        readings(
            spark, seq=[10, 11, 12, 13], ts_epoch=[DAYS[0], DAYS[1], DAYS[1] + 1, None]
        )
    )
    return target_archive


@pytest.fixture
def corrections(spark):
    updates_df = readings(
        spark, ts_epoch=[DAYS[1], DAYS[2], DAYS[2], -1.0], flow_pct=[1.0, 2.0, 3.0, 4.0]
    )
    return decode_telemetry(encode_telemetry(updates_df))


EXPECTED_MERGED_ROWS = [
    (1, "UPDATED", 1),
    (3, "INSERTED", 3),
    (10, "KEPT", 100),
    (12, "KEPT", 100),
]


def list_data_files(directory: Path):
    return set(directory.rglob("*.parquet"))


def test_merge_writes_only_changed_partitions(spark, tmp_path, archive, corrections):
    unchanged_files = list_data_files(tmp_path / "readings" / "day=2024-01-01")
    archive.merge(corrections)
    assert (
        collect_sorted_tuples(archive.read(), "seq", "outcome", "flow_pct")
        == EXPECTED_MERGED_ROWS
    )
    files_after_first_merge = list_data_files(tmp_path)
    assert unchanged_files and unchanged_files < files_after_first_merge

    archive.merge(corrections)
    assert list_data_files(tmp_path) == files_after_first_merge
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/quarantine"), "seq"
    ) == [(4,), (13,)]


def test_merge_recovers_from_crash_during_partition_overwrite(
    spark, tmp_path, archive, corrections, monkeypatch
):
    def partially_overwrite_then_crash(rows, path):
        replace_days(rows.where("seq = 1"), path)
        raise RuntimeError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up crash"
    ):
        patch.setattr(archive_module, "replace_days", partially_overwrite_then_crash)
        archive.merge(corrections)
    reopened_archive = Archive(spark, str(tmp_path))
    reopened_archive.merge(corrections)
    assert (
        collect_sorted_tuples(reopened_archive.read(), "seq", "outcome", "flow_pct")
        == EXPECTED_MERGED_ROWS
    )


def with_dummy_payload(rows):
    return rows.withColumn("payload", lit("made up for the test"))


def test_merge_scans_staged_messages_at_most_three_times(
    spark, archive, corrections, monkeypatch
):
    read_counter = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        archive_module,
        "staged",
        lambda rows: with_read_counter(staged(rows), read_counter),
    )
    archive.merge(corrections)
    assert (
        collect_sorted_tuples(archive.read(), "seq", "outcome", "flow_pct")
        == EXPECTED_MERGED_ROWS
    )
    assert read_counter.value <= 3 * corrections.count()


def test_merge_recovers_from_crash_during_append(spark, tmp_path, archive, monkeypatch):
    inserts_df = with_dummy_payload(readings(spark, ts_epoch=[day + 5 for day in DAYS]))
    original_reveal = AtomicDirectory.reveal

    def crash_on_second_partition(directory, draft, name):
        if "2024-01-02" in name:
            raise RuntimeError("made-up crash")
        original_reveal(directory, draft, name)

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up crash"
    ):
        patch.setattr(AtomicDirectory, "reveal", crash_on_second_partition)
        archive.merge(inserts_df)
    reopened_archive = Archive(spark, str(tmp_path))
    reopened_archive.merge(inserts_df)
    assert collect_sorted_tuples(reopened_archive.read(), "seq") == [
        (1,),
        (2,),
        (3,),
        (10,),
        (11,),
        (12,),
    ]
    assert not list(tmp_path.glob("_draft-*"))


def test_edge_case_and_duplicate_rows_are_archived_or_quarantined(spark, tmp_path):
    readings_df = readings(
        spark,
        seq=[1, 2, 3, 4, 5, 6, None],
        reactor_id=["A", "A", "", None, "A", "A", "B"],
        ts_epoch=[
            0.0,
            -0.0,
            253_402_300_799.0,
            START_EPOCH,
            math.nan,
            None,
            START_EPOCH,
        ],
        status=None,
    )
    target_archive = Archive(spark, str(tmp_path))
    target_archive.load(readings_df.union(readings_df))
    target_archive.merge(
        with_dummy_payload(readings_df.union(readings_df).where("seq != 3"))
    )
    merged_df = target_archive.read().withColumn("time", col("ts_epoch").cast("string"))
    assert collect_sorted_tuples(
        merged_df, "reactor_id", "time", "seq", "outcome", "flow_pct"
    ) == [
        ("", "2.53402300799E11", 3, "KEPT", 100),
        ("A", "0.0", 2, "UPDATED", 100),
        ("B", "1.7040672E9", None, "KEPT", None),
    ]
    quarantine_counts_df = (
        spark.read.parquet(f"{tmp_path}/quarantine").groupBy("seq").count()
    )
    assert collect_sorted_tuples(quarantine_counts_df) == [(4, 4), (5, 4), (6, 4)]


def test_empty_archive_accepts_empty_and_non_empty_merges(spark, tmp_path, corrections):
    empty_df = make_input_df(spark, "readings", [])
    target_archive = Archive(spark, str(tmp_path))
    target_archive.load(empty_df)
    target_archive.merge(with_dummy_payload(empty_df))
    assert target_archive.read().isEmpty()
    target_archive.merge(corrections)
    assert collect_sorted_tuples(target_archive.read(), "seq", "outcome") == [
        (1, "INSERTED"),
        (3, "INSERTED"),
    ]

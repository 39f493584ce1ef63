"""Tests for CSV readers, snapshots, versioned tables and scratch directories. All file contents are synthetic."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import parse_time, rows
from yieldloom.schema import get_raw_sensor_columns
from yieldloom.sources.csv_export import ExportFormat, read_export
from yieldloom.sources.csv_lines import parse_delivery, read_lines
from yieldloom.sources.publication import Publication, PublicationError
from yieldloom.sources.scratch import CHECKPOINT_DIR_KEY, get_scratch_dir
from yieldloom.sources.tables import read_table
from yieldloom.sources.versioned import VersionedTable


def write_lines(path: Path, *lines: str) -> str:
    path.write_text("\n".join(lines) + "\n")
    return str(path)


def test_numeric_column_inference_accepts_null_markers_but_not_other_text(
    spark, tmp_path
):
    values = ["", "NA", "null", "#N/A", " 2.5 "]
    lines = [
        f"-1.0,{value},,{'OVER' if value == 'NA' else 1},2024-03-10 02:30:00"
        for value in values
    ]
    raw_df = read_export(
        spark, write_lines(tmp_path / "runs.csv", "Pass/Fail,0,1,2,Time", *lines)
    )
    assert get_raw_sensor_columns(raw_df) == ["0", "1"]
    expected = [
        (reading, parse_time("2024-03-10 02:30"), -1)
        for reading in (None, None, None, None, 2.5)
    ]
    assert rows(raw_df, "0", "run_time", "pass_fail") == expected


def test_read_export_supports_custom_column_names_and_timestamp_format(spark, tmp_path):
    path = write_lines(
        tmp_path / "runs.csv",
        "lot,when,x.y,ok",
        "7,10/3/2024 2:30,1.5,1",
        "8,soon,2.5,-1",
    )
    raw_df = read_export(
        spark, path, ExportFormat("when", "ok", "lot", "d/M/yyyy H:mm")
    )
    assert rows(raw_df) == [
        (7, parse_time("2024-03-10 02:30"), 1.5, 1),
        (8, None, 2.5, -1),
    ]


def test_read_export_raises_on_missing_time_column(spark, tmp_path):
    with pytest.raises(ValueError, match="Time"):
        read_export(spark, write_lines(tmp_path / "runs.csv", "Logged,0,Pass/Fail"))


def test_read_export_raises_on_inconsistent_header_order(spark, tmp_path):
    write_lines(tmp_path / "a.csv", "Time,0,1,Pass/Fail", "2024-01-01 00:00:00,1,2,-1")
    write_lines(tmp_path / "b.csv", "Time,1,0,Pass/Fail", "2024-01-01 00:00:00,2,1,-1")
    with pytest.raises(Exception, match="header does not conform"):
        read_export(spark, str(tmp_path)).collect()


def test_line_ids_preserve_file_order_across_partitions(spark, tmp_path, configure):
    configure(
        {"spark.sql.files.maxPartitionBytes": 200, "spark.sql.files.openCostInBytes": 0}
    )
    lines_by_file = {
        name: [f"{name} line {n}" for n in range(count)]
        for name, count in (("a", 3), ("b", 120), ("c", 30))
    }
    for name, lines in lines_by_file.items():
        write_lines(tmp_path / f"{name}.csv", *lines)
    expected = list(
        enumerate(
            [*lines_by_file["a"], *lines_by_file["b"], *lines_by_file["c"]], start=1
        )
    )
    assert rows(read_lines(spark, str(tmp_path)), "line_id", "line_text") == expected


def test_quarantines_invalid_lines_with_reason_and_skips_blank_lines(spark, odd_dir):
    quarantine_df = parse_delivery(read_table(spark, odd_dir, "csv_lines")).quarantine
    assert rows(quarantine_df.groupBy("file_name", "reason").count()) == [
        ("broken.csv", "bad_time_line", 4),
        ("broken.csv", "overlong_line", 1),
        ("no_time.csv", "bad_time_line", 1),
    ]


def test_uncommitted_version_is_ignored_and_committed_version_is_immutable(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path))
    table.write(2, spark.range(1))
    table.write(10, spark.range(5, 6))
    next(tmp_path.glob("version=10/*/_SUCCESS")).unlink()
    assert rows(table.read()) == [(0, 2)]
    table.write(10, spark.range(6, 7))
    table.write(10, spark.range(7, 8))
    assert (rows(table.latest()), rows(table.read_one(2))) == ([(6,)], [(0,)])


def test_replace_preserves_existing_files_and_snapshot_isolation(spark, tmp_path):
    (tmp_path / "ranking").mkdir()
    write_lines(tmp_path / "ranking" / "notes.txt", "someone else's")
    store = Publication(spark, str(tmp_path))
    previous_df = store.replace({"ranking": spark.range(3)})["ranking"]
    store.replace({"ranking": spark.range(1)})
    assert (previous_df.count(), store.current().read("ranking").count()) == (3, 1)
    assert (tmp_path / "ranking" / "notes.txt").exists()


def test_snapshot_is_visible_only_after_commit(spark, tmp_path):
    store = Publication(spark, str(tmp_path))
    with pytest.raises(InterruptedError), store.new_edition() as aborted_snapshot:
        aborted_snapshot.write("monthly", spark.range(1))
        raise InterruptedError
    with pytest.raises(PublicationError):
        store.current()

    store.replace({"monthly": spark.range(2)})
    with store.new_edition() as new_snapshot:
        new_snapshot.write("monthly", spark.range(3))
        assert store.current().read("monthly").count() == 2
        assert store.superseded() == [aborted_snapshot.folder]
    assert store.current() == new_snapshot and len(store.superseded()) == 2


def mock_cluster_session(conf: dict) -> SimpleNamespace:
    """Return a mock SparkSession with a YARN master and the given configuration."""
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_scratch_dir_uses_checkpoint_dir_without_local_fallback():
    assert (
        get_scratch_dir(mock_cluster_session({CHECKPOINT_DIR_KEY: "hdfs:///scratch/"}))
        == "hdfs:///scratch"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_scratch_dir(mock_cluster_session({}))

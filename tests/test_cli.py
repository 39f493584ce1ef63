"""End-to-end tests for each CLI command, from input files to stored results."""

import pytest

from tests.support import assert_same_table, rows, run_sql
from yieldloom import cli
from yieldloom.jobs.incremental import IncrementalFactTable
from yieldloom.jobs.upsert import CorrectableRuns
from yieldloom.plans import loads_sql, streams_sql
from yieldloom.sources.publication import Publication
from yieldloom.streaming.per_run import RunIngest


@pytest.mark.parametrize("source_format", ["csv", "mixed-csv"])
def test_csv_to_reports_end_to_end(spark, tmp_path, capsys, source_format):
    source_path = tmp_path / "runs.csv"
    store_dir = str(tmp_path / "store")
    lines = [
        f"2024-01-{day:02d} 08:00:00,{day * day},{1 if day % 4 == 0 else -1}"
        for day in range(1, 25)
    ]
    source_path.write_text("\n".join(["Time,0,Pass/Fail", *lines]))
    assert cli.main(["reports", store_dir, str(tmp_path / "reports")]) == 1
    assert (
        cli.main(
            [
                "load",
                str(source_path),
                store_dir,
                "--format",
                source_format,
                "--gap-hours",
                "12",
            ]
        )
        == 0
    )
    for command in ("reports", "charts"):
        assert cli.main([command, store_dir, str(tmp_path / command)]) == 0
    assert cli.main(["charts", store_dir, store_dir]) == 1
    assert (
        cli.main(
            ["sql", store_dir, "SELECT 1000 + sum(finding_count) FROM data_quality_log"]
        )
        == 0
    )
    assert "1023" in capsys.readouterr().out

    assert cli.main(["editions", str(tmp_path / "reports")]) == 0
    reports_dir = capsys.readouterr().out.strip()
    assert rows(spark.read.parquet(f"{reports_dir}/monthly")) == [
        ("2024-01", 24, 6, 25.0, 1)
    ]
    assert spark.read.parquet(f"{reports_dir}/change").count() == 20
    assert (
        Publication(spark, f"{tmp_path}/charts").current().read("trend").count() == 24
    )


def test_train_fits_model_on_loaded_store(spark, odd_dir, tmp_path):
    store_dir = f"{tmp_path}/store"
    assert (
        cli.main(
            ["load", f"{odd_dir}/wide_runs.parquet", store_dir, "--format", "parquet"]
        )
        == 0
    )
    assert cli.main(["train", store_dir, f"{tmp_path}/trained"]) == 0
    assert 0 < spark.read.parquet(f"{tmp_path}/trained/metrics").first().auc < 1


def test_refresh_is_idempotent_for_same_batch_id(spark, odd_dir, tmp_path):
    for _ in range(2):
        assert (
            cli.main(
                [
                    "refresh",
                    f"{odd_dir}/tool_runs.parquet",
                    str(tmp_path),
                    "--batch",
                    "1",
                ]
            )
            == 0
        )
    stored_df = IncrementalFactTable(spark, str(tmp_path)).read()
    assert_same_table(stored_df.toArrow(), run_sql(loads_sql.TRANSFORM_RUNS, odd_dir))


def test_merge_requires_existing_table_or_originals(spark, odd_dir, tmp_path):
    merge_args = ["merge", f"{odd_dir}/run_updates.parquet", str(tmp_path)]
    assert cli.main(merge_args) == 1
    assert (
        cli.main(
            [*merge_args, "--originals", f"{odd_dir}/tool_runs.parquet", "--compact"]
        )
        == 0
    )
    stored_df = CorrectableRuns(spark, str(tmp_path)).read()
    assert_same_table(
        stored_df.toArrow(), run_sql(loads_sql.UPSERT_RUN_UPDATES, odd_dir)
    )


def test_stream_ingests_available_files_exactly_once(spark, odd_dir, tmp_path):
    for _ in range(2):
        assert (
            cli.main(
                ["stream", "ingest", f"{odd_dir}/tool_runs.parquet", str(tmp_path)]
            )
            == 0
        )
    stored_df = RunIngest(spark, str(tmp_path)).read()
    assert_same_table(
        stored_df.toArrow(), run_sql(streams_sql.STREAM_INGEST_RUNS, odd_dir)
    )

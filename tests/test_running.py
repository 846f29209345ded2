"""Tests for the CLI and the job runtime utilities."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest

from caretally import cli, runtime
from caretally.catalog import discover_jobs
from tests.support.comparing import assert_rows_equal
from tests.support.tables import OTHER_ORG, checkup, write_tables


def test_cli_passes_settings_and_job_specific_options(spark, tmp_path, capsys):
    input_dir = write_tables(
        tmp_path / "input", checkups=[checkup("06.02.2024", org_id=OTHER_ORG)]
    )
    (tmp_path / "plans.json").write_text(json.dumps({"ОСП 1": 4}))
    options = {
        "--input": input_dir,
        "--output": tmp_path / "output",
        "--export": tmp_path / "export",
        "--plans": tmp_path / "plans.json",
        "--org": OTHER_ORG,
        "--run-date": "2024-02-06",
        "--first-run-date": "2024-02-05",
    }
    cli.main(
        [
            "checkup_attainment_backfill",
            *(f"{name}={value}" for name, value in options.items()),
        ]
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "export")).select("pct"), [(0,), (25,)]
    )
    assert (tmp_path / "output/checkup_attainment_history/run_date=2024-02-06").is_dir()
    assert "2024-02-05" in capsys.readouterr().out


def test_cli_requires_run_date(capsys):
    with pytest.raises(SystemExit):
        cli.main(["daily_report_run", "--input", "tables"])
    assert "--run-date" in capsys.readouterr().err


def test_cli_reports_missing_table_without_stack_trace(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(["namesake_collisions", "--input", str(tmp_path)])
    assert "prescriptions.parquet" in capsys.readouterr().err


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in discover_jobs() if f"`{name}`" not in readme] == []


def test_cli_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in discover_jobs())


def make_stub_session(master, configured_checkpoint_dir):
    checkpoint_dirs = []
    spark_context = SimpleNamespace(
        master=master,
        defaultParallelism=2,
        getCheckpointDir=lambda: next(iter(checkpoint_dirs), None),
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=spark_context,
        conf={"spark.checkpoint.dir": configured_checkpoint_dir},
    )


def test_scratch_path_uses_checkpoint_dir_which_is_required_on_a_cluster():
    assert runtime.new_scratch_path(
        make_stub_session("yarn", "hdfs:///shared/")
    ).startswith("hdfs:///shared/caretally-")
    assert runtime.get_shared_folder(make_stub_session("local[2]", None))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(make_stub_session("yarn", None))


def test_idle_cluster_task_count_uses_shuffle_partitions_not_allocated_cores():
    local_session = make_stub_session("local[2]", None)
    cluster_session = make_stub_session("yarn", None)
    assert (runtime.task_count(local_session), runtime.task_count(cluster_session)) == (
        2,
        200,
    )
    cluster_session.conf["spark.sql.shuffle.partitions"] = "8000"
    assert runtime.task_count(cluster_session) == 8000


def test_background_task_exception_is_propagated(spark):
    with pytest.raises(ZeroDivisionError), runtime.alongside(spark, lambda: 1 / 0):
        spark.range(1).count()

"""Tests for the CLI, run in the shared test Spark session."""

import re
import shutil
from pathlib import Path

import pytest

from staylens.cli import main
from staylens.plans.engagement_store import EngagementStore
from staylens.plans.user_merge import UserTable
from staylens.queries.catalog import get_all_queries
from tests.support import assert_matches_sql


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args) -> str:
        assert main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out

    return run_cli


def test_list_shows_description_for_every_query(run):
    assert all(line.endswith(".") for line in run("list").splitlines())


def test_query_docs_match_docstrings():
    guide = (Path(__file__).parents[1] / "docs" / "queries.md").read_text("utf-8")
    documented = dict(re.findall(r"^\| `(\w+)` \| (.*?) \|", guide, re.MULTILINE))
    assert documented == {
        name: query.__doc__ for name, query in get_all_queries().items()
    }


def test_query_writes_result_to_output_dir(spark, run, messy_dir, tmp_path):
    stdout = run(
        "query", "stickiness", messy_dir, "--output", tmp_path, "--format", "parquet"
    )
    assert "dau" in stdout
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "stickiness")), "stickiness", messy_dir
    )


def test_sql_command_applies_custom_vocabulary(run, messy_dir):
    query = "SELECT concat('days: ', count(*)) FROM stickiness"
    assert "days: 0" in run(
        "sql", messy_dir, query, "--vocabulary", '{"engagement": ["none"]}'
    )


def test_publishing_commands(spark, run, messy_dir, tmp_path):
    assert "dropoff_funnel" in run("export", messy_dir, tmp_path)
    assert "month_1_retention" in run("measures", tmp_path)
    assert "repeated_id" in run("load-users", messy_dir, tmp_path)
    assert "bad_time" in run("load-events", messy_dir, tmp_path)
    summary_df = get_all_queries()["kpi_summary"](spark, str(tmp_path))
    assert_matches_sql(summary_df, "csv_to_dashboard", messy_dir)


def test_strict_mode_reports_rejected_lines_and_skips_publishing(
    spark, messy_dir, tmp_path, capsys
):
    assert main(["dashboard", messy_dir, str(tmp_path), "--strict"]) == 1
    assert re.search(r"\d+ bad_time in events", capsys.readouterr().err)
    assert not (tmp_path / "dashboard_summary").exists()


def test_maintenance_commands_can_share_output_dir(spark, run, messy_dir, tmp_path):
    assert "2024-0" in run(
        "refresh-activity", messy_dir, tmp_path, "--until", "2024-08-01"
    )
    run("store-engagement", messy_dir, tmp_path)
    run("rebuild-month", messy_dir, tmp_path, "2024-09")
    run("merge-users", messy_dir, tmp_path)
    run("store-copies", messy_dir, tmp_path)
    assert "rows_erased" in run("erase", messy_dir, tmp_path)
    output_dir = str(tmp_path)
    assert_matches_sql(
        UserTable(spark, output_dir).read(), "merge_user_updates", messy_dir
    )
    assert_matches_sql(
        EngagementStore(spark, output_dir).table.read(), "engagement_events", messy_dir
    )


def test_stream_processes_available_input_files(run, messy_dir, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    shutil.copy(f"{messy_dir}/app_events.parquet", inbox)
    stdout = run(
        "stream", "cohort-retention", inbox, tmp_path / "job", "--users-from", messy_dir
    )
    assert "2024-06-01" in stdout


@pytest.mark.parametrize("command", ["dashboard", "export", "erase"])
def test_missing_input_is_reported_without_traceback(spark, tmp_path, capsys, command):
    assert main([command, str(tmp_path), str(tmp_path / "out")]) == 1
    assert "staylens: Missing" in capsys.readouterr().err

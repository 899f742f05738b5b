"""Tests for the CSV-to-dashboard pipeline: inputs, outputs, error handling and reruns."""

import csv
from pathlib import Path

import pytest

from staylens.plans import csv_load, dashboard
from staylens.plans.sql_views import register_views
from staylens.sources import csv_lines, extracts, schemas, tables
from tests.support import assert_matches_sql, parse_date, rows, table

# Both CSV inputs are synthetic and include intentionally malformed lines.
USERS_CSV = """\
channel,user_id,signup_date,signup_month,plan,country,note
"Ads, ""spring"" ",1,2024-01-31,2024-01-01,Free,Chile,
Friend,2,2024-02-30,,Free,Chile,
Friend,2,2024-01-10,,"",Chile,
Other,02,2024-01-11,,Pro,Chile,

Friend,guest,2024-01-10,,Free,Chile,
Friend,3,2024-01-10
"""
EVENTS_CSV = """\
user_id,event_time,event_type,feature
1,2024-01-31 10:00:00,signup,account
1,2024-01-31 11:00:00,session_start,
1,2024-02-01 09:00:00,feature_used,board
1,,first_key_action,board
2,2024-01-10 10:00:00,signup,account
2,2024-01-12 10:00:00,session_start,board
2,2024-02-20 10:00:00,churned,account
2,2024-03-01,session_start,board
"""
EXPECTED_SUMMARY = [(2, 1, 1, 1.0, 0.5, None, 0.5, 0.5)]


@pytest.fixture
def input_dir(tmp_path) -> Path:
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    (raw_dir / "users.csv").write_text(USERS_CSV)
    (raw_dir / "events.csv").write_text(EVENTS_CSV, newline="\r\n")
    return raw_dir


def read_csv_rows(table_dir: Path) -> list[list[str]]:
    (part_file,) = table_dir.glob("*.csv")
    with part_file.open(newline="") as file:
        return list(csv.reader(file))


def test_rejected_user_lines_are_quarantined_with_raw_text(spark, input_dir, tmp_path):
    result = csv_load.load_users(
        csv_lines.read_user_lines(spark, str(input_dir)), str(tmp_path)
    )
    assert rows(result.accepted) == [
        (
            1,
            parse_date("2024-01-31"),
            parse_date("2024-01-01"),
            'Ads, "spring" ',
            "Free",
            "Chile",
        ),
        (2, parse_date("2024-01-10"), None, "Friend", None, "Chile"),
    ]
    reject_reasons = {3: "bad_date", 5: "repeated_id", 7: "bad_id", 8: "bad_shape"}
    lines = USERS_CSV.splitlines()
    assert rows(result.quarantined) == [
        (1, n, reason, lines[n - 1]) for n, reason in reject_reasons.items()
    ]


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path, settings):
    contents = [[f"{name}-{n}" * (n % 5) for n in range(1, 3001)] for name in "ab"]
    for name, lines in zip("ab", contents):
        (tmp_path / f"{name}.csv").write_text("\n".join(lines) + "\n")
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "9000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    assert rows(csv_lines.read_numbered_lines(spark, str(tmp_path))) == [
        (file_number, line_number, text)
        for file_number, lines in enumerate(contents, start=1)
        for line_number, text in enumerate(lines, start=1)
    ]


def test_rerun_after_failure_produces_complete_output(
    spark, input_dir, tmp_path, monkeypatch
):
    output_dir = tmp_path / "new" / "out"
    original_write = extracts.write_extract

    def fail_on_churn(result, folder, name, file_format):
        if name == "churn_summary":
            raise OSError("simulated stop")
        return original_write(result, folder, name, file_format)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="simulated"):
        patch.setattr(extracts, "write_extract", fail_on_churn)
        dashboard.csv_to_dashboard(spark, str(input_dir), str(output_dir))
    with pytest.raises(FileNotFoundError, match="no complete set"):
        dashboard.read_measures(spark, str(output_dir))

    (output_dir / "notes.txt").write_text("not the job's file")
    assert (
        rows(dashboard.csv_to_dashboard(spark, str(input_dir), str(output_dir)))
        == EXPECTED_SUMMARY
    )
    assert rows(dashboard.read_measures(spark, str(output_dir))) == [
        (2, 1, 1, 1.0, 0.5, 0.5, None)
    ]
    assert (output_dir / "notes.txt").exists()
    assert read_csv_rows(output_dir / "monthly_active_users") == [
        ["activity_month", "mau"],
        ["2024-01-01", "2"],
        ["2024-02-01", "1"],
    ]
    assert read_csv_rows(output_dir / "cohort_retention_matrix") == [
        ["cohort_month", "month_0", "month_1"],
        ["2024-01-01", "1.0", "0.5"],
    ]
    assert read_csv_rows(output_dir / "churn_summary")[1] == [
        "2024-01-01",
        "2",
        "0",
        "",
        "0.0",
    ]
    segments = [row[0] for row in read_csv_rows(output_dir / "dropoff_funnel")]
    assert segments == [
        "segment",
        *["All Users"] * 4,
        *['Ads, "spring" '] * 4,
        *["Friend"] * 4,
    ]
    assert len(read_csv_rows(output_dir / "insight_facts")) == 14


@pytest.mark.parametrize(
    ("present", "missing"), [("users", "events"), ("events", "users")]
)
def test_missing_input_file_fails_before_writing_output(
    spark, tmp_path, present, missing
):
    (tmp_path / f"{present}.csv").write_text("user_id\n")
    with pytest.raises(FileNotFoundError, match=f"{missing}.csv"):
        dashboard.csv_to_dashboard(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_invalid_schema_or_format_fails_before_writing_output(
    spark, messy_dir, tmp_path
):
    users, events = tables.read_users_and_events(spark, messy_dir)
    invalid_df = events.drop("event_type").withColumn(
        "user_id", events.user_id.cast("string")
    )
    with pytest.raises(
        schemas.SchemaError, match="user_id is string.*event_type is missing"
    ):
        dashboard.export_metrics(users, invalid_df, str(tmp_path))
    with pytest.raises(ValueError, match="Unknown format"):
        dashboard.export_metrics(users, events, str(tmp_path), "xlsx")
    assert list(tmp_path.iterdir()) == []


def test_parquet_export_overwrites_csv_export_with_same_rows(
    spark, messy_dir, tmp_path
):
    inputs = tables.read_users_and_events(spark, messy_dir)
    csv_result = rows(dashboard.export_metrics(*inputs, str(tmp_path), "csv"))
    assert (
        rows(dashboard.export_metrics(*inputs, str(tmp_path), "parquet")) == csv_result
    )
    assert list(tmp_path.rglob("*.csv")) == []
    query_by_table = {
        "daily_active_users": "stickiness",
        "monthly_active_users": "monthly_active_users",
        "cohort_retention": "cohort_retention",
        "churn_summary": "churn_summary",
        "dropoff_funnel": "activation_funnel",
        "dashboard_summary": "kpi_summary",
    }
    for table_name, query_name in query_by_table.items():
        assert_matches_sql(
            spark.read.parquet(str(tmp_path / table_name)), query_name, messy_dir
        )


@pytest.mark.parametrize("file_format", extracts.SUPPORTED_FORMATS)
def test_extract_round_trips_edge_case_labels(spark, tmp_path, file_format):
    labels = [
        "",
        None,
        " padded ",
        'a,"b"\\',
        "two\nlines",
        "#1",
        "レポート",
        "x" * 5000,
    ]
    source_df = table(
        spark, {"label": "string", "rate": "double"}, [(x, 0.0001) for x in labels]
    )
    written_df = extracts.write_extract(source_df, str(tmp_path), "labels", file_format)
    assert rows(written_df) == rows(source_df)


@pytest.mark.parametrize("name", ["", "..", "a/b"])
def test_write_extract_rejects_invalid_table_names(spark, tmp_path, name):
    with pytest.raises(ValueError, match="plain table name"):
        extracts.write_extract(spark.range(1), str(tmp_path / "out"), name)


def test_register_views_exposes_core_reports_and_is_idempotent(spark, messy_dir):
    for _ in range(2):
        view_names = register_views(*tables.read_users_and_events(spark, messy_dir))
    assert view_names[:2] == ["app_users", "app_events"]
    for name in view_names[2:]:
        assert_matches_sql(spark.table(name), name, messy_dir)

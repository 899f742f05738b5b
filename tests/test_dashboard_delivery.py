"""Tests for dashboard file publishing and incremental refresh, including reruns and failures."""

import csv
from pathlib import Path
from unittest import mock

import pytest

from staylens.plans import dashboard, handoff
from staylens.plans.dashboard_refresh import IncrementalDashboard
from staylens.sources import files, schemas
from tests.support import (
    parse_timestamp,
    parse_date,
    make_events_df,
    rows,
    stopping_at,
    table,
    make_users_df,
)

EDGE_CASE_LABELS = [
    None,
    "",
    " padded ",
    'a,"b"',
    "two\nlines",
    "two\r\nlines",
    "lone\rreturn",
    "#Zürich\\",
]


def read_published_files(output_dir: Path) -> dict[str, bytes]:
    return {file.name: file.read_bytes() for file in output_dir.glob("*.csv")}


def test_publish_preserves_file_names_and_labels_across_validation_and_io_errors(
    spark, tmp_path
):
    users = make_users_df(
        spark, *[(n, "2024-01-01", label) for n, label in enumerate(EDGE_CASE_LABELS)]
    )
    manifest = rows(
        handoff.dashboard_handoff(users, make_events_df(spark), str(tmp_path))
    )
    initial_files = read_published_files(tmp_path)
    assert (
        sorted(initial_files) == [entry[0] for entry in manifest]
        and len(initial_files) == 10
    )
    assert {
        ("monthly_new_users.csv", 8, 1, 8),
        ("activity_calendar.csv", 0, 0, 0),
    } <= set(manifest)
    assert (
        initial_files["activity_calendar.csv"]
        == b"calendar_date,calendar_month,dau,mau\n"
    )
    with (tmp_path / "monthly_new_users.csv").open(
        newline="", encoding="utf-8"
    ) as file:
        assert [row["channel"] for row in csv.DictReader(file)] == sorted(
            x or "" for x in EDGE_CASE_LABELS
        )

    tables = handoff.build_handoff_tables(
        users, make_events_df(spark, (1, "2024-01-05"), (2, "2024-02-05"))
    )
    partial_calendar_df = tables["activity_calendar"].filter(
        "calendar_month = '2024-01-01'"
    )
    with pytest.raises(
        handoff.InconsistentTablesError, match="lacks 2024-02-01.*2024-02-05.*totals"
    ):
        handoff.publish_files(
            {**tables, "activity_calendar": partial_calendar_df}, str(tmp_path)
        )
    assert read_published_files(tmp_path) == initial_files and dashboard.is_complete(
        spark, str(tmp_path)
    )

    side_effects = [mock.DEFAULT, mock.DEFAULT, OSError("simulated stop")]
    failure_patch = mock.patch.object(
        files, "put_in_place", wraps=files.put_in_place, side_effect=side_effects
    )
    with failure_patch, pytest.raises(OSError, match="simulated stop"):
        handoff.publish_files(tables, str(tmp_path))
    assert not dashboard.is_complete(spark, str(tmp_path))
    manifest = rows(handoff.publish_files(tables, str(tmp_path)))
    assert ("activity_calendar.csv", 32, 0, 2) in manifest
    assert ("segment_retention.csv", 2, 0, 2) in manifest
    assert read_published_files(tmp_path).keys() == initial_files.keys()
    assert dashboard.is_complete(spark, str(tmp_path))
    assert not list(tmp_path.glob("_draft*"))


def test_incremental_refresh_reads_only_new_records_and_updates_past_periods(
    spark, tmp_path
):
    def make_updates_df(*updates):
        return table(spark, schemas.USER_UPDATES, list(updates))

    job = IncrementalDashboard(spark, str(tmp_path / "store"), str(tmp_path / "out"))
    job.start_from(make_users_df(spark, (1, "2024-01-01"), (2, "2024-02-01", "Email")))
    delete_row = (1, 2, parse_timestamp("2024-03-05"), True)
    insert_row = (
        2,
        3,
        parse_timestamp("2024-01-09"),
        False,
        parse_date("2024-01-09"),
        "Social",
    )
    initial_events = make_events_df(spark, (1, "2024-01-05"), (2, "2024-02-05"))
    before = job.refresh(
        initial_events,
        make_updates_df(delete_row, insert_row),
        before=parse_timestamp("2024-03-01"),
    )
    january = parse_date("2024-01-01")
    february = parse_date("2024-02-01")
    assert rows(before["cohort_retention"]) == [
        (january, 0, 2, 1, 0.5),
        (february, 0, 1, 1, 1.0),
    ]

    # Each input gets a new row below its high-water mark. The refresh must skip both rows.
    late_event = (3, "2024-01-10", "feature_used", None, "2024-03-02")
    next_events = make_events_df(spark, late_event, (7, "2024-01-06"))
    inputs = next_events, make_updates_df(
        delete_row, (0, 1, parse_timestamp("2024-01-02"), True)
    )
    with stopping_at(dashboard, "publish"):
        job.refresh(*inputs)
    assert job.taken_in["received_through"] == "2024-02-05 00:00:00"
    after = job.refresh(*inputs)
    assert rows(after["cohort_retention"]) == [(january, 0, 2, 2, 1.0)]
    assert rows(after["monthly_active_users"]) == [(january, 2), (february, 1)]
    assert set(rows(after["dropoff_funnel"], "segment")) == {
        ("All Users",),
        ("Social",),
    }
    assert list(job.taken_in.values()) == ["2024-03-02 00:00:00", 2, None]

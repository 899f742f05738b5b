"""Tests for streaming jobs across micro-batch boundaries, failures and restarts."""

from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from staylens.sources import tables
from staylens.sources.deliveries import split_by_arrival
from staylens.streaming.ingest import EventIngest
from staylens.streaming.job import read_event_stream
from staylens.streaming.lifecycle import (
    InactivityAlerts,
    OnboardingNudges,
    UserMilestones,
)
from staylens.streaming.metrics import CohortRetention, DailyActiveUsers, MonthlyChurn
from staylens.streaming.sessions import Sessions
from tests.support import (
    assert_matches_sql,
    parse_timestamp,
    parse_date,
    make_events_df,
    rows,
    stopping_at,
)

JOBS = {
    "stream_event_ingest": EventIngest,
    "stream_daily_active_users": DailyActiveUsers,
    "stream_monthly_churn": MonthlyChurn,
    "stream_cohort_retention": CohortRetention,
    "stream_user_milestones": UserMilestones,
    "stream_onboarding_nudges": OnboardingNudges,
    "stream_inactivity_alerts": InactivityAlerts,
    "stream_sessions": Sessions,
}


@pytest.fixture
def inbox(tmp_path) -> str:
    return str(tmp_path / "inbox")


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "job")


@pytest.fixture
def deliver(spark, inbox):
    """Return a helper that appends one batch of events to the inbox and runs a job on it."""

    def write_and_process(job, *events):
        make_events_df(spark, *events).write.parquet(inbox, "append")
        job.catch_up(inbox)

    return write_and_process


def make_received_event(received_at, user_id, event_time, event_type="feature_used"):
    return (user_id, event_time, event_type, None, received_at)


def count_event_scans(job, inbox: str, *events) -> float:
    """Process the events as one micro-batch and return how many times the job scans them."""
    make_events_df(job.spark, *events).write.parquet(inbox, "append")
    (query,) = job.start(read_event_stream(job.spark, inbox), availableNow=True)
    query.awaitTermination()
    return sum(progress.numInputRows for progress in query.recentProgress) / len(events)


@pytest.mark.parametrize("name", JOBS)
def test_job_recovers_from_failures_before_and_after_final_write(
    spark, messy_dir, inbox, folder, name
):
    def create_job():
        job_cls = JOBS[name]
        return job_cls(
            tables.users(spark, messy_dir) if job_cls is CohortRetention else spark,
            folder,
        )

    first_df, second_df, *remaining_dfs = split_by_arrival(
        tables.read_received_events(spark, messy_dir), "received_at", 3
    )
    first_df.write.parquet(inbox, "append")
    job = create_job()
    original_store = job.store

    def store_then_fail(batch_df, batch_id):
        original_store(batch_df, batch_id)
        raise OSError("simulated stop")

    with mock.patch.object(job, "store", store_then_fail), pytest.raises(
        StreamingQueryException
    ):
        job.catch_up(inbox)

    second_df.write.parquet(inbox, "append")
    job = create_job()
    with stopping_at(job.table, "write"):
        job.catch_up(inbox)

    for events_df in remaining_dfs:
        events_df.write.parquet(inbox, "append")
    job = create_job()
    job.catch_up(inbox)
    assert_matches_sql(job.result(), name, messy_dir)


@pytest.mark.parametrize(
    "name", ["stream_daily_active_users", "stream_user_milestones"]
)
def test_job_processes_live_events_after_backfill(
    spark, messy_dir, inbox, folder, settings, name
):
    history_df, live_df = split_by_arrival(
        tables.read_received_events(spark, messy_dir), "received_at", 2
    )
    settings({"spark.sql.shuffle.partitions": "500"})
    job = JOBS[name](spark, folder)
    with mock.patch.object(
        spark.conf, "set", side_effect=AssertionError("session changed")
    ):
        job.replay(history_df, steps=2)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "500"
    live_df.write.parquet(inbox)
    job.catch_up(inbox)
    assert_matches_sql(job.result(), name, messy_dir)


def test_job_rejects_mismatched_or_missing_checkpoint(spark, folder, deliver):
    job = UserMilestones(spark, folder)
    other_job = UserMilestones(spark, f"{folder}-other")
    deliver(job, (1, "2024-06-01"))
    job.table, other_job.table = other_job.table, job.table
    with pytest.raises(StreamingQueryException, match="does not belong to its tables"):
        deliver(job, (1, "2024-06-02"))
    with pytest.raises(FileNotFoundError, match="Missing checkpoint"):
        deliver(other_job, (1, "2024-06-03"))


def test_ingest_drops_late_duplicates_and_records_quarantine_reasons(
    spark, folder, deliver
):
    job = EventIngest(spark, folder)
    deliver(
        job, make_received_event("2024-06-01", 1, "2024-06-01"), (None, None), (1, None)
    )
    deliver(
        job, make_received_event("2027-01-01", 1, "2024-06-01"), (1, "2027-01-01", None)
    )
    assert rows(job.clean.read(), "user_id", "received_at") == [
        (1, parse_timestamp("2024-06-01"))
    ]
    reasons = [reason for (reason,) in rows(job.quarantined(), "reason")]
    assert reasons == ["null_event_time", "null_event_type", "null_user_id"]


def test_ingest_collects_batch_dates_without_extra_scan(spark, inbox, folder):
    job = EventIngest(spark, folder)
    events = [(user_id, "2024-06-01") for user_id in (1, 2, None)]
    # One scan each for the quarantine and clean tables, plus one for the deduplication key filter once history exists.
    assert [count_event_scans(job, inbox, *events) for _ in range(2)] == [2, 3]
    assert rows(job.result()) == [(parse_date("2024-06-01"), "feature_used", 2, 2)]


def test_ingest_handles_empty_and_invalid_batches_and_duplicates_on_edge_case_dates(
    spark, folder, deliver
):
    job = EventIngest(spark, folder)
    event_times = [
        "1500-03-01",
        "1969-12-31 23:59:59.999999",
        "2024-09-08 00:30",
        "9999-12-31",
    ]
    duplicate_events = [
        make_received_event("2024-10-01", 1, ts) for ts in event_times
    ] * 2
    deliver(job)
    deliver(job, (None, "2024-06-01"), (None, "2024-06-01"), (1, None))
    for _ in range(2):
        deliver(job, *duplicate_events)
    assert rows(job.clean.read(), "event_time", "batch") == [
        (parse_timestamp(ts), 2) for ts in event_times
    ]
    assert rows(job.quarantined(), "reason") == [
        ("null_event_time",),
        *[("null_user_id",)] * 2,
    ]


def test_ingest_is_exactly_once_after_failure_between_table_writes(
    spark, inbox, folder, deliver
):
    job = EventIngest(spark, folder)
    with stopping_at(job.clean, "add"):
        deliver(job, (1, "2024-06-01"), (None, "2024-06-01"))
    assert rows(job.quarantined()) == []
    job.catch_up(inbox)
    assert rows(job.clean.read(), "user_id") == [(1,)]
    assert rows(job.quarantined(), "user_id") == [(None,)]


def test_future_dated_event_does_not_cause_on_time_events_to_be_dropped(
    spark, folder, deliver
):
    job = DailyActiveUsers(spark, folder)
    now = "2024-06-10 23:00"
    deliver(
        job,
        (1, "1969-12-31"),
        (1, "2024-06-07 01:00"),
        make_received_event(now, 2, "2024-06-13 23:00"),
    )
    deliver(
        job,
        *[make_received_event(now, user_id, "2024-06-07 23:00") for user_id in (1, 3)],
    )
    deliver(
        job,
        make_received_event(now, 3, "2024-06-07 23:30"),
        make_received_event(now, 4, "2024-06-07 22:59:59"),
    )
    assert rows(job.result()) == [
        (parse_date("1969-12-31"), 1),
        (parse_date("2024-06-07"), 2),
        (parse_date("2024-06-13"), 1),
    ]
    assert rows(job.not_on_time(), "user_id") == [(4,)]


def test_dau_query_uses_no_stateful_operators(spark, inbox, folder):
    make_events_df(
        spark, *[(user_id, "2024-06-01") for user_id in range(50)]
    ).write.parquet(inbox)
    job = DailyActiveUsers(spark, folder)
    queries = job.start(read_event_stream(spark, inbox), processingTime="0 seconds")
    try:
        queries[0].processAllAvailable()
        make_events_df(spark, (1, "2024-07-01")).write.parquet(inbox, "append")
        queries[0].processAllAvailable()
        assert not queries[0].lastProgress.stateOperators
    finally:
        for query in queries:
            query.stop()
    assert rows(job.result()) == [
        (parse_date("2024-06-01"), 50),
        (parse_date("2024-07-01"), 1),
    ]


def test_dau_is_exact_with_out_of_order_files(spark, folder, deliver):
    job = DailyActiveUsers(spark, folder)
    deliver(job, (1, "2024-06-01"), (1, "2024-06-20"))
    deliver(job, (1, "2024-06-01"), (2, "2024-06-01"))
    assert rows(job.result()) == [
        (parse_date("2024-06-01"), 2),
        (parse_date("2024-06-20"), 1),
    ]


def test_out_of_order_signup_triggers_one_nudge(spark, folder, deliver):
    job = OnboardingNudges(spark, folder)
    deliver(job, (1, "2024-06-02", "signup"), (None, "2024-06-20"))
    deliver(job, (1, "2024-06-01", "signup"), (2, "2024-06-01", "signup"))
    nudges = rows(job.result(), "user_id", "nudge_at")
    assert nudges == [
        (1, parse_timestamp("2024-06-03")),
        (2, parse_timestamp("2024-06-02")),
    ]


def test_incomplete_onboarding_triggers_one_nudge_only_after_deadline(
    spark, folder, deliver
):
    job = OnboardingNudges(spark, folder)
    signups = [
        make_received_event("2024-06-01", user_id, None, "signup") for user_id in (1, 2)
    ]
    deliver(job, *signups, make_received_event("2024-06-02", None, None, None))
    assert rows(job.result()) == []
    deliver(
        job,
        make_received_event("2024-06-02", 2, None, "onboarding_completed"),
        make_received_event("2024-06-02 00:00:00.000001", None, None, None),
    )
    expected_nudges = [
        (1, parse_timestamp("2024-06-01"), parse_timestamp("2024-06-02"))
    ]
    assert rows(job.result()) == expected_nudges
    deliver(
        job,
        *[
            (1, "2024-06-05", event_type)
            for event_type in ("signup", "onboarding_completed")
        ],
    )
    assert rows(job.result()) == expected_nudges


def test_inactivity_alerts_are_raised_retracted_by_late_events_and_closed(
    spark, folder, deliver
):
    job = InactivityAlerts(spark, folder)
    deliver(job, (1, "2024-01-01"), (2, "2024-01-01"), (None, "2024-02-14", None))
    assert rows(job.result()) == []
    deliver(job, (None, "2024-02-15", None))
    alert_dates = (parse_date("2024-01-01"), parse_date("2024-02-15"))
    assert rows(job.result()) == [(1, *alert_dates, None), (2, *alert_dates, None)]
    deliver(job, make_received_event("2024-02-16", 1, "2024-02-15"), (2, "2024-02-16"))
    assert rows(job.result()) == [(2, *alert_dates, parse_date("2024-02-16"))]


def test_late_event_merges_sessions_and_expired_sessions_close(spark, folder, deliver):
    job = Sessions(spark, folder)
    deliver(job, (1, "2024-06-01 23:30"), (1, "2024-06-02 00:30"), (2, "2024-06-05"))
    deliver(job, (1, "2024-06-05", "churned"))
    assert job.sessions().count() == 3
    deliver(job, make_received_event("2024-06-05", 1, "2024-06-02"), (2, "2024-06-08"))
    assert rows(job.sessions()) == [
        (
            1,
            parse_timestamp("2024-06-01 23:30"),
            parse_timestamp("2024-06-02 00:30"),
            True,
        ),
        (2, parse_timestamp("2024-06-05"), parse_timestamp("2024-06-05"), False),
        (2, parse_timestamp("2024-06-08"), parse_timestamp("2024-06-08"), False),
    ]


def test_sessions_job_scans_each_batch_once(spark, inbox, folder):
    job = Sessions(spark, folder)
    assert [
        count_event_scans(job, inbox, (1, ts)) for ts in ("2024-06-01", "2024-07-01")
    ] == [1, 1]
    assert rows(job.sessions(), "started_at", "is_closed") == [
        (parse_timestamp("2024-06-01"), True),
        (parse_timestamp("2024-07-01"), False),
    ]


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_sessions_close_only_on_arrival_of_valid_on_time_events(
    spark, folder, deliver, settings, adaptive
):
    settings({"spark.sql.adaptive.enabled": adaptive})
    job = Sessions(spark, folder)
    session_start = "2024-09-04"
    close_cutoff = "2024-09-08 00:30:00"
    deliver(job)
    deliver(job, (1, session_start), (1, session_start), (2, close_cutoff))
    late_events = [
        make_received_event("2025-01-01", 3, ts) for ts in (session_start, None)
    ]
    deliver(job, *late_events, (None, "2025-01-01"), (3, "2025-01-01", None))
    deliver(job)
    assert rows(job.sessions(), "user_id", "is_closed") == [(1, False), (2, False)]
    deliver(job, make_received_event(f"{close_cutoff}.000001", 2, close_cutoff))
    assert rows(job.sessions()) == [
        (1, parse_timestamp(session_start), parse_timestamp(session_start), True),
        (2, parse_timestamp(close_cutoff), parse_timestamp(close_cutoff), False),
    ]

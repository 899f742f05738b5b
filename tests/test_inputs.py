"""Test input schema validation, column mapping and type casting."""

import pytest
from pyspark.sql import functions as F

from staylens import Vocabulary
from staylens.operators import activity, cohorts, quality
from staylens.sources import schemas, tables
from staylens.sources.deliveries import split_by_arrival
from tests.support import parse_date, make_events_df, rows, table, make_users_df

SOURCE_COLUMN_MAPPING = {
    "user_id": "visitor.id",
    "event_time": "seen on",
    "event_type": "action",
}


@pytest.fixture
def shop_log(spark):
    schema = {"visitor.id": "int", "seen on": "date", "action": "string"}
    visits = [
        (1, parse_date("2024-09-08"), "click"),
        (2, parse_date("2024-09-08"), "error"),
    ]
    return table(spark, schema, visits)


def test_enforce_schema_maps_columns_and_widens_types(shop_log):
    events = schemas.enforce_schema(
        shop_log, schemas.MINIMAL_EVENTS, "shop log", SOURCE_COLUMN_MAPPING
    )
    assert schemas.MINIMAL_EVENTS.items() <= dict(events.dtypes).items()
    dau_df = activity.daily_active_users(events, Vocabulary(engagement=["click"]))
    assert rows(dau_df) == [(parse_date("2024-09-08"), 1)]


def test_enforce_schema_rejects_missing_mapped_column(shop_log):
    column_mapping = {**SOURCE_COLUMN_MAPPING, "event_time": "when"}
    with pytest.raises(schemas.SchemaError, match="shop log: column when is missing"):
        schemas.enforce_schema(
            shop_log, schemas.MINIMAL_EVENTS, "shop log", column_mapping
        )


def test_quality_audit_rejects_wrong_column_type(spark):
    users = make_users_df(spark).withColumn("signup_date", F.lit("yesterday"))
    with pytest.raises(schemas.SchemaError, match="signup_date is string, not date"):
        quality.input_quality_audit(users, make_events_df(spark))


def test_reports_can_be_segmented_by_extra_user_columns(spark, tmp_path):
    users = make_users_df(spark, (1, "2024-01-01"), (2, "2024-01-01"))
    users.withColumn("is_staff", users.user_id == 1).write.parquet(
        f"{tmp_path}/app_users.parquet"
    )
    events = make_events_df(spark, (1, "2024-02-01"))
    retention_df = cohorts.segment_retention(
        tables.users(spark, str(tmp_path)), events, ["is_staff"]
    )
    assert rows(retention_df) == [(True, parse_date("2024-01-01"), 1, 1, 1, 1.0)]


def test_split_by_arrival_preserves_rows_and_balances_batches_despite_outliers(spark):
    arrivals = [(value,) for value in (-(2**63), *range(298), 2**63 - 1)]
    batches = [
        rows(batch)
        for batch in split_by_arrival(table(spark, {"id": "bigint"}, arrivals), "id", 3)
    ]
    assert [row for batch in batches for row in batch] == arrivals
    assert [len(batch) for batch in batches] == pytest.approx([100] * 3, abs=10)

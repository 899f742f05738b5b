"""Test helpers for building small inputs and comparing results."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime
from unittest import mock

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from staylens.queries import sql
from staylens.sources import schemas
from tests.messy_data import SCHEMAS, to_arrow_table

_SQL_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def parse_timestamp(text: str | None) -> datetime | None:
    return text and datetime.fromisoformat(text)


def parse_date(text: str | None) -> date | None:
    return text and date.fromisoformat(text)


def table(
    spark: SparkSession, schema: schemas.Schema, records: list[tuple]
) -> DataFrame:
    return spark.createDataFrame(
        to_arrow_table(schema, records), schemas.to_ddl(schema)
    )


def make_user_row(
    user_id, signup, channel="Social", plan="Free", country="Chile"
) -> tuple:
    return (
        user_id,
        parse_date(signup),
        signup and parse_date(signup).replace(day=1),
        channel,
        plan,
        country,
    )


def make_event_row(
    user_id, ts, event_type="feature_used", feature="board", received_at=None
) -> tuple:
    return (
        user_id,
        parse_timestamp(ts),
        event_type,
        feature,
        parse_timestamp(received_at or ts or "2024-01-01"),
    )


def make_users_df(spark: SparkSession, *records: tuple) -> DataFrame:
    return table(spark, schemas.USERS, [make_user_row(*record) for record in records])


def make_events_df(spark: SparkSession, *records: tuple) -> DataFrame:
    return table(
        spark, schemas.RECEIVED_EVENTS, [make_event_row(*record) for record in records]
    )


@contextmanager
def stopping_at(owner: object, method: str) -> Iterator[None]:
    """Patch a method to raise when called, and assert that the block fails with that error."""
    failure_patch = mock.patch.object(
        owner, method, side_effect=OSError("simulated stop")
    )
    with failure_patch, pytest.raises(Exception, match="simulated stop"):
        yield


def _sort_rows(records) -> list[tuple]:
    def sort_key(record: tuple) -> list:
        return [
            (value is not None, value)
            for value in record
            if not isinstance(value, float)
        ]

    return sorted(map(tuple, records), key=sort_key)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame, or the given columns, as sorted tuples with nulls first."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with views for the input tables and `engaged`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    connection.execute(f"CREATE VIEW engaged AS {sql.statement('engaged')}")
    return connection


def assert_same_rows(actual, expected) -> None:
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = [
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            ]
            assert list(actual_row) == approx_row
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that `df` has the same columns, types and rows as the SQL query `query_name`."""
    connection = connect_duckdb(data_dir)
    expected = connection.sql(sql.statement(query_name))
    expected_types = [
        _SQL_TYPES.get(sql_type, sql_type)
        for sql_type in map(str.lower, map(str, expected.types))
    ]
    assert df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(df.collect(), expected.fetchall())

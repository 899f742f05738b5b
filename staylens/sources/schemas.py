"""Input schema definitions and validation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Schema = Mapping[str, str]

USERS: Schema = {
    "user_id": "bigint",
    "signup_date": "date",
    "signup_month": "date",
    "channel": "string",
    "plan": "string",
    "country": "string",
}
MINIMAL_EVENTS: Schema = {
    "user_id": "bigint",
    "event_time": "timestamp_ntz",
    "event_type": "string",
}
EVENTS: Schema = {**MINIMAL_EVENTS, "feature": "string"}
RECEIVED_EVENTS: Schema = {**EVENTS, "received_at": "timestamp_ntz"}
USER_UPDATES: Schema = {
    "update_id": "bigint",
    "user_id": "bigint",
    "changed_at": "timestamp_ntz",
    "is_deleted": "boolean",
    "signup_date": "date",
    "channel": "string",
    "plan": "string",
    "country": "string",
}
CSV_LINES: Schema = {"file_id": "bigint", "line_no": "bigint", "line_text": "string"}
FUNNEL_STAGES: Schema = {
    "funnel_name": "string",
    "stage_order": "int",
    "event_type": "string",
    "feature": "string",
}

# Source types accepted for each declared type. Zoned timestamps use the session time zone.
_COMPATIBLE_TYPES = {
    "bigint": {"tinyint", "smallint", "int"},
    "int": {"tinyint", "smallint"},
    "date": {"timestamp", "timestamp_ntz"},
    "timestamp_ntz": {"timestamp", "date"},
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has an incompatible type."""


def drop_columns(schema: Schema, *columns: str) -> Schema:
    """Return a copy of `schema` without the given columns."""
    return {
        name: data_type for name, data_type in schema.items() if name not in columns
    }


def to_ddl(schema: Schema) -> str:
    """Convert `schema` to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from any query plan."""
    null_columns = [
        F.lit(None).cast(data_type).alias(name) for name, data_type in schema.items()
    ]
    return spark.range(0).select(null_columns).filter(F.lit(False))


def enforce_schema(
    df: DataFrame,
    schema: Schema,
    table_name: str,
    source_columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Cast columns to their declared types, or raise SchemaError listing all violations.

    `source_columns` maps schema column names to input column names where they differ.
    Extra columns are preserved so reports can use them as dimensions.
    """
    actual_types = dict(df.dtypes)
    errors, casts = [], {}
    for column, expected_type in schema.items():
        source = (source_columns or {}).get(column, column)
        if source not in actual_types:
            errors.append(f"column {source} is missing")
        elif actual_types[source] != expected_type and actual_types[
            source
        ] not in _COMPATIBLE_TYPES.get(expected_type, ()):
            errors.append(
                f"column {source} is {actual_types[source]}, not {expected_type}"
            )
        elif (source, actual_types[source]) != (column, expected_type):
            casts[column] = F.col(f"`{source}`").cast(expected_type)
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    return df.withColumns(casts) if casts else df

"""Parse the numbered lines of CSV exports into typed user and event records.

Column positions come from each file's header. Every other non-empty line produces one row, whose
`status` is `ok` or the first validation error:

- bad_header: the header is missing or does not list each required column exactly once
- bad_shape: quoting is malformed, or the field count differs from the header's
- bad_id, bad_date, bad_time: a value does not match the exact format or is out of range
- repeated_id: a valid user line duplicates the ID of an earlier valid line
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.csv_text import field_text, split_fields, strict_cast
from staylens.functions.dates import month_start
from staylens.sources import schemas
from staylens.sources.lookup import Lookup

STATUS_OK = "ok"
POSITION_COLUMNS = ("file_id", "line_no")


def _parse_headers(lines: DataFrame, schema: schemas.Schema) -> DataFrame:
    """Return the field count (`width`) and required column positions of each valid file header."""
    column_names = F.transform(split_fields(F.col("line_text")), field_text)
    headers = lines.filter(F.col("line_no") == 1).select(
        "file_id", column_names.alias("names")
    )
    matched_columns = F.sort_array(F.filter("names", lambda name: name.isin(*schema)))
    return headers.filter(matched_columns == F.lit(sorted(schema))).select(
        "file_id",
        F.size("names").alias("width"),
        *[
            F.array_position("names", name).cast("int").alias(f"{name}_place")
            for name in schema
        ],
    )


def _parse_typed_columns(lines: DataFrame, schema: schemas.Schema) -> DataFrame:
    """Parse each required column into raw `<name>_text` and typed `<name>` (null if invalid)."""
    data_lines = lines.filter((F.col("line_no") != 1) & (F.col("line_text") != ""))
    return (
        Lookup(_parse_headers(lines, schema))
        .join_to(data_lines, ["file_id"])
        .withColumn("fields", split_fields(F.col("line_text")))
        .withColumns(
            {name: F.try_element_at("fields", f"{name}_place") for name in schema}
        )
        .withColumns({f"{name}_text": field_text(F.col(name)) for name in schema})
        .withColumns(
            {name: strict_cast(F.col(f"{name}_text"), schema[name]) for name in schema}
        )
    )


def _is_invalid(name: str) -> Column:
    return F.col(f"{name}_text").isNotNull() & F.col(name).isNull()


def _structural_error_reason() -> Column:
    is_malformed = F.col("fields").isNull() | (F.size("fields") != F.col("width"))
    return F.when(F.col("width").isNull(), "bad_header").when(is_malformed, "bad_shape")


def _select_output_columns(df: DataFrame, schema: schemas.Schema) -> DataFrame:
    """Select typed values for accepted rows and the raw line text for rejected rows."""
    is_ok = F.col("status") == STATUS_OK
    value_columns = [F.when(is_ok, F.col(name)).alias(name) for name in schema]
    rejected_text = F.when(~is_ok, F.col("line_text")).alias("line_text")
    return df.select(*POSITION_COLUMNS, "status", *value_columns, rejected_text)


def parse_users(lines: DataFrame) -> DataFrame:
    """Parse and validate user lines, accepting only the first valid line for each user ID."""
    error_reason = (
        _structural_error_reason()
        .when(F.col("user_id").isNull(), "bad_id")
        .when(_is_invalid("signup_date") | _is_invalid("signup_month"), "bad_date")
    )
    validated_df = _parse_typed_columns(lines, schemas.USERS).withColumn(
        "fault", error_reason
    )
    # Join first occurrences back on their unique position so duplicate IDs cannot skew the join.
    first_occurrences = (
        validated_df.groupBy(F.when(F.col("fault").isNull(), F.col("user_id")))
        .agg(F.min(F.struct(*POSITION_COLUMNS)).alias("first"))
        .select("first.*", F.lit(STATUS_OK).alias("verdict"))
    )
    flagged_df = validated_df.join(first_occurrences, list(POSITION_COLUMNS), "left")
    status = F.coalesce("fault", "verdict", F.lit("repeated_id"))
    return _select_output_columns(
        flagged_df.withColumn("status", status), schemas.USERS
    )


def parse_events(lines: DataFrame) -> DataFrame:
    """Parse and validate event lines, adding date and month. Allow empty values and duplicates."""
    status = (
        _structural_error_reason()
        .when(_is_invalid("user_id"), "bad_id")
        .when(_is_invalid("event_time"), "bad_time")
        .otherwise(STATUS_OK)
    )
    events = _select_output_columns(
        _parse_typed_columns(lines, schemas.EVENTS).withColumn("status", status),
        schemas.EVENTS,
    )
    return events.withColumns(
        {
            "event_date": F.to_date("event_time"),
            "activity_month": month_start("event_time"),
        }
    )

"""Filter and split an event log or change feed by arrival order."""

import operator
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.dates import timestamp_ntz_literal


def filter_received_between(
    events: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Return rows received between `start` and `end`, inclusive. None leaves that side unbounded.

    Spark cannot skip Parquet row groups on a TIMESTAMP_NTZ predicate. If the log is partitioned by
    `received_date` (the date of `received_at`), filtering on it enables partition pruning.
    """
    for bound, compare in ((start, operator.ge), (end, operator.le)):
        if bound is None:
            continue
        events = events.filter(
            compare(F.col("received_at"), timestamp_ntz_literal(bound))
        )
        if "received_date" in events.columns:
            events = events.filter(
                compare(F.col("received_date"), F.to_date(timestamp_ntz_literal(bound)))
            )
    return events


def compute_range_bounds(df: DataFrame, arrival_column: str, num_ranges: int) -> list:
    """Return upper bounds of up to `num_ranges` similarly sized buckets of an integer or time column."""
    probabilities = [i / num_ranges for i in range(1, num_ranges + 1)]
    quantiles, max_value = df.agg(
        F.percentile_approx(arrival_column, probabilities, 100), F.max(arrival_column)
    ).first()
    return [] if max_value is None else sorted({*quantiles[:-1], max_value})


def split_by_arrival(
    df: DataFrame, arrival_column: str, num_batches: int
) -> list[DataFrame]:
    """Split `df` into up to `num_batches` batches ordered by the non-null `arrival_column`."""

    def to_literal(value: datetime | int) -> Column:
        return (
            timestamp_ntz_literal(value)
            if isinstance(value, datetime)
            else F.lit(value)
        )

    batches, remaining_df = [], df
    for upper_bound in map(
        to_literal, compute_range_bounds(df, arrival_column, num_batches)
    ):
        batches.append(remaining_df.filter(F.col(arrival_column) <= upper_bound))
        remaining_df = df.filter(F.col(arrival_column) > upper_bound)
    return batches

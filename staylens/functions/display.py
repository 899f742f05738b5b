"""Number formatting for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_count(value: Column) -> Column:
    """Format a value as an integer with thousands separators, such as 2,500."""
    return F.format_number(value, 0)


def as_percent(rate: Column) -> Column:
    """Format a rate as a percentage with one decimal place, using half-even rounding."""
    return F.concat(
        F.call_function("format_number", rate * 100, F.lit("0.0")), F.lit("%")
    )

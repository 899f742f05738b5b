"""Bitmasks of the active days in a month: bit 0 is the 1st, bit 30 the 31st.

Masks combine with a bitwise OR, so Spark partially aggregates them map-side. Exact day-level
metrics then shuffle one row per user and month, regardless of the number of events or active days.
The expressions below expect the columns `activity_month` and `day_mask`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_DAYS_IN_MONTH = 31


def bit_mask(position: Column) -> Column:
    """Return a 64-bit integer with only the bit at `position` set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), position)


def day_mask_agg(day: Column | str) -> Column:
    """Aggregate the non-null dates of one month into a bitmask, or 0 if there are none."""
    return F.coalesce(F.bit_or(bit_mask(F.dayofmonth(day) - 1)), F.lit(0)).cast("int")


def _mask_before(day: Column) -> Column:
    elapsed_days = F.datediff(day, "activity_month")
    return (
        bit_mask(F.least(F.greatest(elapsed_days, F.lit(0)), F.lit(MAX_DAYS_IN_MONTH)))
        - 1
    )


def truncate_mask(end_date: Column, mask_col: str = "day_mask") -> Column:
    """Clear the bits for days after `end_date`."""
    return F.col(mask_col).bitwiseAND(_mask_before(F.date_add(end_date, 1)))


def count_active_days(start_date: Column, end_date: Column) -> Column:
    """Count the row's active days from `start_date` to `end_date` inclusive."""
    return F.bit_count(
        truncate_mask(end_date).bitwiseAND(F.bitwise_not(_mask_before(start_date)))
    )


def first_day_in_mask(mask: Column) -> Column:
    """Return the earliest date of `activity_month` set in `mask`, or null if the mask is empty."""
    below_lowest_bit = mask.bitwiseAND(-mask) - 1
    return F.when(
        mask != 0, F.date_add("activity_month", F.bit_count(below_lowest_bit))
    )


def last_day_in_mask(mask: Column) -> Column:
    """Return the latest date of `activity_month` set in `mask`, or null if the mask is empty."""
    return F.when(mask != 0, F.date_add("activity_month", F.length(F.bin(mask)) - 1))

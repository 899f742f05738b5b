"""Predicates and aggregates over the `event_type` column."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_event_type(*types: str) -> Column:
    """Check whether `event_type` exactly matches one of `types`."""
    return F.col("event_type").isin(*types)


def as_flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def has_event_type(*types: str) -> Column:
    """Return 1 if any event in the group matches one of `types`, else 0."""
    return F.max(as_flag(is_event_type(*types)))


def min_event_time(*types: str, clock: str = "event_time") -> Column:
    """Return the group's earliest timestamp among events matching `types`, or null if none."""
    return F.min(F.when(is_event_type(*types), F.col(clock)))


def max_event_time(*types: str, clock: str = "event_time") -> Column:
    """Return the group's latest timestamp among events matching `types`, or null if none."""
    return F.max(F.when(is_event_type(*types), F.col(clock)))


def encode_event_type(types: tuple[str, ...]) -> Column:
    """Encode `event_type` as its 1-based index in `types`, a compact key that sorts in list order."""
    return F.array_position(F.lit(list(types)), F.col("event_type")).cast("int")


def decode_event_type(types: tuple[str, ...], index: Column) -> Column:
    """Decode an index from `encode_event_type`, returning null for a null index."""
    return F.try_element_at(F.lit(list(types)), index)

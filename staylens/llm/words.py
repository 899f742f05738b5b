"""Spark expressions for tokenizing text into lowercase runs of letters, marks and digits."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_words(text: Column | str) -> Column:
    """Split text into lowercase words, preserving order. Null text yields an empty array."""
    lowercased = F.lower(F.coalesce(text, F.lit("")))
    return F.array_remove(F.split(lowercased, r"[^\p{L}\p{M}\p{N}]+"), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it per array element."""
    return F.transform(F.array(value), body)[0]

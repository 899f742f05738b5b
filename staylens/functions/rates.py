"""Deterministic ratios and means, unaffected by floating-point rounding or summation order."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PLACES = 4
_BASIS_POINTS = 10**DECIMAL_PLACES
_COUNT_TYPE = "decimal(20,0)"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two counts as decimals, rounding HALF_UP to four places; null on division by zero."""
    fraction = F.try_divide(
        _to_column(numerator).cast(_COUNT_TYPE),
        _to_column(denominator).cast(_COUNT_TYPE),
    )
    return F.round(fraction, DECIMAL_PLACES).cast("double")


def mean_rate(rate: Column | str, rounded: bool = True) -> Column:
    """Aggregate four-decimal rates into an unweighted mean, summing exactly in basis points."""
    total_bps = F.sum(F.round(_to_column(rate) * _BASIS_POINTS).cast("long"))
    denominator = F.count(rate) * _BASIS_POINTS
    return (
        ratio(total_bps, denominator)
        if rounded
        else F.try_divide(total_bps, denominator)
    )


def zero_if_null(count: Column | str) -> Column:
    """Replace a null count, such as one from an outer join or an empty sum, with 0."""
    return F.coalesce(count, F.lit(0))


def wilson_interval(
    successes: Column, trials: Column, z: float = 1.96
) -> tuple[Column, Column]:
    """Return the Wilson score bounds for `successes / trials`, without continuity correction."""
    centre = successes + z * z / 2
    margin = z * F.sqrt(successes * (1 - F.try_divide(successes, trials)) + z * z / 4)
    denominator = trials + z * z
    return (centre - margin) / denominator, (centre + margin) / denominator


def lookup_by_label(
    label: Column | str, mapping: Mapping[str, float], default: float = 0.0
) -> Column:
    """Look up a label in a small constant mapping, falling back to `default`."""
    result = F.lit(default)
    for key, value in mapping.items():
        result = F.when(_to_column(label) == key, value).otherwise(result)
    return result

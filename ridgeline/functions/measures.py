"""Small numeric conversions shared by the aggregate jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tenths_celsius_to_fahrenheit(c: str | Column, digits: int | None = 2) -> Column:
    """Tenths of a degree Celsius to degrees Fahrenheit, rounded half up to ``digits`` decimals if given."""
    t = (F.col(c) if isinstance(c, str) else c).cast("double")
    fahrenheit = t * 0.1 * 9.0 / 5.0 + 32.0
    return fahrenheit if digits is None else F.round(fahrenheit, digits)


def round_half_up_ratio(numerator: Column, denominator: Column, digits: int = 2) -> Column:
    """numerator / denominator rounded half up (away from zero) to ``digits`` decimals.

    Computed in integer arithmetic so the result does not depend on binary
    floating point: with s = sum and c = count, floor((2·10^d·|s| + c) / 2c) / 10^d.
    Null when the denominator is 0 or null.
    """
    scale = 10**digits
    s = numerator.cast("long")
    c = denominator.cast("long")
    magnitude = F.call_function("div", F.abs(s) * (2 * scale) + c, c * 2)
    value = F.signum(s) * magnitude / F.lit(float(scale))
    return F.when(c > 0, value.cast("double"))

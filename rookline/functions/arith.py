"""Exact decimal rounding of ratios of integers.

Reported rates and means are rounded half away from zero from the exact
ratio. Spark's decimal division stops at a fixed scale and ``avg`` works
in floating point, either of which could round twice; integer arithmetic
does not:

    round(n / d, p) = sign(n) * ((2 * 10**p * |n| + d) div (2 * d)) / 10**p
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str | int) -> Column:
    if isinstance(x, str):
        return F.col(x)
    if isinstance(x, int):
        return F.lit(x)
    return x


def rounded_ratio(num: Column | str, den: Column | str | int, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, as DOUBLE.

    ``num`` and ``den`` are integer expressions; NULL when ``den`` is 0 or NULL.
    """
    n = _c(num).cast("long")
    d = _c(den).cast("long")
    scale = 10 ** places
    q = F.call_function("div", F.lit(2 * scale) * F.abs(n) + d, F.lit(2) * d)
    return F.when(d > 0, (F.signum(n) * q / F.lit(scale)).cast("double"))


def rounded_mean(values: Column | str, places: int) -> Column:
    """Aggregate: the exact mean of the non-NULL values, rounded as above."""
    v = _c(values).cast("long")
    return rounded_ratio(F.sum(v), F.count(v), places)


def share_of(part: Column | str, total: Column | str | int, places: int = 4) -> Column:
    return rounded_ratio(part, total, places)

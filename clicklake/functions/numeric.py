"""Exact money and ratio arithmetic.

Doubles round differently from engine to engine (1.005 is 1.00499... in binary),
so every rounded figure here is computed in decimal arithmetic, where Spark's
``round`` is half-up, and only the final value is turned into a double.
A zero denominator gives null instead of an error, which also keeps the
expressions safe under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicklake.schemas import MONEY

_COUNT = "decimal(20,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str, dtype=MONEY) -> Column:
    """A double amount as a 2-place decimal; a value that does not fit becomes null."""
    return _col(c).try_cast(dtype)


def half_up_ratio(num: Column | str, den: Column | str, places: int) -> Column:
    """``num / den`` rounded half-up to ``places`` decimals, as a decimal; null when ``den`` is 0."""
    n = _col(num).cast(_COUNT)
    d = _col(den).cast(_COUNT)
    return F.when(d != 0, F.round(n / d, places))


def percent_rate(num: Column | str, den: Column | str) -> Column:
    """``100 * num / den`` rounded half-up to 2 places, as a double; null when ``den`` is 0."""
    n = _col(num).cast(_COUNT)
    d = _col(den).cast(_COUNT)
    return F.when(d != 0, F.round(n * F.lit(100) / d, 2)).cast("double")


def mean_as_double(total: Column | str, count: Column | str) -> Column:
    """An unrounded mean ``double(total) / count``; null when ``count`` is 0."""
    c = _col(count)
    return F.when(c != 0, _col(total).cast("double") / c.cast("double"))


def rounded_mean(total: Column | str, count: Column | str, places: int = 2) -> Column:
    """``total / count`` rounded half-up to ``places`` decimals, as a decimal; null when ``count`` is 0.

    ``total`` is a decimal (or integer) sum, so the division and rounding are exact.
    """
    t = _col(total)
    c = _col(count).cast(_COUNT)
    return F.when(c != 0, F.round(t / c, places))

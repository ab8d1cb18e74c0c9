"""Rounding rules shared by the summary and the report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def decimal_number(c: Column) -> Column:
    """Text read as a double if it is a decimal number after trimming, else NULL.

    A plain cast would also take 'NaN', 'Infinity' and '4d'.
    """
    text = F.trim(c.cast("string"))
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def decimal_comma(text: Column) -> Column:
    """A number written with a decimal comma as an exact decimal, else NULL."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike("^[+-]?([0-9]+(,[0-9]*)?|,[0-9]+)$"),
                  F.replace(trimmed, F.lit(","), F.lit(".")).try_cast("decimal(28,14)"))


def round_half_even(x: Column, places: int = 2) -> Column:
    """Scale, round half to even, unscale: the rounding of ``numpy.round``.

    3.625 gives 3.62 and 3.375 gives 3.38. Spark's ``round`` rounds half up
    and ``bround`` rounds the decimal expansion, so neither matches it.
    """
    scale = float(10 ** places)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def hundredths(x: Column) -> Column:
    """A value with at most two decimals as a whole number of hundredths."""
    return F.rint(x * F.lit(100.0)).cast("long")


def mean_hundredths_half_even(total: Column, count: Column) -> Column:
    """Exact mean of whole hundredths, rounded half to even, as a double.

    ``total`` is a sum of hundredths and ``count`` the number of values; the
    quotient is rounded with integer arithmetic, so the order of additions
    cannot turn a tie into a non-tie.
    """
    rem = F.pmod(total, count)
    quo = (total - rem) / count
    quo = quo.cast("long")
    twice = rem * 2
    up = (twice > count) | ((twice == count) & (F.pmod(quo, F.lit(2)) == 1))
    rounded = F.when(up, quo + 1).otherwise(quo)
    return F.when(count > 0, rounded.cast("double") / F.lit(100.0))

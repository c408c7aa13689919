"""Ratios and percentages. The result is null if an operand is null or the denominator is zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from climbout.functions.columns import ColumnOrName, as_column


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Compute a percentage, multiplying first so equal fractions yield equal doubles and tie when ranked."""
    return ratio(as_column(numerator) * 100.0, denominator)


def percent_change(value: ColumnOrName, baseline: ColumnOrName) -> Column:
    return percent(as_column(value) - as_column(baseline), baseline)


def percent_to_one_decimal(count: ColumnOrName, total: ColumnOrName) -> Column:
    """Compute a percentage from two counts, rounding half up with integer arithmetic so 1 of 16 is 6.3."""
    count, total = as_column(count), as_column(total)
    return F.when(
        total > 0, F.call_function("div", count * 2000 + total, total * 2) / 10
    )

"""Baseline-year and year-over-year comparisons.

These are window expressions over a series with at most one row per year or month. Apply them before
any year filter, so that filtering cannot change a baseline. Yearly series require a ``year`` column
and monthly series a ``date_key``.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from climbout.functions.periods import month_of, year_of
from climbout.model import BASELINE_YEAR


def baseline_year_value(
    value_col: str, series_keys: Sequence[str], year: int = BASELINE_YEAR
) -> Column:
    """Return the series' value in the baseline year."""
    return F.max(F.when(F.col("year") == year, F.col(value_col))).over(
        Window.partitionBy(*series_keys)
    )


def baseline_month_value(
    value_col: str, series_keys: Sequence[str], year: int = BASELINE_YEAR
) -> Column:
    """Return the series' value in the same month of the baseline year."""
    month_window = Window.partitionBy(*series_keys, month_of())
    return F.max(F.when(year_of() == year, F.col(value_col))).over(month_window)


def prior_year_value(value_col: str, series_keys: Sequence[str]) -> Column:
    """Return the series' value exactly one year earlier, or null if that year is missing."""
    return F.max(value_col).over(
        Window.partitionBy(*series_keys).orderBy("year").rangeBetween(-1, -1)
    )


def prior_year_month_value(value_col: str, series_keys: Sequence[str]) -> Column:
    """Return the series' value in the same month exactly one year earlier."""
    month_window = Window.partitionBy(*series_keys, month_of()).orderBy("date_key")
    return F.max(value_col).over(month_window.rangeBetween(-100, -100))


class LikeForLike(NamedTuple):
    pairs: Column
    amount: Column
    baseline: Column


def like_for_like(value_col: str, baseline_col: str) -> LikeForLike:
    """Aggregate only rows where both columns are non-null, so incomplete years stay comparable."""
    both_present = F.col(value_col).isNotNull() & F.col(baseline_col).isNotNull()
    return LikeForLike(
        pairs=F.count(F.when(both_present, 1)),
        amount=F.sum(F.when(both_present, F.col(value_col))),
        baseline=F.sum(F.when(both_present, F.col(baseline_col))),
    )

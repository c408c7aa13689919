"""Monthly date dimension. Two-digit years end in 2099, so it is always small enough to broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climbout.functions import periods
from climbout.model import BASELINE_YEAR, FIRST_MONTH, MONTHLY, PANDEMIC_YEAR
from climbout.operators.pivot import with_date_key


def dim_date(stg_monthly: DataFrame) -> DataFrame:
    """Build the date dimension through the latest valid staging month, including rows that match no airport."""
    return build_calendar(with_date_key(stg_monthly, MONTHLY))


def build_calendar(
    months: DataFrame,
    first_month: int = FIRST_MONTH,
    baseline_year: int = BASELINE_YEAR,
    pandemic_year: int = PANDEMIC_YEAR,
) -> DataFrame:
    """Generate one row per month from ``first_month`` (always included) through the maximum ``date_key``."""
    start_index = periods.month_index(F.lit(first_month))
    latest = months.agg(F.max("date_key").alias("date_key"))
    indexes = F.sequence(start_index, F.greatest(periods.month_index(), start_index))
    spine = latest.select(F.explode(indexes).alias("index"))
    year = periods.year_of()
    return spine.select(
        periods.month_index_to_date_key("index").alias("date_key")
    ).withColumns(
        {
            "year": year,
            "month_num": periods.month_of(),
            "month_name": periods.month_name(),
            "quarter": periods.quarter_of(),
            "is_baseline": (year == baseline_year).cast("int"),
            "is_pandemic": (year == pandemic_year).cast("int"),
        }
    )


def last_month(calendar: DataFrame) -> Column:
    """Return the calendar's maximum date key as a scalar subquery."""
    return calendar.agg(F.max("date_key")).scalar()

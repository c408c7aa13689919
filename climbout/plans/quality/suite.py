"""The ten data quality checks run on the built star schema before reporting. Each produces one metric."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climbout.functions.columns import alias_columns, unpivot_columns
from climbout.functions.ratios import percent_to_one_decimal
from climbout.model import ANNUAL_YEARS
from climbout.operators.constraints import find_orphan_keys
from climbout.operators.frames import union_all
from climbout.plans.quality.values import sector_variance
from climbout.plans.star.model import Star

REPORT_TABLE = "dq_report"

# These checks have no pass/fail result; all others must return zero to pass.
INFORMATIONAL_CHECKS = ("pct_null_total_pax", "pct_null_revenue", "flagged_annual_rows")


def run_monthly_checks(star: Star) -> DataFrame:
    """Run the monthly fact checks.

    The missing row count is net (airports * months - fact rows), so extra rows offset missing ones.
    """
    counts_by_airport = (
        _with_calendar(star.monthly, star)
        .groupBy("airport_id")
        .agg(
            F.count("*").alias("rows"),
            F.count("total_pax").alias("totals"),
            F.count("month").alias("dated"),
        )
    )
    dim_keys = star.airports.select(F.col("airport_id").alias("listed_id")).distinct()
    row_count = _sum_or_zero(F.col("rows"))
    checks = {
        "rows": row_count,
        "orphan_airport_monthly_rows": _sum_or_zero(
            F.when(F.isnull("listed_id"), F.col("rows"))
        ),
        "orphan_airport_monthly_dates": row_count - _sum_or_zero(F.col("dated")),
        "pct_null_total_pax": percent_to_one_decimal(
            row_count - _sum_or_zero(F.col("totals")), row_count
        ),
    }
    results = counts_by_airport.join(
        dim_keys, F.col("airport_id") == F.col("listed_id"), "left"
    ).agg(*alias_columns(checks))
    missing_count = _size(star.airports) * _size(star.calendar) - F.col("rows")
    return results.withColumn("missing_airport_month_rows", missing_count).drop("rows")


def run_annual_checks(star: Star) -> DataFrame:
    results = star.annual.agg(
        F.count("*").alias("rows"),
        F.count_if(sector_variance() != 0).alias("component_variance_rows"),
        F.count_if(F.col("total_pax") <= 0).alias("nonpositive_total_rows"),
    )
    missing_count = _size(star.airports) * len(ANNUAL_YEARS) - F.col("rows")
    return results.withColumn("missing_airport_year_rows", missing_count).drop("rows")


def run_airline_checks(star: Star) -> DataFrame:
    return _with_calendar(star.airline, star).agg(
        F.count_if(F.isnull("month")).alias("orphan_airline_monthly_dates"),
        null_percent("total_revenue").alias("pct_null_revenue"),
    )


def build_quality_report(star: Star, stg_annual: DataFrame) -> DataFrame:
    """Return one row per check, scanning each fact table once. ``passed`` is null for informational checks."""

    def to_report_rows(results: DataFrame) -> DataFrame:
        unpivot_spec = {
            name: {"observed": F.col(name).cast("double")} for name in results.columns
        }
        passed = F.when(
            ~F.col("check_name").isin(*INFORMATIONAL_CHECKS), F.col("observed") == 0
        )
        return results.select(unpivot_columns("check_name", unpivot_spec)).withColumn(
            "passed", passed
        )

    flagged = stg_annual.agg(F.count("status").alias("flagged_annual_rows"))
    return union_all(
        map(
            to_report_rows,
            (
                run_monthly_checks(star),
                run_annual_checks(star),
                run_airline_checks(star),
                flagged,
            ),
        )
    )


def orphan_rows(
    fact: DataFrame, dimension: DataFrame, key: str, check_name: str
) -> DataFrame:
    """Count orphan rows for one foreign key without requiring the rest of the star schema."""
    return find_orphan_keys(fact, dimension, key).agg(
        _sum_or_zero(F.col("orphan_rows")).alias(check_name)
    )


def null_percent(measure: str) -> Column:
    return percent_to_one_decimal(F.count_if(F.isnull(measure)), F.count("*"))


def _with_calendar(fact: DataFrame, star: Star) -> DataFrame:
    """Left join the calendar to add ``month``, which is null for unmatched dates."""
    months = star.calendar.select(F.col("date_key").alias("month")).distinct()
    return fact.join(F.broadcast(months), F.col("date_key") == F.col("month"), "left")


def _size(df: DataFrame) -> Column:
    return df.agg(F.count("*")).scalar()


def _sum_or_zero(column: Column) -> Column:
    return F.zeroifnull(F.sum(column))

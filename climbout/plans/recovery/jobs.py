"""Jobs that measure recovery. ``data_dir`` may contain staging tables or a stored star schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from climbout.model import AIRLINE, BASELINE_YEAR, REPORT_YEAR
from climbout.plans.recovery import airline, annual, monthly, ranking
from climbout.plans.star.facts import build_airline_history
from climbout.plans.star.model import Star


def fixed_baseline(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = (REPORT_YEAR - 1, REPORT_YEAR),
    baseline_year: int = BASELINE_YEAR,
) -> DataFrame:
    """Add the 2019 baseline to every annual measure, even when the year filter excludes 2019."""
    return annual.compare_to_fixed_baseline(
        Star(spark, data_dir).annual, years, baseline_year
    )


def recovery_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly system-wide passenger recovery relative to 2019."""
    return annual.system_recovery(Star(spark, data_dir).annual)


def recovery_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the system-wide change since 2019 into like-for-like change, new airports and missing data."""
    return annual.coverage_bridge(Star(spark, data_dir).annual)


def recovery_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airport's yearly total to its 2019 baseline and flag full recovery."""
    star = Star(spark, data_dir)
    return annual.airport_recovery(star.annual, star.airports)


def recovery_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute domestic, transborder and international traffic recovery per airport."""
    return annual.sector_recovery(Star(spark, data_dir).annual)


def route_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sector's yearly share of passengers, per airport and system-wide."""
    return annual.route_mix(Star(spark, data_dir).annual)


def recovery_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the route sector that contributed most to each airport's rebound from 2020 to 2024."""
    return annual.rebound_by_sector(Star(spark, data_dir).annual)


def recovery_by_route_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recovery between predominantly domestic airports and other airports."""
    return annual.route_profile_recovery(Star(spark, data_dir).annual)


def recovery_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airports by recovery in each year, highest first, with their prior-year rank."""
    star = Star(spark, data_dir)
    return ranking.yearly_ranking(star.annual, star.airports)


def leaders_and_laggards(
    spark: SparkSession, data_dir: str, count: int = 3, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the top three and bottom three airports by recovery in each province."""
    star = Star(spark, data_dir)
    return ranking.leaders_and_laggards(star.annual, star.airports, count, year)


def largest_airports(spark: SparkSession, data_dir: str, count: int = 8) -> DataFrame:
    """Find the eight largest airports in each month and their share of screened passengers."""
    star = Star(spark, data_dir)
    return ranking.largest_airports(star.monthly_totals, star.airports, count)


def approx_recovery_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of recovery across airports for each month."""
    return ranking.recovery_quantiles(Star(spark, data_dir).monthly_totals)


def yoy_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's year-over-year change at annual and monthly grain."""
    star = Star(spark, data_dir)
    return monthly.year_over_year(star.annual, star.monthly)


def ytd_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airport's year-to-date passengers to the same months of 2019."""
    return monthly.year_to_date(Star(spark, data_dir).monthly)


def rolling_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airport's trailing twelve months to its 2019 baseline to remove seasonality."""
    return monthly.trailing_year(Star(spark, data_dir).monthly)


def crash_and_comeback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each airport's 2020 trough, recovery month and passenger shortfall."""
    return monthly.crash_and_comeback(Star(spark, data_dir).monthly_totals)


def recovery_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List runs of consecutive months at or above the 2019 level to identify sustained recovery."""
    star = Star(spark, data_dir)
    return monthly.find_recovery_streaks(star.monthly_totals, star.calendar)


def recovery_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up like-for-like recovery to city, province and system level, by year and quarter."""
    star = Star(spark, data_dir)
    return monthly.rollup(star.monthly_totals, star.airports)


def exclude_pandemic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airport's monthly average including 2020, excluding 2020 and for 2020 only."""
    return monthly.pandemic_averages(Star(spark, data_dir).monthly_totals)


def cross_source_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether recovery is consistent between the annual and monthly sources."""
    star = Star(spark, data_dir)
    return monthly.compare_recovery_across_sources(star.annual, star.monthly)


def revenue_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare national airline revenue to the same months of 2019."""
    return airline.revenue_recovery(Star(spark, data_dir).airline)


def airline_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all seven additive airline measures to the same months of 2019."""
    return airline.recovery_by_measure(Star(spark, data_dir).airline)


def load_factor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly average and range of the national load factor, with the 2019 average."""
    return airline.summarize_load_factors(Star(spark, data_dir).airline)


def revenue_price_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each market's revenue change since 2019 into volume and price effects."""
    return airline.decompose_price_volume(
        build_airline_history(Star(spark, data_dir).staging(AIRLINE))
    )


def airline_unit_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly margin, yield, unit cost, fuel use and load factor for every airline market."""
    return airline.unit_economics(
        build_airline_history(Star(spark, data_dir).staging(AIRLINE))
    )

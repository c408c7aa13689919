"""Evaluate all saved views (slicer selections) in one query."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climbout.functions.periods import year_of
from climbout.functions.ratios import percent
from climbout.model import BASELINE_YEAR, PANDEMIC_YEAR
from climbout.operators.baseline import baseline_month_value
from climbout.operators.skew import FAN_OUT_ROWS_PER_SHARD, salted_join
from climbout.plans.star.joins import with_airport


def compute_view_trends(
    monthly: DataFrame,
    airports: DataFrame,
    views: DataFrame,
    baseline_year: int = BASELINE_YEAR,
) -> DataFrame:
    """Compute each view's monthly totals, with a baseline that uses its city filter but ignores its year filter.

    To avoid joining views to airport-level rows, the fact table is pre-aggregated per city and across
    all cities. Each view joins only the aggregates it selects. Skewed join keys are salted.
    """
    aggregations = (
        F.sum("airports").alias("airports"),
        F.sum("total_pax").alias("total_pax"),
    )
    city_months = (
        with_airport(monthly, airports, "city")
        .withColumn("airports", F.lit(1))
        .groupingSets([["date_key", "city"], ["date_key"]], "date_key", "city")
        .agg((F.grouping("city") == 1).alias("all_cities"), *aggregations)
    )
    cities = F.array_distinct(F.array_compact("city_list"))
    view_filters = views.select(
        "view_id",
        F.array_distinct("year_list").alias("year_list"),
        "exclude_pandemic",
        _selects_all("city_list").alias("all_cities"),
        F.explode_outer(cities).alias("city"),
    ).filter(F.col("all_cities") | F.col("city").isNotNull())

    year = year_of()
    is_selected = _selects_all("year_list") | F.array_contains(
        "year_list", year
    ).eqNullSafe(True)
    is_excluded = F.col("exclude_pandemic").eqNullSafe(True) & (year == PANDEMIC_YEAR)
    join_keys = ["all_cities", "city"]
    return (
        salted_join(
            view_filters,
            city_months,
            join_keys,
            spread_by="view_id",
            rows_per_shard=FAN_OUT_ROWS_PER_SHARD,
        )
        .withColumn("shown", is_selected & ~is_excluded)
        .filter(F.col("shown") | (year == baseline_year))
        .groupBy("view_id", "date_key", "shown")
        .agg(*aggregations)
        .withColumn(
            "baseline_pax",
            baseline_month_value("total_pax", ["view_id"], baseline_year),
        )
        .withColumn("recovery_pct", percent("total_pax", "baseline_pax"))
        .filter("shown")
        .drop("shown")
    )


def _selects_all(slicer: str) -> Column:
    return F.zeroifnull(F.array_size(slicer)) == 0

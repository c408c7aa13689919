"""Forecast each airport's next twelve months using window functions after a single shuffle by airport."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climbout.functions.periods import month_of, months_since
from climbout.functions.ratios import percent

FORECAST_TABLE = "passenger_forecast"
ERROR_TABLE = "passenger_forecast_errors"

DEFAULT_CUTOFF = 202504

# Log growth of this size gets half weight. Faster growth gets less, as it suggests a one-off such as an opening.
ONE_OFF_GROWTH_THRESHOLD = 0.4

# Floor on a year's median monthly error against the latest year, which caps that year's weight.
MIN_FIT_ERROR = 0.03

# An observation's weight is halved at this log deviation from the month's median.
OUTLIER_THRESHOLD = 0.1


def forecast_year(totals: DataFrame, cutoff: int, damping: float = 0.5) -> DataFrame:
    """Forecast the twelve months after ``cutoff`` for airports with traffic in all twelve preceding months.

    Each year up to the cutoff provides a seasonal profile, rescaled to the latest year's level. Years
    are weighted by completeness and fit to the latest year, which automatically downweights pandemic
    years. The last six months' growth is applied to a robust mean of the profiles, scaled by
    ``damping`` because rebounds slow down. ``naive_pax`` is the same month one year earlier. Months
    after the cutoff are never used.
    """
    airport_window = Window.partitionBy("airport_id")
    month_window, year_window = (
        Window.partitionBy("airport_id", key) for key in (month_of(), "years_back")
    )
    months_back = -months_since(cutoff)
    years_back = F.col("years_back")
    log_growth = F.col("gain")
    is_latest = F.col("years_back") == 0
    # The latest year has zero error against itself, so use the lowest error of the other years.
    latest_fit_error = F.when(
        is_latest,
        F.zeroifnull(F.min(F.when(~is_latest, F.col("misfit"))).over(airport_window)),
    )
    weighted_history = (
        totals.filter((F.col("date_key") <= cutoff) & (F.col("total_pax") > 0))
        .repartition("airport_id")
        .withColumns(
            {"years_back": F.floor(months_back / 12), "log_pax": F.log("total_pax")}
        )
        .withColumn(
            "gain",
            F.max(F.when(is_latest, F.col("log_pax"))).over(month_window)
            - F.col("log_pax"),
        )
        .withColumns(
            {
                "shift": F.median(log_growth).over(year_window),
                "months": F.count(log_growth).over(year_window),
            }
        )
        .withColumn(
            "misfit", F.median(F.abs(log_growth - F.col("shift"))).over(year_window)
        )
        .withColumn(
            "weight",
            F.col("months") ** 2
            / (latest_fit_error.otherwise(F.col("misfit")) ** 2 + MIN_FIT_ERROR**2),
        )
        .withColumn(
            "growth",
            F.median(F.when((years_back == 1) & (months_back < 18), log_growth)).over(
                airport_window
            ),
        )
    )
    sample = F.struct((F.col("log_pax") + F.col("shift")).alias("value"), "weight")
    by_month = weighted_history.groupBy("airport_id", month_of()).agg(
        F.sort_array(F.collect_list(sample)).alias("shapes"),
        F.max(F.when(is_latest, F.struct("date_key", "total_pax", "months"))).alias(
            "latest"
        ),
        F.zeroifnull(F.max("growth")).alias("growth"),
    )
    sustained_growth = F.col("growth") / (
        1 + (F.col("growth") / ONE_OFF_GROWTH_THRESHOLD) ** 2
    )
    with_median = by_month.filter(F.col("latest.months") == 12).withColumn(
        "centre", _weighted_median("shapes")
    )
    return with_median.select(
        "airport_id",
        (F.col("latest.date_key") + 100).alias("date_key"),
        F.exp(_robust_mean("shapes", "centre") + sustained_growth * damping).alias(
            "forecast_pax"
        ),
        F.col("latest.total_pax").alias("naive_pax"),
    )


def _weighted_sum(samples_col: str, func: Callable[[Column], Column]) -> Column:
    return F.aggregate(
        samples_col,
        F.lit(0.0),
        lambda acc, sample: acc + sample["weight"] * func(sample["value"]),
    )


def _weighted_median(samples_col: str) -> Column:
    def with_distance(sample: Column) -> Column:
        distance = _weighted_sum(
            samples_col, lambda value: F.abs(value - sample["value"])
        )
        return F.struct(distance, sample["value"].alias("value"))

    return F.array_min(F.transform(samples_col, with_distance))["value"]


def _robust_mean(samples_col: str, centre_col: str) -> Column:
    def robust_weight(value: Column) -> Column:
        return 1 / (1 + ((value - F.col(centre_col)) / OUTLIER_THRESHOLD) ** 4)

    return _weighted_sum(
        samples_col, lambda value: robust_weight(value) * value
    ) / _weighted_sum(samples_col, robust_weight)


def with_actuals(forecast: DataFrame, totals: DataFrame) -> DataFrame:
    """Add ``actual_pax`` where the forecast month has been published."""
    return forecast.join(totals, ["airport_id", "date_key"], "left").select(
        "airport_id",
        "date_key",
        "forecast_pax",
        F.col("total_pax").alias("actual_pax"),
        "naive_pax",
    )


def compute_holdout_errors(predictions: DataFrame, method: str) -> DataFrame:
    """Compute median and traffic-weighted absolute percentage errors for ``<method>_pax`` and ``naive_pax``."""
    abs_error = F.abs(F.col("predicted") - F.col("actual_pax"))
    prediction_cols = [
        F.col(f"{name}_pax").cast("double").alias(name) for name in (method, "naive")
    ]
    return (
        predictions.filter(F.col("actual_pax") > 0)
        .unpivot("actual_pax", prediction_cols, "method", "predicted")
        .groupBy("method")
        .agg(
            F.count("*").alias("months"),
            F.percentile_approx(percent(abs_error, "actual_pax"), 0.5).alias(
                "median_error_pct"
            ),
            percent(F.sum(abs_error), F.sum("actual_pax")).alias("weighted_error_pct"),
        )
    )

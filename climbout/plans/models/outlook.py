"""Forecast when airports that are still below the baseline will fully recover.

Monthly recovery rates have no seasonality. Each airport's full series since the trough is fitted with
S-curves that end in a linear drift. A linear fit alone would extrapolate the rebound indefinitely and
predict recoveries that never happen.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climbout.functions.periods import (
    december_key,
    month_index_to_date_key,
    month_index,
    year_of,
)
from climbout.functions.ratios import percent
from climbout.model import PANDEMIC_YEAR
from climbout.operators.s_curves import MIN_SCALE, forecast_curves
from climbout.operators.skew import spread
from climbout.plans.models.series import array_median
from climbout.plans.recovery.monthly import rated_months
from climbout.sources.scratch import materialize

MAX_STALE_MONTHS = 12
LAST_DATE_KEY = december_key(9999)

# Fallback relative noise, used when no airport has the three months needed to estimate it.
DEFAULT_NOISE = 0.05


def full_recovery_outlook(
    totals: DataFrame, confidence: float = 0.8, preview_months: int = 12
) -> DataFrame:
    """Return one row per airport whose trailing twelve-month recovery, ``current_pct``, is below 100%.

    ``expected_key`` is the first future month, at any horizon, that is more likely than not to reach
    100%; ``earliest_key`` and ``latest_key`` are its interval bounds. Each is null if never reached.
    ``outlook`` is ``on_track`` if ``latest_key`` is set, ``uncertain`` if ``expected_key`` is set without
    it, and ``stalled`` otherwise. The ``preview`` columns give the recovery interval ``preview_months``
    after the last report. Short series have wide intervals. Airports that stopped reporting over a year
    ago are ``not_reporting`` and get no forecast.
    """
    series = materialize(_series_since_trough(totals))
    # Use the most common final month, since the maximum could be a single mistyped period.
    current_index = F.mode("last_index", deterministic=True).alias("present")
    # Round to reduce cardinality, which keeps the exact median's memory use low.
    noise = F.coalesce(
        F.median(F.round(F.least("noise", F.when(F.isnotnull("noise"), 1.0)), 3)),
        F.lit(DEFAULT_NOISE),
    )
    pooled_stats = series.agg(F.struct(current_index, noise.alias("noise"))).scalar()

    stale_months = F.greatest(F.col("all.present") - F.col("last_index"), F.lit(0))
    forecast_input = F.struct(
        "months",
        "rates",
        "all.noise",
        (stale_months + 1).alias("first"),
        (month_index(F.lit(LAST_DATE_KEY)) - F.col("last_index")).alias("last"),
    )
    fit = F.col("fit")
    outlook = (
        F.when(fit.isNull(), "not_reporting")
        .when(fit["latest"].isNotNull(), "on_track")
        .when(fit["expected"].isNotNull(), "uncertain")
        .otherwise("stalled")
    )
    date_keys = {
        f"{name}_key": month_index_to_date_key(F.col("last_index") + fit[name])
        for name in ("earliest", "expected", "latest")
    }
    return (
        spread(
            series.filter(F.col("current_pct") < 100).withColumn("all", pooled_stats),
            "airport_id",
        )
        .withColumn(
            "question", F.when(stale_months <= MAX_STALE_MONTHS, forecast_input)
        )
        .withColumn(
            "fit", forecast_curves(F.col("question"), 100, preview_months, confidence)
        )
        .select(
            "airport_id",
            month_index_to_date_key("last_index").alias("reported_key"),
            "current_pct",
            F.size("months").alias("months"),
            fit["drift"].alias("slope"),
            outlook.alias("outlook"),
            *(key.alias(name) for name, key in date_keys.items()),
            fit["low"].alias("preview_low_pct"),
            fit["rate"].alias("preview_pct"),
            fit["high"].alias("preview_high_pct"),
        )
    )


def _series_since_trough(totals: DataFrame) -> DataFrame:
    """Collect each airport's ``months`` (offsets ending at 0) and ``rates`` since its pandemic-year trough."""
    airport_window = Window.partitionBy("airport_id")
    trough_candidate = F.when(
        year_of() == PANDEMIC_YEAR, F.struct("recovery_pct", "date_key")
    )
    points = F.sort_array(F.collect_list(F.struct("offset", "recovery_pct")))

    def sum_trailing_year(col_name: str) -> Column:
        return F.sum(F.when(F.col("offset") > -12, F.col(col_name)))

    def relative_second_diff(rate: Column, i: Column) -> Column:
        return F.abs(
            F.get("rates", i - 1) - 2 * rate + F.get("rates", i + 1)
        ) / F.greatest(rate, F.lit(MIN_SCALE))

    unit_noise_mad = math.sqrt(6) * NormalDist().inv_cdf(0.75)
    return (
        rated_months(totals)
        .withColumns(
            {
                "last_index": F.max(month_index()).over(airport_window),
                "trough": F.min(trough_candidate).over(airport_window),
            }
        )
        .filter(F.col("date_key") >= F.zeroifnull("trough.date_key"))
        .withColumn("offset", month_index() - F.col("last_index"))
        .groupBy("airport_id", "last_index")
        .agg(
            percent(
                sum_trailing_year("total_pax"), sum_trailing_year("baseline_pax")
            ).alias("current_pct"),
            points["offset"].alias("months"),
            points["recovery_pct"].alias("rates"),
        )
        .withColumn(
            "noise",
            array_median(F.array_compact(F.transform("rates", relative_second_diff)))
            / unit_noise_mad,
        )
    )

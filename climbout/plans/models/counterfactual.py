"""Estimate each airport's counterfactual traffic, assuming pre-pandemic growth had continued."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climbout.functions.ratios import percent, ratio
from climbout.model import BASELINE_YEAR, PANDEMIC_YEAR
from climbout.plans.models.series import array_median
from climbout.sources.scratch import materialize

# A year's weight is halved at this log deviation from the airport's recent trend, or at this age.
OUTLIER_THRESHOLD = 0.15
WEIGHT_DECAY_YEARS = 15

MAX_PUBLISHING_GAP = 10

# Variance floor that avoids division by zero when every airport's regression fits exactly.
MIN_VARIANCE = 1e-12


def estimate_counterfactual_traffic(
    annual: DataFrame,
    shock_year: int = PANDEMIC_YEAR,
    through_year: int | None = None,
    baseline_year: int = BASELINE_YEAR,
    confidence: float = 0.8,
) -> DataFrame:
    """Estimate passengers per airport and year from ``shock_year`` on, with a prediction interval and shortfall.

    ``annual`` must include pre-shock years; only those are used for fitting. A log-linear regression
    gives each airport a constant growth rate. Rates fitted to a few noisy years are unreliable, so
    empirical Bayes shrinkage pulls them toward the pooled rate. Shrinkage is stronger for shorter
    histories and lower between-airport variance.
    ``through_year`` defaults to the latest published year.
    """
    annual = materialize(annual.select("airport_id", "year", "total_pax"))
    through_year = through_year or _latest_published_year(annual, shock_year)
    fits = materialize(_growth_regression_sums(annual, shock_year))
    slope, sxx = F.col("slope"), F.col("sxx")
    residual_ss = F.greatest(F.col("syy") - slope**2 * sxx, F.lit(0.0))
    degrees_of_freedom = F.greatest(F.col("weight") - 2, F.lit(0.0))
    residual_variance = F.greatest(
        ratio(F.sum(residual_ss), F.sum(degrees_of_freedom)), F.lit(MIN_VARIANCE)
    )
    pooled_slope = ratio(F.sum(slope * sxx), F.sum(sxx))
    slope_variance = (
        ratio(F.sum(slope**2 * sxx) - residual_variance * F.count("*"), F.sum(sxx))
        - pooled_slope**2
    )
    pooled_stats = fits.filter(F.col("years") >= 2).agg(
        F.struct(
            residual_variance.alias("noise"),
            F.zeroifnull(pooled_slope).alias("growth"),
            F.greatest(slope_variance, F.lit(MIN_VARIANCE)).alias("spread"),
        )
    )

    data_precision = sxx / F.col("all.noise")
    prior_precision = 1 / F.col("all.spread")
    precision = data_precision + prior_precision
    growth = (
        F.zeroifnull(slope) * data_precision + F.col("all.growth") * prior_precision
    ) / precision
    year_offset = F.col("year") - F.col("mean_year")
    log_expected = F.col("mean_log") + growth * year_offset
    std_error = F.sqrt(
        F.col("all.noise") * (1 + 1 / F.greatest("weight", F.lit(1.0)))
        + year_offset**2 / precision
    )
    margin = std_error * NormalDist().inv_cdf((1 + confidence) / 2)
    expected = F.exp(log_expected)
    actual = F.try_element_at("passengers", F.col("year"))
    return (
        fits.withColumn("all", pooled_stats.scalar())
        .withColumn("year", F.explode(F.lit(list(range(shock_year, through_year + 1)))))
        .select(
            "airport_id",
            "year",
            F.col("years").alias("history_years"),
            (F.expm1(growth) * 100).alias("growth_pct"),
            expected.alias("expected_pax"),
            F.exp(log_expected - margin).alias("expected_low"),
            F.exp(log_expected + margin).alias("expected_high"),
            actual.alias("actual_pax"),
            (expected - actual).alias("shortfall_pax"),
            percent(actual, expected).alias("pct_of_expected"),
            percent(actual, F.try_element_at("passengers", F.lit(baseline_year))).alias(
                "recovery_pct"
            ),
        )
    )


def _latest_published_year(annual: DataFrame, shock_year: int) -> int:
    """Return the latest year, skipping likely typos: years after a long gap or with too few airports.

    Years have four digits, so the counts are small enough to collect to the driver.
    """
    latest_year, latest_count = shock_year - 1, 0
    for year, count in sorted(
        annual.filter(F.col("year") >= latest_year).groupBy("year").count().collect()
    ):
        if year <= latest_year + MAX_PUBLISHING_GAP and 2 * count > latest_count:
            latest_year, latest_count = year, count
    return max(latest_year, shock_year)


def _growth_regression_sums(annual: DataFrame, shock_year: int) -> DataFrame:
    """Compute weighted regression sums and passengers by year for each airport with pre-shock traffic.

    Every pre-shock year is weighted by its age and its deviation from the level of the last three years.
    This downweights a single misreported year while still tracking a sustained level shift.
    """
    airport_window = Window.partitionBy("airport_id")
    history_window = Window.partitionBy("airport_id", F.isnull("log_pax")).orderBy(
        F.desc("year")
    )
    year = F.col("year")
    log_pax = F.col("log_pax")
    weight = F.col("weight")
    log_growth = (log_pax - F.lead(log_pax).over(history_window)) / (
        year - F.lead(year).over(history_window)
    )
    # Pad with two zero growth rates so a single jump in a short history is not mistaken for the trend.
    median_growth = array_median(
        F.concat(F.collect_list("step").over(airport_window), F.lit([0.0, 0.0]))
    )
    # Give the latest year extra weight to break the tie when only two years exist.
    recent_level = F.percentile(
        "level",
        0.5,
        F.when(F.col("recency") == 1, 3).when(F.col("recency") <= 3, 2).otherwise(0),
    )

    def decay_weight(distance: Column) -> Column:
        return 1 / (1 + distance**6)

    def weighted_mean(value: Column) -> Column:
        return ratio(
            F.sum(weight * value).over(airport_window),
            F.sum(weight).over(airport_window),
        )

    dx = year - F.col("mean_year")
    dy = log_pax - F.col("mean_log")
    return (
        annual.repartition("airport_id")
        .withColumn("log_pax", F.when(year < shock_year, F.log("total_pax")))
        .withColumns(
            {
                "step": log_growth,
                "recency": F.row_number().over(history_window),
                "age": F.first(year).over(history_window) - year,
            }
        )
        .withColumn("level", log_pax + median_growth * F.col("age"))
        .withColumn("off_course", F.col("level") - recent_level.over(airport_window))
        .withColumn(
            "weight",
            decay_weight(F.col("off_course") / OUTLIER_THRESHOLD)
            * decay_weight(F.col("age") / WEIGHT_DECAY_YEARS),
        )
        .withColumns(
            {"mean_year": weighted_mean(year), "mean_log": weighted_mean(log_pax)}
        )
        .groupBy("airport_id", "mean_year", "mean_log")
        .agg(
            F.count(log_pax).cast("int").alias("years"),
            F.sum(weight).alias("weight"),
            ratio(F.sum(weight * dx * dy), F.sum(weight * dx * dx)).alias("slope"),
            F.sum(weight * dx * dx).alias("sxx"),
            F.sum(weight * dy * dy).alias("syy"),
            F.map_from_entries(F.collect_list(F.struct("year", "total_pax"))).alias(
                "passengers"
            ),
        )
        .filter(F.col("years") > 0)
    )

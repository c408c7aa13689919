"""Recovery metrics computed from the monthly airport fact.

An airport has at most one fact row per month, so its time series is small. Each metric shuffles once
by airport and reuses that partitioning for all windows and aggregations. Throughout this module,
``totals`` refers to the monthly fact rows with a non-null ``total_pax``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climbout.functions import periods
from climbout.functions.periods import (
    december_key,
    in_years,
    january_key,
    month_index,
    year_of,
)
from climbout.functions.ratios import percent, percent_change, ratio
from climbout.model import ANNUAL_YEARS, BASELINE_YEAR, FIRST_MONTH, PANDEMIC_YEAR
from climbout.operators import baseline
from climbout.operators.frames import union_all
from climbout.plans.recovery.annual import AIRPORT_KEY, with_baseline_pax
from climbout.plans.star.calendar import last_month
from climbout.plans.star.joins import with_airport


def with_monthly_baseline(
    monthly: DataFrame, baseline_year: int = BASELINE_YEAR
) -> DataFrame:
    """Return totals from the baseline year onward with ``baseline_pax``, partitioned by airport."""
    baseline_pax = baseline.baseline_month_value(
        "total_pax", AIRPORT_KEY, baseline_year
    )
    return (
        monthly.filter(F.col("date_key") >= january_key(baseline_year))
        .select("airport_id", "date_key", "total_pax")
        .repartition("airport_id")
        .withColumn("baseline_pax", baseline_pax)
    )


def rated_months(
    totals: DataFrame,
    start_year: int = PANDEMIC_YEAR,
    baseline_year: int = BASELINE_YEAR,
) -> DataFrame:
    """Compute ``recovery_pct`` for months from ``start_year`` onward that have a positive baseline."""
    is_in_range = F.col("date_key") >= january_key(start_year)
    return (
        with_monthly_baseline(
            totals.filter(is_in_range | in_years([baseline_year])), baseline_year
        )
        .filter(is_in_range & (F.col("baseline_pax") > 0))
        .withColumn("recovery_pct", percent("total_pax", "baseline_pax"))
    )


def year_over_year(annual: DataFrame, monthly: DataFrame) -> DataFrame:
    """Compute the year-over-year change in passengers at annual and monthly grain."""
    grains = {
        "year": (annual, "year", baseline.prior_year_value("total_pax", AIRPORT_KEY)),
        "month": (
            monthly,
            "date_key",
            baseline.prior_year_month_value("total_pax", AIRPORT_KEY),
        ),
    }
    combined = union_all(
        fact.select(
            F.lit(grain).alias("grain"),
            "airport_id",
            F.col(period_col).alias("period_key"),
            "total_pax",
            prior_pax.alias("prior_pax"),
        )
        for grain, (fact, period_col, prior_pax) in grains.items()
    )
    return combined.withColumn("yoy_pct", percent_change("total_pax", "prior_pax"))


def year_to_date(monthly: DataFrame, baseline_year: int = BASELINE_YEAR) -> DataFrame:
    """Compare year-to-date passengers with the same months of the baseline year, like for like."""
    ytd_window = Window.partitionBy("airport_id", "year").orderBy("date_key")
    sums = baseline.like_for_like("total_pax", "baseline_pax")
    return (
        with_monthly_baseline(monthly, baseline_year)
        .withColumn("year", year_of())
        .filter(F.col("year") > baseline_year)
        .select(
            "airport_id",
            "date_key",
            sums.pairs.over(ytd_window).cast("int").alias("months"),
            sums.amount.over(ytd_window).alias("ytd_pax"),
            sums.baseline.over(ytd_window).alias("baseline_pax"),
        )
        .withColumn("recovery_pct", percent("ytd_pax", "baseline_pax"))
    )


def trailing_year(monthly: DataFrame, baseline_year: int = BASELINE_YEAR) -> DataFrame:
    """Compare each rolling 12-month total with the baseline year. Both periods must be complete."""
    airport_window = Window.partitionBy("airport_id").orderBy("month_index")
    rolling_window = airport_window.rangeBetween(-11, 0)
    month_count = F.count("total_pax").over(rolling_window).cast("int")
    rolling_pax = F.when(month_count == 12, F.sum("total_pax").over(rolling_window))
    # The baseline year's total equals its December rolling total.
    baseline_total = F.when(
        F.col("date_key") == december_key(baseline_year), F.col("rolling_pax")
    )
    return (
        monthly.filter(F.col("date_key") >= january_key(baseline_year))
        .withColumn("month_index", month_index())
        .withColumns({"months": month_count, "rolling_pax": rolling_pax})
        .withColumn("baseline_pax", F.max(baseline_total).over(airport_window))
        .filter(F.col("date_key") >= december_key(baseline_year))
        .select("airport_id", "date_key", "months", "rolling_pax", "baseline_pax")
        .withColumn("recovery_pct", percent("rolling_pax", "baseline_pax"))
    )


def crash_and_comeback(
    totals: DataFrame, trough_year: int = PANDEMIC_YEAR
) -> DataFrame:
    """Find each airport's trough month, first month back at baseline, and passengers lost until then."""
    airport_window = Window.partitionBy("airport_id")
    date_key = F.col("date_key")
    shortfall = F.col("baseline_pax") - F.col("total_pax")
    trough_candidate = F.when(
        year_of() == trough_year, F.struct("recovery_pct", "date_key")
    )
    is_recovered = (date_key > F.col("trough.date_key")) & (shortfall <= 0)
    is_before_recovery = F.col("comeback_key").isNull() | (
        date_key < F.col("comeback_key")
    )
    return (
        rated_months(totals, trough_year)
        .withColumn("trough", F.min(trough_candidate).over(airport_window))
        .withColumn(
            "comeback_key", F.min(F.when(is_recovered, date_key)).over(airport_window)
        )
        .filter(F.col("trough").isNotNull())
        .groupBy(
            "airport_id",
            F.col("trough.date_key").alias("trough_key"),
            F.col("trough.recovery_pct").alias("trough_pct"),
            "comeback_key",
            (month_index("comeback_key") - month_index("trough.date_key")).alias(
                "months_to_comeback"
            ),
        )
        .agg(F.sum(F.when(is_before_recovery, shortfall)).alias("lost_pax"))
    )


def find_recovery_streaks(totals: DataFrame, calendar: DataFrame) -> DataFrame:
    """Find each airport's streaks of consecutive months at or above the baseline."""
    surplus = F.col("total_pax") - F.col("baseline_pax")
    # Gaps and islands: the month index minus the row number is constant within a streak.
    streak_id = month_index() - F.row_number().over(
        Window.partitionBy("airport_id").orderBy("date_key")
    )
    return (
        rated_months(totals)
        .filter(surplus >= 0)
        .withColumn("run", streak_id)
        .groupBy("airport_id", "run")
        .agg(
            F.min("date_key").alias("start_key"),
            F.max("date_key").alias("end_key"),
            F.count("*").cast("int").alias("months"),
            F.sum(surplus).alias("surplus_pax"),
        )
        .withColumn("is_current", F.col("end_key") == last_month(calendar))
        .drop("run")
    )


def rollup(totals: DataFrame, airports: DataFrame) -> DataFrame:
    """Roll up like-for-like recovery to system, province and city level, by quarter and year (quarter 0).

    Pre-aggregating by airport and period allows airports to be counted without a distinct aggregate.
    """
    sum_exprs = [F.sum(name).alias(name) for name in ("total_pax", "baseline_pax")]
    airport_totals = (
        with_monthly_baseline(totals)
        .filter(F.col("baseline_pax").isNotNull())
        .withColumn("quarter", F.explode(F.array(periods.quarter_of(), F.lit(0))))
        .groupBy("airport_id", year_of().alias("year"), "quarter")
        .agg(*sum_exprs)
    )
    period_cols = ["year", "quarter"]
    grouping_sets = [
        period_cols,
        [*period_cols, "province"],
        [*period_cols, "province", "city"],
    ]
    scope = (
        F.when(F.grouping("province") == 1, "system")
        .when(F.grouping("city") == 1, "province")
        .otherwise("city")
    )
    return (
        with_airport(airport_totals, airports, "province", "city")
        .groupingSets(grouping_sets, *grouping_sets[-1])
        .agg(scope.alias("scope"), F.count("*").alias("airports"), *sum_exprs)
        .select(
            "scope",
            "province",
            "city",
            *period_cols,
            "airports",
            "total_pax",
            "baseline_pax",
        )
        .withColumn("recovery_pct", percent("total_pax", "baseline_pax"))
    )


def pandemic_averages(
    totals: DataFrame, pandemic_year: int = PANDEMIC_YEAR
) -> DataFrame:
    """Average each airport's monthly passengers over all years, the pandemic year, and all other years.

    The calendar covers every fact row from ``FIRST_MONTH`` onward, so a filter avoids building and joining it.
    """
    is_pandemic = year_of() == pandemic_year
    conditions = {
        "avg_pax": F.lit(True),
        "avg_pax_pandemic": is_pandemic,
        "avg_pax_other": ~is_pandemic,
    }
    avg_exprs = (
        ratio(
            F.sum(F.when(condition, F.col("total_pax"))), F.count_if(condition)
        ).alias(name)
        for name, condition in conditions.items()
    )
    return (
        totals.filter(F.col("date_key") >= FIRST_MONTH)
        .groupBy("airport_id")
        .agg(
            F.count("*").cast("int").alias("months"),
            F.count_if(is_pandemic).cast("int").alias("pandemic_months"),
            *avg_exprs,
        )
    )


def compare_recovery_across_sources(annual: DataFrame, monthly: DataFrame) -> DataFrame:
    """Compare each airport's yearly recovery across both sources. Units differ, so only rates are compared."""
    join_keys = ["airport_id", "year"]
    annual_recovery = with_baseline_pax(annual).withColumnRenamed(
        "recovery_pct", "annual_recovery_pct"
    )
    sums = baseline.like_for_like("total_pax", "baseline_pax")
    screened_recovery = (
        with_monthly_baseline(
            monthly.filter(F.col("date_key") <= december_key(ANNUAL_YEARS[-1]))
        )
        .groupBy("airport_id", year_of().alias("year"))
        .agg(
            sums.pairs.alias("months"),
            percent(sums.amount, sums.baseline).alias("screened_recovery_pct"),
        )
    )
    joined = annual_recovery.join(screened_recovery, join_keys, "full").filter(
        F.col("year") > BASELINE_YEAR
    )
    return joined.select(
        *join_keys,
        "annual_recovery_pct",
        F.zeroifnull("months").cast("int").alias("months"),
        "screened_recovery_pct",
        (F.col("screened_recovery_pct") - F.col("annual_recovery_pct")).alias(
            "gap_points"
        ),
    )

"""Monthly time series analysis per airport. Offsets use calendar months, so gaps do not shift them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climbout.functions.numbers import exact_sum, truncate_toward_zero
from climbout.functions.periods import (
    january_key,
    month_index,
    month_of,
    months_since,
    shift_months,
    year_of,
)
from climbout.functions.ratios import ratio
from climbout.model import MONTHLY, PANDEMIC_YEAR, SETTLED_YEAR
from climbout.operators.pivot import pivot_metrics, with_date_key
from climbout.plans.quality.coverage import EVIDENCE_LEVELS, strongest_evidence
from climbout.plans.recovery.monthly import rated_months
from climbout.plans.star import facts


def fit_trend_lines(
    totals: DataFrame, since_year: int = SETTLED_YEAR, min_months: int = 12
) -> DataFrame:
    """Return the least-squares slope (percentage points per month) and intercept of each airport's recovery."""
    elapsed_months = months_since(january_key(since_year))
    return (
        rated_months(totals, since_year)
        .groupBy("airport_id")
        .agg(
            F.count("*").cast("int").alias("months"),
            F.regr_slope("recovery_pct", elapsed_months).alias("slope"),
            F.regr_intercept("recovery_pct", elapsed_months).alias("intercept"),
        )
        .filter(F.col("months") >= min_months)
    )


def seasonal_profile(totals: DataFrame, since_year: int = SETTLED_YEAR) -> DataFrame:
    """Compute the mean ratio of traffic to its centred moving average per airport and calendar month.

    The 2x12 moving average spans thirteen months, with the endpoints at half weight, and requires all thirteen.
    """
    airport_window = Window.partitionBy("airport_id").orderBy("month_index")
    outer_window = airport_window.rangeBetween(-6, 6)
    inner_window = airport_window.rangeBetween(-5, 5)
    moving_average = (
        F.sum("total_pax").over(outer_window) + F.sum("total_pax").over(inner_window)
    ) / 24
    return (
        totals.filter(F.col("date_key") >= shift_months(january_key(since_year), -6))
        .withColumn("month_index", month_index())
        .withColumn(
            "trend", F.when(F.count("*").over(outer_window) == 13, moving_average)
        )
        .filter((F.col("date_key") >= january_key(since_year)) & (F.col("trend") > 0))
        .groupBy("airport_id", month_of().alias("month_num"))
        .agg(
            F.count("*").cast("int").alias("ratios"),
            F.avg(ratio("total_pax", "trend")).alias("seasonal_index"),
        )
    )


def detect_outliers(
    totals: DataFrame,
    factor: float = 3,
    radius: int = 3,
    min_neighbours: int = 4,
    shock_year: int = PANDEMIC_YEAR,
) -> DataFrame:
    """Find totals that differ by a ratio above ``factor`` from the median of the ``radius`` months on each side.

    Months in ``shock_year`` are used as neighbours but are never flagged.
    """
    airport_window = Window.partitionBy("airport_id").orderBy("month_index")

    def get_neighbour(offset: int) -> Column:
        distance = F.abs(
            F.lag("month_index", offset).over(airport_window) - F.col("month_index")
        )
        return F.when(
            distance <= radius, F.lag("total_pax", offset).over(airport_window)
        )

    neighbours = F.array(
        *(get_neighbour(offset) for offset in range(-radius, radius + 1) if offset)
    )
    total = F.col("total_pax")
    median = F.col("neighbour_median")
    direction = F.when(total > median * factor, "high").when(
        total * factor < median, "low"
    )
    return (
        totals.withColumn("month_index", month_index())
        .withColumn("around", F.array_compact(neighbours))
        .filter((year_of() != shock_year) & (F.size("around") >= min_neighbours))
        .select(
            "airport_id",
            "date_key",
            "total_pax",
            array_median("around").alias("neighbour_median"),
        )
        .withColumn("direction", direction)
        .filter((median > 0) & F.col("direction").isNotNull())
    )


def array_median(values: Column | str) -> Column:
    """Return the exact median of a short array that contains no nulls."""
    sorted_values = F.sort_array(values)
    size = F.size(values)
    return (
        F.get(sorted_values, F.shiftright(size - 1, 1))
        + F.get(sorted_values, F.shiftright(size, 1))
    ) / 2


def interpolate_unavailable(stg_monthly: DataFrame, airports: DataFrame) -> DataFrame:
    """Linearly interpolate totals flagged as not available. Suppressed totals are not estimated."""
    pax_rows = with_date_key(
        facts.filter_by_measures(stg_monthly, MONTHLY, ["total_pax"]), MONTHLY
    )
    evidence = strongest_evidence(MONTHLY.metrics["total_pax"]).alias("evidence")
    monthly_totals = pivot_metrics(
        pax_rows,
        facts.PLACE_MONTH_KEY,
        facts.TOTAL_PASSENGERS,
        evidence,
        total=exact_sum,
    )

    total = truncate_toward_zero("total_pax")
    observation = F.when(total.isNotNull(), F.struct("date_key", total.alias("pax")))
    airport_window = Window.partitionBy("airport_id")
    nearest_observations = {
        "before": F.last(observation, ignorenulls=True).over(
            airport_window.orderBy("date_key")
        ),
        "after": F.last(observation, ignorenulls=True).over(
            airport_window.orderBy(F.desc("date_key"))
        ),
    }
    start_index = month_index("before.date_key")
    fraction = ratio(
        month_index() - start_index, month_index("after.date_key") - start_index
    )
    estimate = (
        F.col("before.pax") + (F.col("after.pax") - F.col("before.pax")) * fraction
    )
    return (
        facts.resolve_airports(monthly_totals, airports, MONTHLY)
        .withColumns(nearest_observations)
        .filter(F.col("evidence") == EVIDENCE_LEVELS.index("not_available"))
        .select(
            "airport_id",
            "date_key",
            F.col("before.date_key").alias("before_key"),
            F.col("after.date_key").alias("after_key"),
            estimate.alias("estimated_pax"),
        )
    )

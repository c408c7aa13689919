"""Nowcast annual passengers for years that so far have only monthly screening data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climbout.functions.periods import year_of
from climbout.functions.ratios import percent
from climbout.model import BASELINE_YEAR, REPORT_YEAR
from climbout.plans.models.series import array_median
from climbout.plans.recovery.monthly import with_monthly_baseline

NOWCAST_TABLE = "annual_nowcast"
ERROR_TABLE = "annual_nowcast_errors"


def nowcast(
    annual: DataFrame,
    totals: DataFrame,
    last_year: int = REPORT_YEAR,
    baseline_year: int = BASELINE_YEAR,
) -> DataFrame:
    """Return the full-year estimate as of each month after ``last_year``, with the published actual.

    Screened and boarding passenger counts differ but grow at similar rates, so the annual total for
    ``last_year`` is scaled by the median growth of the year-to-date months relative to that year. Later
    annual totals are for comparison only, and later months are never used. With no comparable month,
    the total is left unscaled.
    """
    ytd_window = Window.partitionBy("airport_id", year_of()).orderBy("date_key")
    log_growth_rates = F.collect_list(F.log("total_pax") - F.log("baseline_pax")).over(
        ytd_window
    )
    monthly = with_monthly_baseline(totals, last_year).filter(
        (year_of() > last_year) & (F.col("total_pax") > 0)
    )
    pax_by_year = F.map_from_entries(F.collect_list(F.struct("year", "total_pax")))
    published = annual.groupBy("airport_id").agg(pax_by_year.alias("published"))

    naive_pax = F.try_element_at("published", F.lit(last_year))
    estimated_pax = naive_pax * F.exp(F.zeroifnull(array_median("growths")))
    return (
        monthly.withColumn("growths", log_growth_rates)
        .join(published.filter(naive_pax > 0), "airport_id")
        .select(
            "airport_id",
            "date_key",
            estimated_pax.alias("estimated_pax"),
            percent(
                estimated_pax, F.try_element_at("published", F.lit(baseline_year))
            ).alias("recovery_pct"),
            F.try_element_at("published", year_of()).alias("actual_pax"),
            naive_pax.alias("naive_pax"),
        )
    )

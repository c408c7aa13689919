"""Build the three report page tables and the headline metrics.

A year slicer filters output rows without affecting baseline or prior-year values. A city slicer filters
airports, so it also applies to their baselines. Each page reads only the years it needs.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climbout.functions.columns import alias_columns
from climbout.functions.periods import december_key, in_years, month_name
from climbout.functions.ratios import percent, percent_change
from climbout.model import AIRLINE, BASELINE_YEAR, REPORT_YEAR, Source
from climbout.operators.baseline import (
    baseline_month_value,
    baseline_year_value,
    prior_year_month_value,
)
from climbout.operators.frames import union_all
from climbout.plans.recovery.annual import AIRPORT_KEY, sector_shares, sum_for_year
from climbout.plans.recovery.ranking import with_recovery_rank
from climbout.plans.star.facts import fact_year
from climbout.plans.star.joins import with_airport
from climbout.schemas import FACTS

SCORECARD_PAGE = "executive_scorecard"
DEEP_DIVE_PAGE = "airport_deep_dive"
AIRLINE_PAGE = "airline_performance"

DEEP_DIVE_YEARS = (REPORT_YEAR, REPORT_YEAR + 1, REPORT_YEAR + 2)


def executive_scorecard(
    annual: DataFrame,
    airports: DataFrame,
    year: int = REPORT_YEAR,
    baseline_year: int = BASELINE_YEAR,
) -> DataFrame:
    """Return one row per airport, ranked if it has a recovery rate, plus a system-wide total row."""
    aggregations = {
        "total_pax": sum_for_year(year, "total_pax"),
        "baseline_pax": sum_for_year(baseline_year, "total_pax"),
        "prior_pax": sum_for_year(year - 1, "total_pax"),
        "intl_pax": sum_for_year(year, "intl_pax"),
    }
    filtered = annual.filter(F.col("year").isin(year, year - 1, baseline_year))
    airport_totals = filtered.groupBy("airport_id").agg(*alias_columns(aggregations))
    airport_dim = airports.select(
        F.lit("airport").alias("scope"), "airport_id", "iata_code", "city"
    )
    system_totals = airport_totals.agg(
        F.lit("system").alias("scope"), *(F.sum(n).alias(n) for n in aggregations)
    )
    scorecard = union_all(
        [airport_dim.join(airport_totals, "airport_id", "left"), system_totals]
    ).select(
        *airport_dim.columns,
        "total_pax",
        "baseline_pax",
        "prior_pax",
        percent("total_pax", "baseline_pax").alias("recovery_pct"),
        percent_change("total_pax", "prior_pax").alias("yoy_pct"),
        percent("intl_pax", "total_pax").alias("intl_pct"),
    )
    is_rankable = (F.col("scope") == "airport") & F.col("recovery_pct").isNotNull()
    ranked = with_recovery_rank(
        scorecard.withColumn("competes", is_rankable), "competes"
    )
    rank = F.when(F.col("competes"), F.col("recovery_rank"))
    return ranked.select(*scorecard.columns, rank.alias("recovery_rank"))


def airport_deep_dive(
    monthly: DataFrame,
    airports: DataFrame,
    years: Collection[int] = DEEP_DIVE_YEARS,
    cities: Collection[str] = (),
    baseline_year: int = BASELINE_YEAR,
) -> DataFrame:
    """Compute recovery, year-over-year change and route mix per airport and month. Empty slicers select all."""
    if years:
        monthly = monthly.filter(
            in_years({baseline_year, *years, *(year - 1 for year in years)})
        )
    if cities:
        selected_airports = airports.filter(F.col("city").isin(list(cities)))
        monthly = monthly.join(selected_airports, "airport_id", "left_semi")
    with_baselines = monthly.repartition("airport_id").withColumns(
        {
            "baseline_pax": baseline_month_value(
                "total_pax", AIRPORT_KEY, baseline_year
            ),
            "prior_pax": prior_year_month_value("total_pax", AIRPORT_KEY),
        }
    )
    filtered = with_baselines.filter(in_years(years)) if years else with_baselines
    return with_airport(filtered, airports, "iata_code", "city").select(
        "airport_id",
        "date_key",
        "iata_code",
        "city",
        month_name().alias("month_name"),
        "total_pax",
        "baseline_pax",
        "prior_pax",
        percent("total_pax", "baseline_pax").alias("recovery_pct"),
        percent_change("total_pax", "prior_pax").alias("yoy_pct"),
        *alias_columns(sector_shares()),
    )


def airline_performance(
    airline: DataFrame, years: Collection[int] = (), baseline_year: int = BASELINE_YEAR
) -> DataFrame:
    """Compare monthly load factor, passengers and revenue to the baseline year. Defaults to all later years."""
    baseline_columns = {
        "passengers": "baseline_passengers",
        "load_factor": "baseline_load_factor",
        "total_revenue": "baseline_revenue",
    }
    with_baselines = airline.select(
        "date_key",
        *baseline_columns,
        *(
            baseline_month_value(name, [], baseline_year).alias(alias)
            for name, alias in baseline_columns.items()
        ),
    )
    year_filter = (
        in_years(years) if years else F.col("date_key") > december_key(baseline_year)
    )
    return with_baselines.filter(year_filter).withColumns(
        {
            "passenger_recovery_pct": percent("passengers", "baseline_passengers"),
            "revenue_recovery_pct": percent("total_revenue", "baseline_revenue"),
        }
    )


def compute_headline_metrics(
    facts: Mapping[Source, DataFrame], baseline_year: int = BASELINE_YEAR
) -> DataFrame:
    """Compare each fact table's yearly passengers (revenue for airlines) to its full baseline-year total."""
    amounts = union_all(
        fact.select(
            F.lit(FACTS[source].name).alias("fact_name"),
            fact_year(source).alias("year"),
            F.col("total_revenue" if source is AIRLINE else "total_pax").alias(
                "amount"
            ),
        )
        for source, fact in facts.items()
    )
    return (
        amounts.groupBy("fact_name", "year")
        .agg(F.count("*").alias("fact_rows"), F.sum("amount").alias("amount"))
        .withColumn(
            "baseline", baseline_year_value("amount", ["fact_name"], baseline_year)
        )
        .withColumn("recovery_pct", percent("amount", "baseline"))
    )

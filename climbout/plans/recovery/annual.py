"""Measures computed from the annual airport fact table."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climbout.functions.columns import alias_columns, unpivot_columns
from climbout.functions.ratios import percent
from climbout.model import ANNUAL, BASELINE_YEAR, PANDEMIC_YEAR, REPORT_YEAR, SECTORS
from climbout.operators.baseline import baseline_year_value, like_for_like
from climbout.operators.frames import union_all
from climbout.operators.ordering import summarize_with_median

AIRPORT_KEY = ["airport_id"]


def sector_shares() -> dict[str, Column]:
    """Return expressions for each sector's percentage of the published total. They may not sum to 100."""
    return {
        f"{sector}_pct": percent(column, "total_pax")
        for sector, column in SECTORS.items()
    }


def sum_for_year(year: int, measure: str) -> Column:
    """Return an aggregate expression that sums ``measure`` for the given year."""
    return F.sum(F.when(F.col("year") == year, F.col(measure)))


def with_baseline_pax(
    annual: DataFrame, baseline_year: int = BASELINE_YEAR
) -> DataFrame:
    """Add each airport's ``baseline_pax`` and ``recovery_pct``."""
    with_baseline = annual.withColumn(
        "baseline_pax", baseline_year_value("total_pax", AIRPORT_KEY, baseline_year)
    )
    return with_baseline.withColumn(
        "recovery_pct", percent("total_pax", "baseline_pax")
    )


def compare_to_fixed_baseline(
    annual: DataFrame, years: Collection[int], baseline_year: int = BASELINE_YEAR
) -> DataFrame:
    """Return each measure for ``years`` with its baseline, even if the baseline year is not selected."""
    baselines = {
        f"baseline_{name}": baseline_year_value(name, AIRPORT_KEY, baseline_year)
        for name in ANNUAL.metrics
    }
    unpivot_spec = {
        name: {"amount": name, "baseline": f"baseline_{name}"}
        for name in ANNUAL.metrics
    }
    return (
        annual.filter(F.col("year").isin(baseline_year, *years))
        .withColumns(baselines)
        .filter(F.col("year").isin(list(years)))
        .select("airport_id", "year", unpivot_columns("measure", unpivot_spec))
    )


def system_recovery(annual: DataFrame, baseline_year: int = BASELINE_YEAR) -> DataFrame:
    """Compare each year's system-wide total to that of all airports reporting in the baseline year."""
    return (
        annual.groupBy("year")
        .agg(
            F.count("total_pax").alias("airports"),
            F.sum("total_pax").alias("total_pax"),
        )
        .withColumn("baseline_pax", baseline_year_value("total_pax", [], baseline_year))
        .withColumn("recovery_pct", percent("total_pax", "baseline_pax"))
    )


def coverage_bridge(annual: DataFrame, baseline_year: int = BASELINE_YEAR) -> DataFrame:
    """Reconcile the system baseline to each year's total to show how coverage affects overall recovery.

    ``baseline_pax + change_pax + new_pax - silent_pax`` equals ``total_pax``. ``change_pax`` covers
    airports with a total in both years, ``new_pax`` those with no baseline total, and ``silent_pax``
    those with no total in the compared year. ``like_for_like_pct`` is the recovery of the first group only.
    """
    paired_sums = like_for_like("total_pax", "baseline_pax")
    system_baselines = {
        "baseline_airports": baseline_year_value("airports", [], baseline_year),
        "baseline_pax": baseline_year_value("total_pax", [], baseline_year),
    }
    yearly_totals = (
        with_baseline_pax(annual.filter(F.col("total_pax").isNotNull()), baseline_year)
        .groupBy("year")
        .agg(
            F.count("*").alias("airports"),
            F.sum("total_pax").alias("total_pax"),
            paired_sums.pairs.alias("steady_airports"),
            F.zeroifnull(paired_sums.amount).alias("steady_pax"),
            F.zeroifnull(paired_sums.baseline).alias("steady_baseline"),
        )
        .withColumns(
            {name: F.zeroifnull(value) for name, value in system_baselines.items()}
        )
    )
    return yearly_totals.select(
        "year",
        "steady_airports",
        (F.col("airports") - F.col("steady_airports")).alias("new_airports"),
        (F.col("baseline_airports") - F.col("steady_airports")).alias(
            "silent_airports"
        ),
        "baseline_pax",
        (F.col("steady_pax") - F.col("steady_baseline")).alias("change_pax"),
        (F.col("total_pax") - F.col("steady_pax")).alias("new_pax"),
        (F.col("baseline_pax") - F.col("steady_baseline")).alias("silent_pax"),
        "total_pax",
        percent("total_pax", "baseline_pax").alias("recovery_pct"),
        percent("steady_pax", "steady_baseline").alias("like_for_like_pct"),
    )


def airport_recovery(
    annual: DataFrame, airports: DataFrame, baseline_year: int = BASELINE_YEAR
) -> DataFrame:
    """Compare each airport's yearly total to its own baseline and flag full recovery."""
    recovery = with_baseline_pax(annual, baseline_year).join(
        airports, AIRPORT_KEY, "left"
    )
    return recovery.select(
        "airport_id",
        "year",
        "iata_code",
        "total_pax",
        "baseline_pax",
        "recovery_pct",
        (F.col("recovery_pct") - 100).alias("gap_pct"),
        (F.col("recovery_pct") >= 100).alias("is_recovered"),
    )


def sector_recovery(annual: DataFrame, baseline_year: int = BASELINE_YEAR) -> DataFrame:
    """Compute yearly recovery per airport and route sector, relative to that airport's sector baseline."""
    baselines = {
        f"baseline_{sector}": baseline_year_value(column, AIRPORT_KEY, baseline_year)
        for sector, column in SECTORS.items()
    }
    unpivot_spec = {
        sector: {"pax": column, "baseline_pax": f"baseline_{sector}"}
        for sector, column in SECTORS.items()
    }
    return (
        annual.withColumns(baselines)
        .select("airport_id", "year", unpivot_columns("sector", unpivot_spec))
        .withColumn("change_pax", F.col("pax") - F.col("baseline_pax"))
        .withColumn("recovery_pct", percent("pax", "baseline_pax"))
    )


def route_mix(annual: DataFrame) -> DataFrame:
    """Compute yearly sector shares per airport and system-wide."""
    measures = ("total_pax", *SECTORS.values())
    system_totals = annual.groupBy("year").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    combined = union_all(
        [
            annual.withColumn("scope", F.lit("airport")),
            system_totals.withColumn("scope", F.lit("system")),
        ]
    )
    return combined.select(
        "scope", "airport_id", "year", "total_pax", *alias_columns(sector_shares())
    )


def rebound_by_sector(
    annual: DataFrame, from_year: int = PANDEMIC_YEAR, to_year: int = REPORT_YEAR
) -> DataFrame:
    """Return each airport's top sector by passenger gain and the airport's share of the system rebound.

    Only airports with all three sectors in both years are included. Ties are broken by ``SECTORS`` order.
    """
    gains = {
        sector: sum_for_year(to_year, column) - sum_for_year(from_year, column)
        for sector, column in SECTORS.items()
    }
    rebounds = (
        annual.filter(F.col("year").isin(from_year, to_year))
        .groupBy("airport_id")
        .agg(*alias_columns(gains))
        .withColumn("rebound_pax", sum(map(F.col, SECTORS)))
        .filter(F.col("rebound_pax").isNotNull())
    )
    max_gain = F.greatest(*SECTORS)
    driver_sector = F.coalesce(
        *(F.when(F.col(sector) == max_gain, sector) for sector in SECTORS)
    )
    system_rebound = rebounds.agg(F.sum("rebound_pax")).scalar()
    return rebounds.select(
        "airport_id",
        "rebound_pax",
        driver_sector.alias("driver_sector"),
        max_gain.alias("driver_pax"),
        percent(max_gain, "rebound_pax").alias("driver_share_pct"),
        percent("rebound_pax", system_rebound).alias("system_share_pct"),
    )


def route_profile_recovery(
    annual: DataFrame, domestic_share_pct: int = 85, baseline_year: int = BASELINE_YEAR
) -> DataFrame:
    """Compute overall and median recovery by year and baseline route profile (domestic, mixed or unknown)."""
    baseline_domestic = F.col("baseline_domestic").cast("decimal(19,0)")
    threshold = F.col("baseline_pax").cast("decimal(19,0)") * domestic_share_pct
    profile = (
        F.when(baseline_domestic.isNull(), "unknown")
        .when(baseline_domestic * 100 > threshold, "domestic")
        .otherwise("mixed")
    )
    classified = (
        with_baseline_pax(annual, baseline_year)
        .withColumn(
            "baseline_domestic",
            baseline_year_value("domestic_pax", AIRPORT_KEY, baseline_year),
        )
        .filter((F.col("baseline_pax") > 0) & F.col("total_pax").isNotNull())
        .withColumn("profile", profile)
        .select(
            "profile", "year", "airport_id", "total_pax", "baseline_pax", "recovery_pct"
        )
    )
    agg_exprs = {
        "airports": F.count("*"),
        "total_pax": F.sum("total_pax"),
        "baseline_pax": F.sum("baseline_pax"),
    }
    summary = summarize_with_median(
        classified, ["profile", "year"], "recovery_pct", "airport_id", agg_exprs
    )
    return summary.select(
        "profile",
        "year",
        *agg_exprs,
        percent("total_pax", "baseline_pax").alias("recovery_pct"),
        F.col("median").alias("median_recovery_pct"),
    )

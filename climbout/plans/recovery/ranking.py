"""Airport rankings and distributions by recovery rate and passenger traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climbout.functions.ratios import percent
from climbout.model import BASELINE_YEAR, REPORT_YEAR
from climbout.operators.baseline import prior_year_value
from climbout.operators.frames import top_n_per_group
from climbout.operators.ordering import with_group_rank
from climbout.plans.recovery.annual import with_baseline_pax
from climbout.plans.recovery.monthly import rated_months
from climbout.plans.star.joins import with_airport

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

# Limits the rank error of percentile_approx to 1/1000 of the row count.
QUANTILE_ACCURACY = 1_000


def with_recovery_rank(df: DataFrame, group_col: str) -> DataFrame:
    """Add ``recovery_rank`` by descending ``recovery_pct`` within each group, with SQL RANK semantics."""
    with_sort_key = df.withColumn("shortfall", -F.col("recovery_pct"))
    ranked = with_group_rank(
        with_sort_key, [group_col], "shortfall", "airport_id", "recovery_rank"
    )
    return ranked.drop("shortfall")


def yearly_ranking(
    annual: DataFrame, airports: DataFrame, baseline_year: int = BASELINE_YEAR
) -> DataFrame:
    """Rank airports by recovery for each year after the baseline, including their prior-year rank."""
    recovery = (
        with_baseline_pax(annual, baseline_year)
        .filter((F.col("year") > baseline_year) & F.col("recovery_pct").isNotNull())
        .select("airport_id", "year", "recovery_pct")
    )
    prior_rank = prior_year_value("recovery_rank", ["airport_id"])
    ranked = with_recovery_rank(recovery, "year").withColumn("prior_rank", prior_rank)
    return with_airport(ranked, airports, "iata_code").select(
        "airport_id", "year", "iata_code", "recovery_pct", "recovery_rank", "prior_rank"
    )


def leaders_and_laggards(
    annual: DataFrame,
    airports: DataFrame,
    top_n: int = 3,
    year: int = REPORT_YEAR,
    baseline_year: int = BASELINE_YEAR,
) -> DataFrame:
    """Return each province's top and bottom airports by recovery, breaking ties by lowest ``airport_id``."""
    recovery = with_baseline_pax(
        annual.filter(F.col("year").isin(baseline_year, year)), baseline_year
    )
    eligible = recovery.filter(
        (F.col("year") == year)
        & (F.col("baseline_pax") > 0)
        & F.col("total_pax").isNotNull()
    )
    candidates = with_airport(eligible, airports, "province", "iata_code").withColumn(
        "side", F.explode(F.lit(["leader", "laggard"]))
    )
    sort_key = F.when(F.col("side") == "leader", -1).otherwise(1) * F.col(
        "recovery_pct"
    )
    ranked = top_n_per_group(
        candidates, ["province", "side"], [sort_key, "airport_id"], top_n
    )
    return ranked.select(
        "province", "side", "place", "airport_id", "iata_code", "recovery_pct"
    )


def largest_airports(
    totals: DataFrame, airports: DataFrame, top_n: int = 8
) -> DataFrame:
    """Return each month's busiest airports with their individual and cumulative share of total traffic."""
    active = totals.filter(F.col("total_pax") > 0)
    monthly_totals = active.groupBy("date_key").agg(
        F.sum("total_pax").alias("month_pax")
    )
    top_airports = top_n_per_group(
        active, ["date_key"], [F.desc("total_pax"), "airport_id"], top_n
    )
    cumulative_pax = F.sum("total_pax").over(
        Window.partitionBy("date_key").orderBy("place")
    )
    shares = top_airports.withColumn("so_far", cumulative_pax).join(
        F.broadcast(monthly_totals), "date_key"
    )
    return with_airport(shares, airports, "iata_code").select(
        "date_key",
        "place",
        "airport_id",
        "iata_code",
        "total_pax",
        percent("total_pax", "month_pax").alias("share_pct"),
        percent("so_far", "month_pax").alias("cumulative_pct"),
    )


def recovery_quantiles(totals: DataFrame) -> DataFrame:
    """Compute the approximate 10th, 50th and 90th percentiles of airport recovery for each month."""
    probabilities = list(QUANTILES.values())
    approx_quantiles = F.percentile_approx(
        "recovery_pct", probabilities, QUANTILE_ACCURACY
    )
    quantile_cols = (
        F.col("spread")[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    return (
        rated_months(totals)
        .groupBy("date_key")
        .agg(F.count("*").alias("airports"), approx_quantiles.alias("spread"))
        .select("date_key", "airports", *quantile_cols)
    )

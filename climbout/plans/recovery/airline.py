"""Measures computed from the national airline fact table and the per-market airline history."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climbout.functions.periods import january_key, year_of
from climbout.functions.ratios import percent, ratio
from climbout.model import ADDITIVE_AIRLINE_METRICS, BASELINE_YEAR
from climbout.operators.baseline import (
    baseline_month_value,
    baseline_year_value,
    like_for_like,
)


def recovery_by_measure(
    airline: DataFrame,
    measures: Iterable[str] = ADDITIVE_AIRLINE_METRICS,
    baseline_year: int = BASELINE_YEAR,
) -> DataFrame:
    """Compute yearly recovery for each measure relative to the same months of the baseline year."""
    paired_sums = like_for_like("amount", "baseline")
    return (
        airline.unpivot("date_key", list(measures), "measure", "amount")
        .withColumn(
            "baseline", baseline_month_value("amount", ["measure"], baseline_year)
        )
        .groupBy(year_of().alias("year"), "measure")
        .agg(
            paired_sums.pairs.cast("int").alias("months"),
            paired_sums.amount.alias("amount"),
            paired_sums.baseline.alias("baseline"),
        )
        .withColumn("recovery_pct", percent("amount", "baseline"))
    )


def revenue_recovery(
    airline: DataFrame, baseline_year: int = BASELINE_YEAR
) -> DataFrame:
    """Compare each year's revenue to the same months of the baseline year."""
    revenue = recovery_by_measure(airline, ["total_revenue"], baseline_year).drop(
        "measure"
    )
    return revenue.withColumnsRenamed(
        {"amount": "revenue", "baseline": "baseline_revenue"}
    )


def summarize_load_factors(
    airline: DataFrame, baseline_year: int = BASELINE_YEAR
) -> DataFrame:
    """Return the unweighted mean, min and max load factor per year, with the baseline year's mean."""
    return (
        airline.groupBy(year_of().alias("year"))
        .agg(
            F.count("load_factor").cast("int").alias("months"),
            F.avg("load_factor").alias("avg_lf"),
            F.min("load_factor").alias("min_lf"),
            F.max("load_factor").alias("max_lf"),
        )
        .withColumn("baseline_lf", baseline_year_value("avg_lf", [], baseline_year))
    )


def decompose_price_volume(
    history: DataFrame, baseline_year: int = BASELINE_YEAR
) -> DataFrame:
    """Decompose each market's revenue change into volume and price effects.

    The volume effect is the change in passengers times the baseline revenue per passenger.
    The price effect is the residual.
    """
    measure_cols = ["revenue", "passengers", "baseline_revenue", "baseline_passengers"]
    baselines = {
        f"baseline_{name}": baseline_month_value(name, ["geo"], baseline_year)
        for name in measure_cols[:2]
    }
    passenger_change = (F.col("passengers") - F.col("baseline_passengers")).cast(
        "double"
    )
    volume_effect = ratio(
        passenger_change * F.col("baseline_revenue"), "baseline_passengers"
    )
    price_effect = F.col("revenue") - F.col("baseline_revenue") - volume_effect
    return (
        history.filter(F.col("date_key") >= january_key(baseline_year))
        .withColumnRenamed("total_revenue", "revenue")
        .withColumns(baselines)
        .filter(year_of() > baseline_year)
        .dropna(subset=measure_cols)
        .groupBy("geo", year_of().alias("year"))
        .agg(
            F.count("*").cast("int").alias("months"),
            *(F.sum(c).alias(c) for c in measure_cols),
        )
        .withColumns({"volume_effect": volume_effect, "price_effect": price_effect})
    )


def unit_economics(history: DataFrame, first_year: int = BASELINE_YEAR) -> DataFrame:
    """Compute margin, yield, unit cost, fuel use and weighted load factor per market and year.

    Each is a ratio of sums over the months where both of its measures are non-null.
    """

    def get_paired_sums(numerator: str, denominator: str) -> tuple[Column, Column]:
        paired_sums = like_for_like(numerator, denominator)
        return paired_sums.amount, paired_sums.baseline

    expenses, revenue = get_paired_sums("total_expenses", "total_revenue")
    return (
        history.filter(F.col("date_key") >= january_key(first_year))
        .groupBy("geo", year_of().alias("year"))
        .agg(
            percent(revenue - expenses, revenue).alias("margin_pct"),
            ratio(*get_paired_sums("total_revenue", "passenger_km")).alias(
                "revenue_per_pkm"
            ),
            ratio(*get_paired_sums("total_expenses", "available_seat_km")).alias(
                "cost_per_ask"
            ),
            ratio(*get_paired_sums("fuel_consumed", "available_seat_km")).alias(
                "fuel_per_ask"
            ),
            percent(*get_paired_sums("passenger_km", "available_seat_km")).alias(
                "weighted_load_factor"
            ),
        )
    )

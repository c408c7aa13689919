"""Data quality checks on measures: component/total mismatches and invalid values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climbout.functions.columns import unpivot_columns
from climbout.functions.numbers import SUM_TYPE, fractional_sum
from climbout.functions.ratios import percent
from climbout.model import (
    ADDITIVE_AIRLINE_METRICS,
    AIRLINE,
    MONTHLY,
    MONTHLY_IDENTITIES,
    SECTORS,
    Source,
)
from climbout.operators.frames import union_all
from climbout.operators.pivot import pivot_metrics, with_date_key
from climbout.plans.star.facts import PLACE_MONTH_KEY, is_national, resolve_airports
from climbout.schemas import FACTS


def sector_variance() -> Column:
    return _sum_columns(SECTORS.values()) - F.col("total_pax")


def find_sector_total_mismatches(annual: DataFrame) -> DataFrame:
    """Return annual fact rows whose sectors do not sum to the published total. Nulls are not treated as 0."""
    columns = ("airport_id", "year", *SECTORS.values(), "total_pax")
    return annual.select(*columns, sector_variance().alias("variance")).filter(
        F.col("variance") != 0
    )


def find_nonpositive_totals(annual: DataFrame) -> DataFrame:
    """Return annual fact rows with a zero or negative total, which indicates a load or parsing failure."""
    return annual.filter(F.col("total_pax") <= 0).select(
        "airport_id", "year", "total_pax"
    )


def find_monthly_total_mismatches(monthly: DataFrame) -> DataFrame:
    """Return monthly fact rows whose components do not sum to the passenger total or the screened total."""
    rules = {
        name: {"component_sum": _sum_columns(components), "published_total": total}
        for name, (total, components) in MONTHLY_IDENTITIES.items()
    }
    return (
        monthly.select("airport_id", "date_key", unpivot_columns("rule_name", rules))
        .withColumn("variance", F.col("component_sum") - F.col("published_total"))
        .filter(F.col("variance") != 0)
    )


def find_fractional_sums(
    stg_monthly: DataFrame, stg_airline: DataFrame, airports: DataFrame
) -> DataFrame:
    """Return exact sums that would be truncated in the integer columns of the two monthly fact tables."""

    def check_source(
        df: DataFrame, source: Source, metrics: Mapping[str, str]
    ) -> DataFrame:
        return (
            pivot_metrics(
                with_date_key(df, source),
                PLACE_MONTH_KEY,
                metrics,
                total=fractional_sum,
            )
            .unpivot(list(PLACE_MONTH_KEY), list(metrics), "measure", "exact_sum")
            .filter(F.col("exact_sum").isNotNull())
            .withColumn("fact_name", F.lit(FACTS[source].name))
        )

    monthly = resolve_airports(
        check_source(stg_monthly, MONTHLY, MONTHLY.metrics), airports, MONTHLY
    )
    airline = check_source(stg_airline, AIRLINE, ADDITIVE_AIRLINE_METRICS).filter(
        is_national()
    )
    return union_all([monthly, airline]).select(
        "fact_name",
        "airport_id",
        "date_key",
        "measure",
        F.col("exact_sum").cast("decimal(38,6)"),
    )


def find_load_factor_mismatches(
    history: DataFrame, tolerance_points: int = 1
) -> DataFrame:
    """Return months whose load factor differs from passenger-km / seat-km by more than the tolerance.

    The comparison is cross-multiplied in decimals, so a difference equal to the tolerance always passes.
    """
    passenger_km = F.col("passenger_km").cast("decimal(19,0)")
    seat_km = F.col("available_seat_km").cast("decimal(19,0)")
    scaled_diff = F.abs(
        F.col("load_factor").cast(SUM_TYPE) * seat_km - passenger_km * 100
    )
    implied_load_factor = percent("passenger_km", "available_seat_km").alias(
        "implied_load_factor"
    )
    mismatches = history.filter(
        (seat_km > 0) & (scaled_diff > seat_km * tolerance_points)
    )
    return mismatches.select("geo", "date_key", "load_factor", implied_load_factor)


def _sum_columns(measures: Iterable[str]) -> Column:
    return reduce(add, map(F.col, measures))

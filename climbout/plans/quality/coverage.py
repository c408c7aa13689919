"""Completeness checks for the fact tables: missing rows, null measures and the reasons for nulls."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climbout.functions.columns import alias_columns, unpivot_columns
from climbout.functions.numbers import is_number
from climbout.functions.periods import month_index, months_since, year_of
from climbout.functions.ratios import percent_to_one_decimal
from climbout.model import (
    ANNUAL_YEARS,
    FIRST_MONTH,
    MONTHLY,
    MONTHLY_IDENTITIES,
    NOT_AVAILABLE,
    SUPPRESSED,
    Source,
)
from climbout.operators.frames import union_all
from climbout.operators.pivot import with_date_key
from climbout.plans.star.calendar import last_month
from climbout.plans.star.facts import PLACE_MONTH_KEY, fact_year, resolve_airports
from climbout.schemas import FACTS

# Classifications of a measure's staging rows, from lowest to highest precedence.
EVIDENCE_LEVELS = ("absent", "unexplained", "not_available", "suppressed", "number")


def find_missing_airport_months(
    monthly: DataFrame, airports: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Find each airport's calendar months with no fact row, classified by position in its history.

    Each airport's months are collected into a small array, so only the gaps are exploded into rows.
    """
    reported = monthly.groupBy("airport_id").agg(
        F.collect_list("date_key").alias("reported")
    )
    all_months = calendar.agg(F.collect_list("date_key")).scalar()
    gaps = F.array_except(all_months, F.coalesce("reported", F.array()))
    gap_kind = (
        F.when(F.col("first").isNull(), "never_reported")
        .when(F.col("date_key") < F.col("first"), "before_first")
        .when(F.col("date_key") > F.col("last"), "after_last")
        .otherwise("inside")
    )
    return (
        airports.join(reported, "airport_id", "left")
        .withColumns(
            {
                "first": F.array_min("reported"),
                "last": F.array_max("reported"),
                "gaps": gaps,
            }
        )
        .withColumn("date_key", F.explode("gaps"))
        .select("airport_id", "date_key", gap_kind.alias("gap_kind"))
    )


def find_missing_airport_years(
    annual: DataFrame, monthly: DataFrame, airports: DataFrame
) -> DataFrame:
    """Find airport-years with no annual fact row. Monthly rows for such a year suggest a name mismatch."""
    join_keys = ["airport_id", "year"]
    expected = airports.withColumn("year", F.explode(F.lit(list(ANNUAL_YEARS))))
    monthly_counts = monthly.groupBy("airport_id", year_of().alias("year")).count()
    missing = expected.join(annual, join_keys, "left_anti").join(
        monthly_counts, join_keys, "left"
    )
    return missing.select(
        *join_keys, "geo_name_annual", F.zeroifnull("count").alias("monthly_rows")
    )


def get_latest_period(
    totals: DataFrame, airports: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return each airport's latest month with a passenger total and its lag behind the calendar."""
    latest = totals.groupBy("airport_id").agg(F.max("date_key").alias("latest_key"))
    return (
        airports.join(latest, "airport_id", "left")
        .withColumn("newest", last_month(calendar))
        .select(
            "airport_id",
            "latest_key",
            months_since(FIRST_MONTH, "latest_key").alias("month_offset"),
            (month_index("newest") - month_index("latest_key")).alias("months_behind"),
        )
    )


def compute_null_rates(facts: Mapping[Source, DataFrame]) -> DataFrame:
    """Compute the null rate of each measure by year."""

    def profile_nulls(source: Source, fact: DataFrame) -> DataFrame:
        null_counts = (
            F.count_if(F.col(name).isNull()).alias(name) for name in source.metrics
        )
        return (
            fact.groupBy(fact_year(source).alias("year"))
            .agg(F.count("*").alias("fact_rows"), *null_counts)
            .unpivot(
                ["year", "fact_rows"], list(source.metrics), "measure", "null_rows"
            )
            .select(
                F.lit(FACTS[source].name).alias("fact_name"),
                "measure",
                "year",
                "fact_rows",
                "null_rows",
                percent_to_one_decimal("null_rows", "fact_rows").alias("pct_null"),
            )
        )

    return union_all(profile_nulls(source, fact) for source, fact in facts.items())


def strongest_evidence(label: str) -> Column:
    """Return an aggregate expression for the highest ``EVIDENCE_LEVELS`` index among a metric's staging rows."""
    level = (
        F.when(is_number("raw_value"), EVIDENCE_LEVELS.index("number"))
        .when(F.col("status") == SUPPRESSED, EVIDENCE_LEVELS.index("suppressed"))
        .when(F.col("status") == NOT_AVAILABLE, EVIDENCE_LEVELS.index("not_available"))
        .otherwise(EVIDENCE_LEVELS.index("unexplained"))
    )
    return F.max(
        F.when(F.col("metric") == label, level).otherwise(
            EVIDENCE_LEVELS.index("absent")
        )
    )


def classify_null_measures(stg_monthly: DataFrame, airports: DataFrame) -> DataFrame:
    """Return each null measure in the monthly fact table with its staging row count and null reason."""
    agg_exprs = [
        F.struct(
            F.count_if(F.col("metric") == label).alias("source_rows"),
            strongest_evidence(label).alias("evidence"),
        ).alias(name)
        for name, label in MONTHLY.metrics.items()
    ]
    fields_by_measure = {
        name: {"source_rows": f"{name}.source_rows", "evidence": f"{name}.evidence"}
        for name in MONTHLY.metrics
    }
    null_measures = (
        with_date_key(stg_monthly, MONTHLY)
        .groupBy(*PLACE_MONTH_KEY)
        .agg(*agg_exprs)
        .select(*PLACE_MONTH_KEY, unpivot_columns("measure", fields_by_measure))
        .filter(F.col("evidence") < EVIDENCE_LEVELS.index("number"))
    )
    reason = F.get(F.lit(list(EVIDENCE_LEVELS)), F.col("evidence"))
    return resolve_airports(null_measures, airports, MONTHLY).select(
        "airport_id", "date_key", "measure", "source_rows", reason.alias("reason")
    )


def find_derivable_suppressions(
    stg_monthly: DataFrame, airports: DataFrame
) -> DataFrame:
    """Find suppressed measures that can be derived from other measures in the monthly fact table.

    A measure is exposed if it is the only unknown in an identity, either directly or after solving
    the other identity for the passenger total they share. The values themselves are not returned.
    """
    evidence = {
        name: strongest_evidence(label) for name, label in MONTHLY.metrics.items()
    }

    def is_derivable(measure: str, is_known: Mapping[str, Column]) -> Column:
        identities = ({total, *parts} for total, parts in MONTHLY_IDENTITIES.values())
        other_terms = (
            sorted(names - {measure}) for names in identities if measure in names
        )
        return reduce(
            or_, (reduce(and_, map(is_known.get, names)) for names in other_terms)
        )

    is_known = {
        name: F.col(name) == EVIDENCE_LEVELS.index("number") for name in evidence
    }
    is_known["total_pax"] = is_known["total_pax"] | is_derivable("total_pax", is_known)
    exposure_flags = {
        name: {
            "exposed": (F.col(name) == EVIDENCE_LEVELS.index("suppressed"))
            & is_derivable(name, is_known)
        }
        for name in evidence
    }
    exposed_measures = (
        with_date_key(stg_monthly, MONTHLY)
        .groupBy(*PLACE_MONTH_KEY)
        .agg(*alias_columns(evidence))
        .select(*PLACE_MONTH_KEY, unpivot_columns("measure", exposure_flags))
        .filter("exposed")
    )
    return resolve_airports(exposed_measures, airports, MONTHLY).select(
        "airport_id", "date_key", "measure"
    )

"""Data quality checks for staging rows that are dropped during the load.

Rows are aggregated by ``geo`` before joining to the airport list, so each name is looked up once
and a name shared by several airports never inflates a count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climbout.functions.columns import unpivot_columns
from climbout.functions.numbers import is_number
from climbout.functions.periods import is_valid_period
from climbout.model import (
    AIRLINE,
    ANNUAL,
    ANNUAL_YEARS,
    FIRST_MONTH,
    MONTHLY,
    NATION,
    Source,
)
from climbout.operators.pivot import with_period_key
from climbout.plans.star.facts import listed_names


def required_nulls(rows: DataFrame, source: Source, airports: DataFrame) -> DataFrame:
    """Count nulls in each required column, both overall and for rows with an accepted ``geo``."""
    null_conditions = {
        name: F.col(name).isNull() for name in ("ref_date", "geo", "metric")
    }
    null_conditions["period_key"] = ~is_valid_period(source)
    counts_by_geo = (
        rows.filter(F.greatest(*null_conditions.values()))
        .groupBy("geo")
        .agg(
            *(
                F.count_if(condition).alias(f"null_{name}")
                for name, condition in null_conditions.items()
            )
        )
    )
    agg_exprs = [
        F.struct(
            F.zeroifnull(F.sum(f"null_{name}")).alias("all"),
            F.zeroifnull(F.sum(F.when(F.col("accepted"), F.col(f"null_{name}")))).alias(
                "accepted"
            ),
        ).alias(name)
        for name in null_conditions
    ]
    unpivot_spec = {
        name: {"null_rows": f"{name}.all", "accepted_null_rows": f"{name}.accepted"}
        for name in null_conditions
    }
    flagged = _flag_accepted(counts_by_geo, source, airports, "accepted")
    return flagged.agg(*agg_exprs).select(unpivot_columns("column_name", unpivot_spec))


def row_outcomes(rows: DataFrame, source: Source, airports: DataFrame) -> DataFrame:
    """Count staging rows by outcome: loaded, or the first drop reason that applies."""
    period = F.col("period_key")
    out_of_range = {
        ANNUAL: ~period.isin(list(ANNUAL_YEARS)),
        MONTHLY: F.lit(False),
        AIRLINE: period < FIRST_MONTH,
    }
    outcome_if_accepted = (
        F.when(period.isNull(), "unreadable_period")
        .when(out_of_range[source], "out_of_range")
        .when(
            ~F.col("metric").isin(*source.metrics.values()).eqNullSafe(True),
            "unmapped_metric",
        )
        .when(~is_number("raw_value"), "no_number")
        .otherwise("loaded")
    )
    counts_by_geo = (
        with_period_key(rows, source)
        .groupBy("geo", outcome_if_accepted.alias("outcome"))
        .count()
    )
    outcome = F.when(F.col("accepted"), F.col("outcome")).otherwise("unlisted_place")
    flagged = _flag_accepted(counts_by_geo, source, airports, "accepted")
    return flagged.groupBy(outcome.alias("outcome")).agg(
        F.sum("count").alias("row_count")
    )


def find_unmatched_names(
    rows: DataFrame, source: Source, airports: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return each ``geo`` with no airport match for this source, with ``row_count`` and ``extra_aggs``."""
    rows_with_geo = rows.filter(F.col("geo").isNotNull())
    counts_by_geo = rows_with_geo.groupBy("geo").agg(
        F.count("*").alias("row_count"), *extra_aggs
    )
    flagged = _flag_accepted(counts_by_geo, source, airports, "accepted")
    return flagged.filter(~F.col("accepted")).drop("accepted")


def unmatched_places(rows: DataFrame, source: Source, airports: DataFrame) -> DataFrame:
    """Return unmatched names with their period range, flagging those listed for the other source."""
    period_range = F.min("period_key").alias("first_period"), F.max("period_key").alias(
        "last_period"
    )
    unmatched = find_unmatched_names(
        with_period_key(rows, source), source, airports, *period_range
    )
    other_source = MONTHLY if source is ANNUAL else ANNUAL
    return _flag_accepted(unmatched, other_source, airports, "in_other_column")


def _flag_accepted(
    df: DataFrame, source: Source, airports: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether the source's load accepts ``geo``."""
    if source.name_column is None:
        return df.withColumn(flag_col, F.col("geo").eqNullSafe(NATION))
    geo_lookup = listed_names(airports, source).withColumn(flag_col, F.lit(True))
    return df.join(geo_lookup, "geo", "left").withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )

"""Build the three fact tables by pivoting staging.

The airport dimension grows with the data, so it may be too large to broadcast. Staging is therefore
pre-aggregated by place name before joining to airports: the join gets one row per place and period,
however many rows a hub has. Spark broadcasts the dimension if it turns out to be small enough.
Loads of stored facts also encode names as integers to shrink the shuffle, if the lookup fits in memory.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climbout.functions.numbers import (
    exact_sum,
    sum_of_whole_parts,
    truncate_toward_zero,
)
from climbout.functions.periods import is_valid_period, year_of
from climbout.model import (
    ADDITIVE_AIRLINE_METRICS,
    AIRLINE,
    ANNUAL,
    ANNUAL_YEARS,
    FIRST_MONTH,
    MONTHLY,
    NATION,
    Source,
)
from climbout.operators.constraints import conform_to_schema
from climbout.operators.pivot import metric_total, pivot_metrics, with_date_key
from climbout.operators.skew import FAN_OUT_ROWS_PER_SHARD, salted_join
from climbout.schemas import (
    FACT_AIRLINE_MONTHLY,
    FACT_AIRPORT_ANNUAL,
    FACT_AIRPORT_MONTHLY,
)

PLACE_MONTH_KEY = ("geo", "date_key")
TOTAL_PASSENGERS = {"total_pax": MONTHLY.metrics["total_pax"]}

# Memory limit for the broadcast place name lookup, and the per-entry overhead excluding the name.
LOOKUP_BYTES = 128 << 20
ENTRY_BYTES = 64


def place_names(airports: DataFrame, source: Source, *columns: str) -> DataFrame:
    """Map each ``airport_id`` to the ``geo`` name used by the given source."""
    return airports.select(
        "airport_id", F.col(source.name_column).alias("geo"), *columns
    )


def listed_names(airports: DataFrame, source: Source) -> DataFrame:
    return place_names(airports, source).select("geo").distinct()


def resolve_airports(
    totals: DataFrame, airports: DataFrame, source: Source, *columns: str
) -> DataFrame:
    """Add ``airport_id`` and other airport columns to per-place totals, joining on exact name.

    Unmatched places are dropped. A shared name fans out to every airport that uses it.
    """
    names = place_names(airports, source, *columns)
    return salted_join(
        names,
        totals,
        ["geo"],
        null_safe=False,
        spread_by="airport_id",
        rows_per_shard=FAN_OUT_ROWS_PER_SHARD,
    )


def truncate_measures(airport_totals: DataFrame, measures: Iterable[str]) -> DataFrame:
    """Truncate the exact totals of matched airports to 64-bit integers.

    An unmatched place's total could overflow. Making the expression depend on ``airport_id`` stops Spark
    from pushing it below the join along with a downstream filter.
    """
    return airport_totals.withColumns(
        {
            name: F.when(F.isnotnull("airport_id"), truncate_toward_zero(name))
            for name in measures
        }
    )


def fact_airport_annual(
    stg_annual: DataFrame,
    airports: DataFrame,
    years: Iterable[int] | None = ANNUAL_YEARS,
) -> DataFrame:
    """Aggregate five measures per airport and year, truncating before summing. ``years=None`` selects all years."""
    year_filter = (
        is_valid_period(ANNUAL)
        if years is None
        else F.col("ref_date").isin([f"{year:04d}" for year in years])
    )
    with_year = stg_annual.filter(year_filter).withColumn(
        "year", F.col("ref_date").try_cast("int")
    )
    totals = pivot_metrics(
        with_year, ["geo", "year"], ANNUAL.metrics, total=sum_of_whole_parts
    )
    return conform_to_schema(
        truncate_measures(resolve_airports(totals, airports, ANNUAL), ANNUAL.metrics),
        FACT_AIRPORT_ANNUAL,
    )


def fact_airport_monthly(stg_monthly: DataFrame, airports: DataFrame) -> DataFrame:
    """Aggregate six measures per airport and month. Values are summed exactly, then truncated."""
    totals = pivot_metrics(
        with_date_key(stg_monthly, MONTHLY),
        PLACE_MONTH_KEY,
        MONTHLY.metrics,
        total=exact_sum,
    )
    return conform_to_schema(
        truncate_measures(resolve_airports(totals, airports, MONTHLY), MONTHLY.metrics),
        FACT_AIRPORT_MONTHLY,
    )


def filter_by_measures(
    staging: DataFrame, source: Source, measures: Collection[str]
) -> DataFrame:
    """Filter staging to the given measures. The predicate is pushed down to the Parquet reader."""
    return staging.filter(
        F.col("metric").isin([source.metrics[name] for name in measures])
    )


def unreadable_period_rows(stg_monthly: DataFrame, airports: DataFrame) -> DataFrame:
    """Return known airports' rows that the monthly fact excludes for an invalid period, without join fan-out."""
    invalid_rows = stg_monthly.filter(~is_valid_period(MONTHLY))
    return salted_join(
        invalid_rows, listed_names(airports, MONTHLY), ["geo"], "left_semi"
    )


def build_airline_history(stg_airline: DataFrame) -> DataFrame:
    """Aggregate eight measures per raw place name and month, with a ``source_rows`` count.

    All measures except the load factor are truncated after summing.
    """
    totals = pivot_metrics(
        with_date_key(stg_airline.filter(F.col("geo").isNotNull()), AIRLINE),
        PLACE_MONTH_KEY,
        ADDITIVE_AIRLINE_METRICS,
        F.count("*").alias("source_rows"),
        metric_total(AIRLINE.metrics["load_factor"], exact_sum)
        .cast("double")
        .alias("load_factor"),
    )
    return totals.select(*PLACE_MONTH_KEY, "source_rows", *AIRLINE.metrics)


def is_national(nation: str = NATION, first_month: int = FIRST_MONTH) -> Column:
    """Build the airline fact's filter: national rows from ``first_month`` onward."""
    return (F.col("geo") == nation) & (F.col("date_key") >= first_month)


def fact_airline_monthly(
    stg_airline: DataFrame, nation: str = NATION, first_month: int = FIRST_MONTH
) -> DataFrame:
    """Build the national monthly airline fact table. Spark pushes the filter down to the scan."""
    national = build_airline_history(stg_airline).filter(
        is_national(nation, first_month)
    )
    return conform_to_schema(national, FACT_AIRLINE_MONTHLY)


def encode_place_names(
    staging: DataFrame, airports: DataFrame, source: Source
) -> tuple[DataFrame, DataFrame]:
    """Dictionary-encode place names as integers in staging and airports, dropping unmatched staging rows.

    Names make up half of a fact load's shuffle. If the lookup is too large to broadcast, return both inputs unchanged.
    """
    names = place_names(airports, source)
    (size_bytes,) = names.agg(
        F.zeroifnull(F.sum(F.octet_length("geo") + ENTRY_BYTES))
    ).first()
    if size_bytes > LOOKUP_BYTES:
        return staging, airports
    place_ids = F.broadcast(
        names.groupBy("geo").agg(F.min("airport_id").alias("_place"))
    )

    def encode_geo(rows: DataFrame, output_col: str) -> DataFrame:
        return (
            rows.join(place_ids, "geo")
            .drop("geo")
            .withColumnRenamed("_place", output_col)
        )

    return encode_geo(staging, "geo"), F.broadcast(
        encode_geo(names, source.name_column)
    )


def build_fact(
    source: Source, staging: DataFrame, airports: DataFrame | None
) -> DataFrame:
    """Build the fact table for a source. ``airports`` is not required for the airline source."""
    if source is AIRLINE:
        return fact_airline_monthly(staging)
    staging, airports = encode_place_names(staging, airports, source)
    return (fact_airport_annual if source is ANNUAL else fact_airport_monthly)(
        staging, airports
    )


def fact_period(source: Source) -> Column:
    return F.col("year" if source is ANNUAL else "date_key")


def fact_year(source: Source) -> Column:
    return F.col("year") if source is ANNUAL else year_of()


def fact_passengers(source: Source) -> Column:
    return F.col("passengers" if source is AIRLINE else "total_pax")

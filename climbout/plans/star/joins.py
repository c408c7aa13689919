"""Left joins from fact tables to their dimensions, preserving every fact row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climbout.model import MONTHLY

PLACE_COLUMNS = ("iata_code", "city", "province")
YEAR_FLAGS = ("is_baseline", "is_pandemic")


def with_airport(df: DataFrame, airports: DataFrame, *columns: str) -> DataFrame:
    """Add airport attributes. The dimension's size is unbounded, so the join strategy is left to Spark."""
    return df.join(airports.select("airport_id", *columns), "airport_id", "left")


def star_join_monthly(
    monthly: DataFrame, airports: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Add airport and date attributes to the monthly facts. Unmatched months get null date attributes."""
    joined = with_airport(monthly, airports, *PLACE_COLUMNS).join(
        F.broadcast(calendar), "date_key", "left"
    )
    date_columns = ("year", "month_name", "quarter", *YEAR_FLAGS)
    return joined.select(
        "airport_id", "date_key", *PLACE_COLUMNS, *date_columns, *MONTHLY.metrics
    )


def star_join_annual(
    annual: DataFrame, airports: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Add airport attributes and year flags to the annual facts.

    The date dimension is aggregated to year grain first to avoid a twelvefold join fan-out.
    """
    years = calendar.groupBy("year", *YEAR_FLAGS).count()
    joined = with_airport(annual, airports, *PLACE_COLUMNS).join(
        F.broadcast(years), "year", "left"
    )
    month_count = F.coalesce("count", F.lit(0)).cast("int").alias("calendar_months")
    measures = ("total_pax", "passenger_flights")
    return joined.select(
        "airport_id", "year", *PLACE_COLUMNS, month_count, *YEAR_FLAGS, *measures
    )

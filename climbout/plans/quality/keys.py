"""Key uniqueness and referential integrity checks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climbout.model import AIRLINE, ANNUAL, FIRST_MONTH, MONTHLY, Source
from climbout.operators.constraints import find_orphan_keys, find_duplicate_keys
from climbout.operators.frames import union_all
from climbout.plans.star.facts import fact_passengers
from climbout.schemas import FACTS, Table

AIRPORT_KEYS = ("iata_code", "geo_name_annual", "geo_name_monthly")


def find_duplicate_ids(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return the duplicate primary key values in each table.

    ``distinct_rows`` is 1 for exact duplicates (a redelivered row) and greater for conflicting records.
    """

    def find_duplicates(table: Table, df: DataFrame) -> DataFrame:
        ((key,),) = table.keys
        return (
            df.groupBy(*table.columns)
            .count()
            .groupBy(F.col(key).alias("key_value"))
            .agg(F.sum("count").alias("row_count"), F.count("*").alias("distinct_rows"))
            .filter(F.col("row_count") > 1)
            .select(
                F.lit(table.name).alias("table_name"),
                F.lit(key).alias("column_name"),
                "*",
            )
        )

    return union_all(find_duplicates(table, df) for table, df in tables.items())


def find_duplicate_airport_keys(airports: DataFrame) -> DataFrame:
    """Return codes and source names shared by multiple airports. A shared name double-counts traffic."""
    key_values = airports.unpivot(
        "airport_id", list(AIRPORT_KEYS), "column_name", "shared_text"
    )
    return find_duplicate_keys(
        key_values,
        ["column_name", "shared_text"],
        F.min("airport_id").alias("first_airport_id"),
        F.max("airport_id").alias("last_airport_id"),
    )


def count_foreign_key_orphans(
    facts: Mapping[Source, DataFrame], airports: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Count orphan fact rows and distinct orphan key values for each of the four foreign keys."""
    foreign_keys = (
        (ANNUAL, "airport_id", airports),
        (MONTHLY, "airport_id", airports),
        (MONTHLY, "date_key", calendar),
        (AIRLINE, "date_key", calendar),
    )
    return union_all(
        find_orphan_keys(facts[source], dimension, key).agg(
            F.lit(FACTS[source].name).alias("fact_name"),
            F.lit(key).alias("column_name"),
            F.zeroifnull(F.sum("orphan_rows")).alias("orphan_rows"),
            F.count("*").alias("orphan_keys"),
        )
        for source, key, dimension in foreign_keys
    )


def find_orphan_dates(
    monthly: DataFrame, airline: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return fact months missing from the calendar, with the passengers an inner join would drop."""
    side = F.when(F.col("date_key") < FIRST_MONTH, "before").otherwise("after")

    def find_orphans(source: Source, fact: DataFrame) -> DataFrame:
        passengers = F.sum(fact_passengers(source)).alias("passengers")
        return find_orphan_keys(
            fact, F.broadcast(calendar), "date_key", passengers
        ).select(
            F.lit(FACTS[source].name).alias("fact_name"),
            "date_key",
            side.alias("side"),
            "orphan_rows",
            "passengers",
        )

    return union_all([find_orphans(MONTHLY, monthly), find_orphans(AIRLINE, airline)])

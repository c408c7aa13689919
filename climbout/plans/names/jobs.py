"""Jobs that help correct the airport list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climbout.model import ANNUAL, MONTHLY
from climbout.plans.names import matching
from climbout.schemas import AIRPORT_EDITS
from climbout.sources.tables import Tables


def suggest_airport_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the best-matching listed airport for each unmatched monthly place name."""
    tables = Tables(spark, data_dir)
    return matching.suggest_airports(tables.staging(MONTHLY), tables.airports)


def group_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the spelling variants of each place across both sources, the airport list and its edits."""
    tables = Tables(spark, data_dir)
    staging_tables = [tables.staging(ANNUAL), tables.staging(MONTHLY)]
    return matching.group_name_variants(
        staging_tables, [tables.airports, tables.read(AIRPORT_EDITS)]
    )


def traffic_lost_to_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the screened passengers dropped per airport because of unmatched spelling variants."""
    tables = Tables(spark, data_dir)
    return matching.compute_dropped_traffic(tables.staging(MONTHLY), tables.airports)

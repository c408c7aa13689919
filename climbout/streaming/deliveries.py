"""Streaming ingestion of CSV deliveries into the staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climbout.plans.staging.loading import write_staging
from climbout.schemas import SOURCE_FILES
from climbout.sources.deliveries import read_delivery_table
from climbout.sources.warehouse import TableFiles, Warehouse
from climbout.streaming.runner import Stream


def append_deliveries(warehouse: Warehouse, files: DataFrame) -> dict[str, TableFiles]:
    """Append a micro-batch's records to the staging tables and quarantine its rejected records."""
    written_files = write_staging(warehouse, read_delivery_table(files))
    return {
        name: warehouse.extended(name, new_files)
        for name, new_files in written_files.items()
    }


def period_coverage(records: DataFrame) -> DataFrame:
    """Count staged rows, non-null values and distinct files per dataset and raw period."""
    return records.groupBy("dataset", "ref_date").agg(
        F.count("*").alias("staged_rows"),
        F.count("raw_value").alias("valued_rows"),
        F.count_distinct("file_id").alias("file_count"),
    )


DELIVERIES = Stream("deliveries", SOURCE_FILES, append_deliveries)

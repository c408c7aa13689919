"""Jobs that load, profile and repair the staging tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from climbout.model import AIRLINE, ANNUAL, MONTHLY
from climbout.plans.staging import loading, profile, repair
from climbout.schemas import SOURCE_FILES
from climbout.sources.tables import Tables
from climbout.sources.warehouse import Warehouse


def stage_source_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Load the CSV deliveries unchanged into the three staging tables, and quarantine invalid ones.

    Deliveries are read from the ``source_files`` table or the ``<csv_dir>/<dataset>`` directories.
    """
    warehouse = Warehouse(spark, out_dir)
    lines = Tables(spark, data_dir).delivery_lines(csv_dir)
    warehouse.publish(loading.write_staging(warehouse, lines))
    return loading.read_staged_records(warehouse)


def dq_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each CSV delivery's acceptance status, staged and rejected line counts, and any file it duplicates."""
    return loading.audit_deliveries(Tables(spark, data_dir).read(SOURCE_FILES))


def validate_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the staging columns, then count rows, status flags, invalid periods and duplicates."""
    return profile.for_each_source(
        Tables(spark, data_dir).checked_staging(), profile.validate
    )


def normalize_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all staging into one typed long-format table, with the reason for each missing value."""
    return profile.for_each_source(
        Tables(spark, data_dir).all_staging(), profile.normalize
    )


def check_repeated_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate staging cells, which the fact loads would silently sum."""
    return profile.for_each_source(
        Tables(spark, data_dir).all_staging(), profile.repeated_cells
    )


def repair_staging(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a standardized, deduplicated copy of staging and quarantine conflicting rows."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    repaired = profile.for_each_source(
        tables.all_staging(), partial(repair.repair_rows, airports=tables.airports)
    )
    warehouse.publish(repair.write_clean_copy(warehouse, repaired))
    return warehouse.read(repair.CLEAN_TABLE)


def dq_status_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count annual staging rows per status flag."""
    return profile.audit_statuses(Tables(spark, data_dir).staging(ANNUAL))


def dq_period_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each month string parses under both century rules, and flag unparseable ones."""
    tables = Tables(spark, data_dir)
    staging = {source: tables.staging(source) for source in (MONTHLY, AIRLINE)}
    return profile.for_each_source(staging, lambda rows, _: profile.audit_periods(rows))


def dq_metric_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List metric labels and units to identify unmapped labels and mixed units."""
    return profile.for_each_source(
        Tables(spark, data_dir).all_staging(), profile.metric_labels
    )


def approx_staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct place and series counts per source and year in a single scan."""
    return profile.for_each_source(
        Tables(spark, data_dir).all_staging(), profile.approx_coverage
    )

"""Data quality jobs for the star schema and the loads that populate it."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from climbout.model import AIRLINE, ANNUAL, MONTHLY
from climbout.plans.quality import coverage, dropped_rows, keys, suite, units, values
from climbout.plans.releases.airport_edits import apply_edits, get_latest_edits
from climbout.plans.releases.maintenance import StarMaintainer
from climbout.plans.staging.profile import for_each_source
from climbout.plans.star.facts import build_airline_history
from climbout.plans.star.model import Star
from climbout.schemas import AIRPORT_EDITS, AIRPORT_LIST, MONTHLY_RELEASES, REPORT_VIEWS
from climbout.sources.tables import Tables
from climbout.sources.warehouse import Warehouse


def dq_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    skip_rebuild: bool = False,
) -> DataFrame:
    """Rebuild the star schema, run the ten quality checks on the stored tables, and write the report.

    The rebuild preserves previously applied edits and releases. With ``skip_rebuild``, the checks run
    against the existing tables in ``out_dir``.
    """
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    if not skip_rebuild:
        maintainer = StarMaintainer(tables, warehouse)
        maintainer.rebuild(keep_changes=maintainer.has_changes)
    report = suite.build_quality_report(
        Star(spark, warehouse.root), tables.staging(ANNUAL)
    )
    return warehouse.replace(suite.REPORT_TABLE, report)


def dq_orphan_monthly_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly fact rows with no match in the airport dimension."""
    star = Star(spark, data_dir)
    return suite.orphan_rows(
        star.monthly, star.airports, "airport_id", "orphan_airport_monthly_rows"
    )


def dq_orphan_monthly_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly airport fact rows with no match in the calendar dimension."""
    star = Star(spark, data_dir)
    return suite.orphan_rows(
        star.monthly, star.calendar, "date_key", "orphan_airport_monthly_dates"
    )


def dq_orphan_airline_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count airline fact rows with no match in the calendar dimension."""
    star = Star(spark, data_dir)
    return suite.orphan_rows(
        star.airline, star.calendar, "date_key", "orphan_airline_monthly_dates"
    )


def dq_null_pct_total_pax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of monthly airport fact rows with a null passenger total."""
    return Star(spark, data_dir).monthly.agg(
        suite.null_percent("total_pax").alias("pct_null_total_pax")
    )


def dq_null_pct_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of airline fact rows with null revenue."""
    return Star(spark, data_dir).airline.agg(
        suite.null_percent("total_revenue").alias("pct_null_revenue")
    )


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys in airports, edits, release notices and saved views."""
    tables = Tables(spark, data_dir)
    keyed_tables = (AIRPORT_LIST, AIRPORT_EDITS, MONTHLY_RELEASES, REPORT_VIEWS)
    return keys.find_duplicate_ids(
        {table: tables.read(table) for table in keyed_tables}
    )


def check_airport_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IATA codes and source names shared by multiple airports."""
    return keys.find_duplicate_airport_keys(Tables(spark, data_dir).airports)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orphans of each foreign key if the airport edits are applied without a reload."""
    star = Star(spark, data_dir)
    edited_airports = apply_edits(
        star.airports, get_latest_edits(star.read(AIRPORT_EDITS))
    )
    return keys.count_foreign_key_orphans(
        star.all_facts(), edited_airports, star.calendar
    )


def dq_orphan_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List fact months missing from the calendar, with the traffic an inner join would drop."""
    star = Star(spark, data_dir)
    return keys.find_orphan_dates(star.monthly, star.airline, star.calendar)


def dq_missing_airport_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """List airport and calendar month combinations with no monthly fact row."""
    star = Star(spark, data_dir)
    return coverage.find_missing_airport_months(
        star.monthly, star.airports, star.calendar
    )


def dq_missing_airport_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """List airport-years with no annual fact row, and whether they have monthly data."""
    star = Star(spark, data_dir)
    return coverage.find_missing_airport_years(star.annual, star.monthly, star.airports)


def latest_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each airport's latest reported month and its lag behind the latest release."""
    star = Star(spark, data_dir)
    return coverage.get_latest_period(star.monthly_totals, star.airports, star.calendar)


def dq_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness of every fact measure by year to detect spikes in nulls."""
    return coverage.compute_null_rates(Star(spark, data_dir).all_facts())


def dq_gap_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify nulls in the monthly fact table as suppressed, not available, absent or unexplained."""
    tables = Tables(spark, data_dir)
    return coverage.classify_null_measures(tables.staging(MONTHLY), tables.airports)


def dq_partial_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find monthly airport totals with missing reporting units and estimate the shortfall."""
    tables = Tables(spark, data_dir)
    return units.find_partial_totals(tables.staging(MONTHLY), tables.airports)


def dq_derivable_suppressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List confidential monthly values that can be derived from other values in the report."""
    tables = Tables(spark, data_dir)
    return coverage.find_derivable_suppressions(
        tables.staging(MONTHLY), tables.airports
    )


def dq_component_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """List annual fact rows whose three sectors do not sum to the published total."""
    return values.find_sector_total_mismatches(Star(spark, data_dir).annual)


def dq_nonpositive_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List annual fact rows whose passenger total is zero or negative."""
    return values.find_nonpositive_totals(Star(spark, data_dir).annual)


def dq_monthly_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List monthly fact rows whose components do not sum to their totals."""
    return values.find_monthly_total_mismatches(Star(spark, data_dir).monthly)


def check_integer_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List fractional sums that would be truncated in the star schema's integer columns."""
    tables = Tables(spark, data_dir)
    return values.find_fractional_sums(
        tables.staging(MONTHLY), tables.staging(AIRLINE), tables.airports
    )


def dq_load_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months whose load factor differs from passenger-km / seat-km, e.g. due to a duplicated rate."""
    return values.find_load_factor_mismatches(
        build_airline_history(Tables(spark, data_dir).staging(AIRLINE))
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the required staging columns, including the period key."""
    tables = Tables(spark, data_dir)
    check = partial(dropped_rows.required_nulls, airports=tables.airports)
    return for_each_source(tables.all_staging(), check)


def dq_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staging row counts for the three sources: rows loaded and rows dropped by reason."""
    tables = Tables(spark, data_dir)
    check = partial(dropped_rows.row_outcomes, airports=tables.airports)
    return for_each_source(tables.all_staging(), check)


def dq_unmatched_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """List place names that fail the airport lookup, so the airport list can be corrected."""
    tables = Tables(spark, data_dir)
    staging = {source: tables.staging(source) for source in (ANNUAL, MONTHLY)}
    return for_each_source(
        staging, partial(dropped_rows.unmatched_places, airports=tables.airports)
    )

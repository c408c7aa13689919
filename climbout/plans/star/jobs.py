"""Jobs that build the star schema. Those that take ``out_dir`` write to it, or to a scratch warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climbout.model import AIRLINE, ANNUAL, BASELINE_YEAR, MONTHLY, Source
from climbout.plans.releases import airport_edits, notices
from climbout.plans.releases.maintenance import StarMaintainer
from climbout.plans.star import calendar, facts, joins, publishing, rebuild
from climbout.plans.star.model import Star
from climbout.schemas import (
    AIRPORT_EDITS,
    AIRPORT_LIST,
    DIM_AIRPORT,
    DIM_DATE,
    FACTS,
    STAR,
)
from climbout.sources.major_airports import major_airports
from climbout.sources.tables import Tables
from climbout.sources.warehouse import Warehouse


def refresh_star(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_id: str | None = None,
    keep_changes: bool = False,
) -> DataFrame:
    """Rebuild, validate and write the star schema from staging, and summarize the stored tables.

    Edits and releases already applied to the warehouse are discarded unless ``keep_changes`` is set.
    Pass the ``run_id`` of an interrupted run to resume it.
    """
    maintainer = StarMaintainer(Tables(spark, data_dir), Warehouse(spark, out_dir))
    maintainer.rebuild(run_id, keep_changes)
    return rebuild.summarize_tables(maintainer.warehouse)


def publish_star(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
    as_stored: bool = False,
) -> DataFrame:
    """Register the star schema as SQL views, rebuild it with the airport edits, and profile its columns.

    The views are created in ``database``, or in this session by default, and reflect later loads. With
    ``as_stored``, the tables already in ``out_dir`` are published without a rebuild.
    """
    maintainer = StarMaintainer(Tables(spark, data_dir), Warehouse(spark, out_dir))
    maintainer.build_if_missing()
    maintainer.warehouse.expose([table.name for table in STAR], database)
    if not as_stored:
        maintainer.rebuild_with_edits(maintainer.inputs.read(AIRPORT_EDITS))
    return publishing.profile_columns(
        {table.name: maintainer.warehouse.read_by_name(table.name) for table in STAR}
    )


def resume_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Simulate an interrupted rebuild, resume it, and summarize the stored facts by year."""
    maintainer = StarMaintainer(Tables(spark, data_dir), Warehouse(spark, out_dir))
    partial_run = rebuild.StarRebuild(
        maintainer.warehouse,
        maintainer.inputs.checked_staging(),
        maintainer.airports_to_load,
    )
    rebuild.simulate_partial_rebuild(partial_run, written_year=BASELINE_YEAR)

    maintainer = StarMaintainer(
        maintainer.inputs, Warehouse(spark, maintainer.warehouse.root)
    )
    maintainer.rebuild(partial_run.run_id)
    return rebuild.summarize_facts_by_year(maintainer.warehouse)


def dim_airport(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    starter_list: bool = False,
) -> DataFrame:
    """Validate the manually maintained airport list and load it as the airport dimension.

    With ``starter_list``, Canada's eight largest airports are loaded instead. The edit history is cleared.
    """
    airports = (
        major_airports(spark)
        if starter_list
        else Tables(spark, data_dir).read(AIRPORT_LIST)
    )
    warehouse = Warehouse(spark, out_dir)
    table_files = rebuild.write_and_validate(warehouse, DIM_AIRPORT, airports)
    warehouse.publish(
        {**dict.fromkeys(airport_edits.HISTORY_TABLES), DIM_AIRPORT.name: table_files}
    )
    return warehouse.read(DIM_AIRPORT.name)


def dim_date(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the date dimension with one row per month from January 2019 to the latest published month."""
    months = calendar.dim_date(Tables(spark, data_dir).staging(MONTHLY))
    return Warehouse(spark, out_dir).replace(DIM_DATE.name, months)


def fact_airport_annual(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load passengers by sector and flights per listed airport and year, 2019 to 2024."""
    return _load_fact(ANNUAL, Tables(spark, data_dir), Warehouse(spark, out_dir))


def fact_airport_monthly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load screening counts per listed airport and month, and quarantine rows with invalid periods."""
    return _load_fact(MONTHLY, Tables(spark, data_dir), Warehouse(spark, out_dir))


def fact_airline_monthly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the national airline operating and financial metrics per month from 2019."""
    return _load_fact(AIRLINE, Tables(spark, data_dir), Warehouse(spark, out_dir))


def pivot_airline_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the full airline source from long to wide format, for every geography and month."""
    return facts.build_airline_history(Tables(spark, data_dir).staging(AIRLINE))


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deterministic, consecutive surrogate keys to the monthly facts, ordered by grain."""
    totals = Star(spark, data_dir).monthly.select("airport_id", "date_key", "total_pax")
    return rebuild.with_fact_id(totals, FACTS[MONTHLY])


def star_join_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the monthly fact to both dimensions to build a denormalized table for self-service analysis."""
    star = Star(spark, data_dir)
    return joins.star_join_monthly(star.monthly, star.airports, star.calendar)


def star_join_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the annual fact to the airport and date dimensions without row fan-out."""
    star = Star(spark, data_dir)
    return joins.star_join_annual(star.annual, star.airports, star.calendar)


def _load_fact(source: Source, inputs: Tables, warehouse: Warehouse) -> DataFrame:
    """Load a fact table with the warehouse's edits and releases applied, and return it without ``fact_id``."""
    staging = inputs.staging(source)
    if source is MONTHLY and notices.TARGET_TABLE not in inputs.stored:
        staging = notices.with_releases(staging, warehouse)
    airports = None if source is AIRLINE else StarMaintainer(inputs, warehouse).airports
    rebuild.load_fact(warehouse, source, staging, airports)
    return warehouse.read(FACTS[source].name).drop("fact_id")

"""A full, resumable rebuild of the stored star schema."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Mapping
from dataclasses import asdict
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climbout.functions.periods import is_valid_period, year_of
from climbout.model import AIRLINE, ANNUAL, MONTHLY, Source
from climbout.operators.constraints import conform_to_schema, validate_constraints
from climbout.operators.frames import union_all
from climbout.operators.ordering import with_row_number
from climbout.plans.star import facts
from climbout.plans.star.calendar import dim_date
from climbout.schemas import (
    DIM_AIRPORT,
    DIM_DATE,
    DIMENSIONS,
    FACTS,
    INVALID_PERIODS,
    Table,
)
from climbout.session import run_concurrently
from climbout.sources.scratch import materialize_with_stats
from climbout.sources.warehouse import TableFiles, Warehouse

log = logging.getLogger(__name__)


def write_and_validate(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    partition_by: Column | None = None,
) -> TableFiles:
    """Write a table without publishing it, then validate the written files to avoid recomputing ``df``."""
    files = warehouse.write(
        table.name, conform_to_schema(df, table), partition_by, gather=False
    )
    if table.required:
        validate_constraints(warehouse.load(files), table)
    return files


def with_fact_id(fact: DataFrame, table: Table) -> DataFrame:
    """Add a deterministic surrogate key, ``fact_id``, numbered consecutively from 1 in grain order."""
    (grain,) = table.keys
    if grain == ("date_key",):
        # At most a century of monthly rows, so a single-partition window is safe.
        return fact.select(
            F.row_number().over(Window.orderBy(*grain)).alias("fact_id"), "*"
        )
    return with_row_number(fact, grain, "fact_id")


def partition_column(table: Table) -> Column | None:
    """Return the year partition expression for the monthly fact, or None for other tables.

    Only the monthly fact is large enough, and revised often enough, to be worth partitioning.
    """
    return year_of() if table.name == FACTS[MONTHLY].name else None


def write_table(warehouse: Warehouse, table: Table, df: DataFrame) -> TableFiles:
    """Write and validate a star schema table, first adding ``fact_id`` if it is a fact table."""
    if table in FACTS.values():
        df = with_fact_id(df, table)
        table = table.with_fact_id()
    return write_and_validate(warehouse, table, df, partition_column(table))


def load_fact(
    warehouse: Warehouse,
    source: Source,
    staging: DataFrame,
    airports: DataFrame | None,
    get_invalid_rows: Callable[[], DataFrame] | None = None,
) -> None:
    """Replace one fact table, with the same surrogate keys, validation and quarantine as a full rebuild.

    Pass ``get_invalid_rows`` to supply the monthly rows with invalid periods and avoid an extra scan.
    """
    builders = {FACTS[source]: lambda: facts.build_fact(source, staging, airports)}
    if source is MONTHLY:
        get_invalid_rows = get_invalid_rows or (
            lambda: materialize_with_stats(staging.filter(~is_valid_period(MONTHLY)))
        )
        builders[INVALID_PERIODS] = lambda: facts.unreadable_period_rows(
            get_invalid_rows(), airports
        )
    table_files = run_concurrently(
        warehouse.spark,
        lambda table: write_table(warehouse, table, builders[table]()),
        builders,
    )
    warehouse.publish(
        {table.name: files for table, files in zip(builders, table_files)}
    )


def lazy_period_summary(
    get_stg_monthly: Callable[[], DataFrame],
) -> Callable[[], DataFrame]:
    """Return a memoized function that summarizes the staging periods, scanning once on first use."""
    return cache(lambda: _summarize_periods(get_stg_monthly()))


def _summarize_periods(stg_monthly: DataFrame) -> DataFrame:
    """Return one row per valid period (for the date dimension) and all invalid-period rows (for quarantine)."""
    row = F.struct(
        F.monotonically_increasing_id(), *stg_monthly.drop("ref_date").columns
    )
    summary = stg_monthly.select(
        "ref_date", F.when(~is_valid_period(MONTHLY), row).alias("row")
    ).distinct()
    return materialize_with_stats(
        summary.select("ref_date", "row.*").select(*stg_monthly.columns)
    )


class StarRebuild:
    """A resumable rebuild of the two dimensions, three fact tables and invalid-period quarantine.

    Each table is written, validated and then marked complete under ``run_id``. Readers see the
    previous version until all tables are complete and published atomically. A rebuild restarted with
    the same ``run_id``, on the same input, reuses the completed tables and builds only the rest.
    Pass ``census`` to share a ``lazy_period_summary`` of the same monthly staging table.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        staging: Mapping[Source, DataFrame],
        airports: DataFrame,
        run_id: str | None = None,
        census: Callable[[], DataFrame] | None = None,
    ) -> None:
        self.warehouse = warehouse
        self.run_id = run_id or uuid.uuid4().hex
        census = census or lazy_period_summary(lambda: staging[MONTHLY])
        self._recipes = {
            DIM_AIRPORT: lambda: airports,
            DIM_DATE: lambda: dim_date(census()),
            FACTS[ANNUAL]: lambda: facts.build_fact(ANNUAL, staging[ANNUAL], airports),
            FACTS[MONTHLY]: lambda: facts.build_fact(
                MONTHLY, staging[MONTHLY], airports
            ),
            FACTS[AIRLINE]: lambda: facts.fact_airline_monthly(staging[AIRLINE]),
            INVALID_PERIODS: lambda: facts.unreadable_period_rows(census(), airports),
        }

    def run(self, extra_changes: Mapping[str, TableFiles | None] | None = None) -> None:
        """Build the remaining tables and publish the star schema atomically with ``extra_changes``."""
        log.info(
            "rebuilding the star in %s as run %s", self.warehouse.root, self.run_id
        )
        dimension_files = self.complete(*DIMENSIONS)
        other_files = self.complete(*FACTS.values(), INVALID_PERIODS)
        self.warehouse.publish(
            {**(extra_changes or {}), **dimension_files, **other_files}
        )

    def complete(self, *tables: Table) -> dict[str, TableFiles]:
        """Build ``tables`` concurrently, reusing any that this run has already completed."""
        table_files = run_concurrently(self.warehouse.spark, self._complete, tables)
        return {table.name: files for table, files in zip(tables, table_files)}

    def rows(self, table: Table) -> DataFrame:
        return self._recipes[table]()

    def _complete(self, table: Table) -> TableFiles:
        folder = self.warehouse.folder
        marker_path = f"_runs/{self.run_id}/{table.name}.json"
        if folder.exists(marker_path):
            log.info(
                "keeping %s, which run %s completed earlier", table.name, self.run_id
            )
            return TableFiles(**folder.read_json(marker_path))
        files = write_table(self.warehouse, table, self.rows(table))
        folder.create_json(marker_path, asdict(files))
        return files


def simulate_partial_rebuild(rebuild: StarRebuild, written_year: int) -> None:
    """Simulate a crash partway through writing the monthly fact, for recovery testing.

    The dimensions and the annual fact are complete; one year of the monthly fact is on disk.
    """
    rebuild.complete(*DIMENSIONS, FACTS[ANNUAL])
    partial_fact = rebuild.rows(FACTS[MONTHLY]).filter(year_of() == written_year)
    rebuild.warehouse.write(FACTS[MONTHLY].name, partial_fact, year_of())


def summarize_tables(warehouse: Warehouse) -> DataFrame:
    """Return the row count, period range, control total and quarantined row count per star schema table."""
    null_int = F.lit(None).cast("int")
    invalid_row_count = warehouse.read(INVALID_PERIODS.name).agg(F.count("*")).scalar()

    def summarize_table(table: Table, period: Column, measure: Column) -> DataFrame:
        summary = warehouse.read(table.name).agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.min(period).alias("first_period"),
            F.max(period).alias("last_period"),
            F.sum(measure).alias("control_total"),
        )
        quarantined_count = (
            invalid_row_count if table is FACTS[MONTHLY] else F.lit(0).cast("bigint")
        )
        return summary.withColumn("quarantined_rows", quarantined_count)

    return union_all(
        [
            summarize_table(DIM_AIRPORT, null_int, null_int),
            summarize_table(DIM_DATE, F.col("date_key"), null_int),
            *(
                summarize_table(
                    table, facts.fact_period(source), facts.fact_passengers(source)
                )
                for source, table in FACTS.items()
            ),
        ]
    )


def summarize_facts_by_year(warehouse: Warehouse) -> DataFrame:
    """Return the row count, distinct ID count and control total per stored fact table and year.

    These reveal missing or duplicate rows.
    """

    def summarize_fact(source: Source, table: Table) -> DataFrame:
        group_keys = (
            F.lit(table.name).alias("fact_name"),
            facts.fact_year(source).alias("year"),
        )
        return (
            warehouse.read(table.name)
            .groupBy(*group_keys)
            .agg(
                F.count("*").alias("row_count"),
                F.count_distinct("fact_id").alias("distinct_ids"),
                F.sum(facts.fact_passengers(source)).alias("control_total"),
            )
        )

    return union_all(summarize_fact(source, table) for source, table in FACTS.items())

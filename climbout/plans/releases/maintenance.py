"""Keep a stored star schema in sync with its inputs, airport edits and releases."""

from __future__ import annotations

import copy
import logging
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climbout.functions.periods import is_valid_period, year_of
from climbout.model import AIRLINE, ANNUAL, MONTHLY, SOURCES, Source
from climbout.operators.constraints import are_unique_and_non_null, find_duplicate_keys
from climbout.operators.frames import union_all
from climbout.operators.skew import apply_bloom_filter
from climbout.plans.releases import airport_edits, incremental, notices
from climbout.plans.star import facts
from climbout.plans.star.calendar import build_calendar, dim_date
from climbout.plans.star.rebuild import (
    StarRebuild,
    lazy_period_summary,
    load_fact,
    write_table,
)
from climbout.schemas import (
    AIRPORT_LIST,
    DIM_AIRPORT,
    DIM_DATE,
    FACTS,
    LISTED_AIRPORTS,
    STAGING,
    STAGING_COLUMNS,
    STAR,
    INVALID_PERIODS,
)
from climbout.session import run_concurrently
from climbout.sources.scratch import materialize_with_stats
from climbout.sources.tables import Tables
from climbout.sources.warehouse import TableFiles, Warehouse, collect_partition_values

log = logging.getLogger(__name__)


class StarMaintainer:
    """Maintain the star schema in ``warehouse``, falling back to ``inputs`` for tables not stored there.

    Each change publishes its ledger and all affected tables atomically, so readers always see a consistent
    star schema and an interrupted change has no effect. Use one instance per run; the inputs must not
    change during that run.
    """

    def __init__(self, inputs: Tables, warehouse: Warehouse) -> None:
        self.inputs = inputs
        self.warehouse = warehouse
        self._input_census = lazy_period_summary(lambda: inputs.staging(MONTHLY))

    @property
    def airports(self) -> DataFrame:
        if DIM_AIRPORT.name not in self.warehouse:
            return self.inputs.airports
        return self.warehouse.read(DIM_AIRPORT.name).select(*DIM_AIRPORT.columns)

    @property
    def airports_to_load(self) -> DataFrame:
        """The manually maintained airport list if available, otherwise the stored dimension."""
        return (
            self.inputs.read(AIRPORT_LIST)
            if self.inputs.has_airport_list
            else self.airports
        )

    @property
    def has_changes(self) -> bool:
        return (
            airport_edits.LEDGER_TABLE in self.warehouse
            or notices.LEDGER in self.warehouse
        )

    def staging(
        self,
        source: Source,
        partitions: Collection[int] | None = None,
        near: DataFrame | None = None,
        places: DataFrame | None = None,
    ) -> DataFrame:
        """Return the staging data merged with all releases applied so far.

        ``places`` prunes rows by ``geo``. Monthly rows can also be pruned by ``partitions`` or by the place and
        month keys in ``near``. Pruning happens before any shuffle and may leave some non-matching rows.
        """
        table_name = STAGING[source].name
        df = (
            self.warehouse.read(table_name, partitions)
            if table_name in self.warehouse
            else self.inputs.staging(source)
        )
        if partitions is not None:
            df = df.filter(notices.partition_filter(partitions))
        if near is not None:
            df = apply_bloom_filter(df, near, incremental.PLACE_PERIOD_KEY)
        if places is not None:
            df = apply_bloom_filter(df, places, ["geo"])
        if (
            source is MONTHLY
            and table_name not in self.warehouse
            and notices.LEDGER in self.warehouse
        ):
            df = notices.with_releases(df, self.warehouse, partitions, places)
        return df.select(*STAGING_COLUMNS)

    def rebuild(self, run_id: str | None = None, keep_changes: bool = False) -> None:
        """Rebuild the star schema from the inputs, preserving applied edits and releases if ``keep_changes`` is set."""
        if not keep_changes:
            self.rebuild_from(self.inputs.checked_staging(), run_id)
        elif airport_edits.LEDGER_TABLE in self.warehouse:
            self.rebuild_with_edits(
                self.warehouse.read(airport_edits.LEDGER_TABLE), run_id
            )
        else:
            period_summary = self._input_census if self._monthly_is_input() else None
            StarRebuild(
                self.warehouse,
                self._all_staging(),
                self._listed_airports(),
                run_id,
                period_summary,
            ).run()

    def rebuild_from(
        self, staging: Mapping[Source, DataFrame], run_id: str | None = None
    ) -> None:
        """Rebuild the star schema from ``staging`` and the airport list, dropping the history of reverted changes."""
        tables_to_drop = (
            list(airport_edits.HISTORY_TABLES) if self.inputs.has_airport_list else []
        )
        if notices.TARGET_TABLE not in self.warehouse:
            tables_to_drop.append(notices.LEDGER)
        if any(name in self.warehouse for name in tables_to_drop):
            log.warning(
                "this rebuild undoes earlier edits or releases; set keep_changes to keep them"
            )
        StarRebuild(self.warehouse, staging, self.airports_to_load, run_id).run(
            dict.fromkeys(tables_to_drop)
        )

    def rebuild_with_edits(self, edits: DataFrame, run_id: str | None = None) -> None:
        """Rebuild the star schema with all previously applied changes plus ``edits``."""
        dimension_files = self.edited_dimension(edits)
        rebuild = StarRebuild(
            self.warehouse,
            self._all_staging(),
            self._after(dimension_files).airports,
            run_id,
        )
        rebuild.run({**dimension_files, airport_edits.LOADED_TABLE: None})

    def build_if_missing(self) -> None:
        if not all(table.name in self.warehouse for table in STAR):
            self.rebuild(keep_changes=True)

    def store_monthly_if_missing(self) -> None:
        """Initialize the two tables that releases update: the date dimension and the monthly fact."""
        if DIM_DATE.name not in self.warehouse:
            periods = (
                self._input_census()
                if self._monthly_is_input()
                else self.staging(MONTHLY)
            )
            self.warehouse.replace(DIM_DATE.name, dim_date(periods))
        if (
            incremental.FACT_TABLE not in self.warehouse
            or "fact_id" not in self.warehouse.read(incremental.FACT_TABLE).columns
        ):
            self.reload_fact(MONTHLY)

    def reload_fact(self, source: Source) -> None:
        load_fact(
            self.warehouse,
            source,
            self.staging(source),
            self.airports,
            self._unreadable_rows,
        )

    def edited_dimension(self, edits: DataFrame) -> dict[str, TableFiles]:
        """Apply a batch of edits and write the dimension and its history tables without publishing."""
        return airport_edits.write_edits(self.warehouse, self._listed_airports(), edits)

    def apply_edits(self, edits: DataFrame) -> None:
        """Apply a batch of edits to the dimension, and restate the facts of airports whose names change."""
        written = self.edited_dimension(edits)
        draft = self._after(written)

        def restate_fact(source: Source) -> dict[str, TableFiles]:
            return incremental.write_renamed_airports(
                self.warehouse,
                source,
                lambda places: self.staging(source, places=places),
                self._loaded(),
                draft.airports,
            )

        annual_files, monthly_files = run_concurrently(
            self.warehouse.spark, restate_fact, (ANNUAL, MONTHLY)
        )
        quarantine_files = draft._quarantine() if monthly_files else {}
        self.warehouse.publish(
            {
                **written,
                **annual_files,
                **monthly_files,
                **quarantine_files,
                airport_edits.LOADED_TABLE: None,
            }
        )

    def apply_edits_to_dimension(self, edits: DataFrame) -> None:
        """Apply a batch of edits to the dimension only, keeping a snapshot of the version used to load the facts."""
        written = self.edited_dimension(edits)
        if (
            DIM_AIRPORT.name in self.warehouse
            and airport_edits.LOADED_TABLE not in self.warehouse
        ):
            written[airport_edits.LOADED_TABLE] = self.warehouse.write(
                airport_edits.LOADED_TABLE, self.airports
            )
        self.warehouse.publish(written)

    def apply_releases(self, batch: DataFrame) -> DataFrame:
        """Apply a batch of notices to the monthly fact and the calendar, and return the changed facts."""
        affected_keys = materialize_with_stats(
            batch.select(*incremental.PLACE_PERIOD_KEY).distinct()
        )
        warehouse = self.warehouse
        partitions = collect_partition_values(affected_keys, notices.period_partition())
        written = notices.write_notices(warehouse, batch, partitions)
        draft = self._after(written)

        sums = materialize_with_stats(
            incremental.recompute_affected_sums(
                draft.staging(MONTHLY, partitions, near=affected_keys), affected_keys
            )
        )
        existing_facts = warehouse.read(
            incremental.FACT_TABLE, {partition // 100 for partition in partitions}
        )
        change_files = warehouse.write(
            incremental.CHANGES_TABLE,
            incremental.compute_fact_changes(existing_facts, sums, self.airports),
        )
        write_tasks = [
            lambda: {
                incremental.FACT_TABLE: incremental.write_changed_months(
                    warehouse, warehouse.load(change_files)
                )
            },
            lambda: {
                DIM_DATE.name: write_table(warehouse, DIM_DATE, draft._calendar(sums))
            },
            lambda: (
                draft._quarantine()
                if notices.INVALID_PERIOD_PARTITION in partitions
                else {}
            ),
        ]
        for table_files in run_concurrently(
            warehouse.spark, lambda task: task(), write_tasks
        ):
            written |= table_files
        warehouse.publish({**written, incremental.CHANGES_TABLE: change_files})
        return warehouse.load(change_files)

    def _after(self, written: Mapping[str, TableFiles]) -> StarMaintainer:
        draft = copy.copy(self)
        draft.warehouse = self.warehouse.draft(written)
        return draft

    def _monthly_is_input(self) -> bool:
        return (
            notices.TARGET_TABLE not in self.warehouse
            and notices.LEDGER not in self.warehouse
        )

    def _all_staging(self) -> dict[Source, DataFrame]:
        return {source: self.staging(source) for source in SOURCES}

    def _listed_airports(self) -> DataFrame:
        if self.inputs.has_airport_list:
            return self.inputs.read(AIRPORT_LIST)
        return (
            self.warehouse.read(LISTED_AIRPORTS.name)
            if LISTED_AIRPORTS.name in self.warehouse
            else self.airports
        )

    def _loaded(self) -> DataFrame:
        return (
            self.warehouse.read(airport_edits.LOADED_TABLE)
            if airport_edits.LOADED_TABLE in self.warehouse
            else self.airports
        )

    def _calendar(self, sums: DataFrame) -> DataFrame:
        """Extend the calendar to cover ``sums``. It can shrink only if its last month has no staging rows left."""
        existing_calendar = self.warehouse.read(DIM_DATE.name)
        last_month = existing_calendar.agg(F.max("date_key")).first()[0]
        max_rows_left = (
            sums.filter(F.col("date_key") == last_month)
            .agg(F.max("rows_left"))
            .first()[0]
        )
        if max_rows_left == 0 and self.staging(MONTHLY, [last_month]).isEmpty():
            return dim_date(self.staging(MONTHLY))
        return build_calendar(
            union_all([existing_calendar, sums.filter("rows_left > 0")])
        )

    def _unreadable_rows(self) -> DataFrame:
        """Return monthly rows with an invalid period, reflecting all applied releases. The input is scanned only once."""
        partitions = [notices.INVALID_PERIOD_PARTITION]
        if notices.TARGET_TABLE in self.warehouse:
            return materialize_with_stats(self.staging(MONTHLY, partitions))
        invalid_rows = notices.with_releases(
            self._input_census().filter(~is_valid_period(MONTHLY)),
            self.warehouse,
            partitions,
        )
        return invalid_rows.select(*STAGING_COLUMNS)

    def _quarantine(self) -> dict[str, TableFiles]:
        invalid_rows = facts.unreadable_period_rows(
            self._unreadable_rows(), self.airports
        )
        return {
            INVALID_PERIODS.name: write_table(
                self.warehouse, INVALID_PERIODS, invalid_rows
            )
        }


def summarize_star_changes(before: Warehouse, after: Warehouse) -> DataFrame:
    """Count inserts, deletes and updates by fact table, airport and year, with final row counts and control totals."""

    def diff_fact(source: Source) -> DataFrame:
        table = FACTS[source]
        airport_id = (
            F.lit(None).cast("bigint") if source is AIRLINE else F.col("airport_id")
        )
        key_cols = (
            airport_id.alias("airport_id"),
            facts.fact_period(source).alias("period"),
        )
        measures = F.struct(*source.metrics).alias("measures")
        old_facts = before.read(table.name).select(*key_cols, measures)
        new_facts = _with_unique_id_flag(after.read(table.name)).select(
            *key_cols, measures, "has_own_id"
        )

        # Each snapshot has one row per airport and period, so both aggregations can share one shuffle by airport.
        is_new_snapshot = F.isnotnull("has_own_id")
        grouped = (
            union_all([old_facts, new_facts])
            .repartition("airport_id")
            .groupBy("airport_id", "period")
        )
        paired = grouped.agg(
            F.max(F.when(~is_new_snapshot, F.col("measures"))).alias("old"),
            F.max(F.when(is_new_snapshot, F.col("measures"))).alias("new"),
            F.max("has_own_id").alias("has_own_id"),
        )

        old, new = F.col("old"), F.col("new")
        year = F.col("period") if source is ANNUAL else year_of("period")
        group_cols = (
            F.lit(table.name).alias("fact_name"),
            "airport_id",
            year.alias("year"),
        )
        return (
            paired.select("*", "new.*")
            .groupBy(*group_cols)
            .agg(
                F.count_if(old.isNull()).alias("inserted_rows"),
                F.count_if(new.isNull()).alias("deleted_rows"),
                F.count_if(old != new).alias("updated_rows"),
                F.count(new).alias("row_count"),
                F.count_if("has_own_id").alias("unique_ids"),
                F.sum(facts.fact_passengers(source)).alias("control_total"),
            )
        )

    return union_all(map(diff_fact, SOURCES))


def _with_unique_id_flag(fact: DataFrame) -> DataFrame:
    """Add ``has_own_id``, which is true when the row's ``fact_id`` is non-null and unique."""
    if are_unique_and_non_null(fact, [["fact_id"]]):
        return fact.withColumn("has_own_id", F.lit(True))
    with_duplicate_counts = fact.join(
        find_duplicate_keys(fact, ["fact_id"]), "fact_id", "left"
    )
    return with_duplicate_counts.withColumn(
        "has_own_id", F.isnotnull("fact_id") & F.isnull("row_count")
    )

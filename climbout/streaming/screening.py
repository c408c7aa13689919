"""Incrementally update each province's monthly recovery as screening rows arrive.

An airport's monthly total is truncated only after all its rows are summed, so the stream's state is the
exact sum per place and month. It is stored in a warehouse table rather than Spark's state store, because
each micro-batch must reaggregate whole months, and the quarantine can then be published atomically with it.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climbout.functions.numbers import SUM_TYPE, exact_sum, truncate_toward_zero
from climbout.functions.ratios import percent
from climbout.model import MONTHLY
from climbout.operators.baseline import baseline_month_value
from climbout.operators.frames import revise, union_all
from climbout.operators.pivot import pivot_metrics, with_date_key
from climbout.plans.star.facts import (
    PLACE_MONTH_KEY,
    TOTAL_PASSENGERS,
    resolve_airports,
    unreadable_period_rows,
)
from climbout.schemas import STAGING
from climbout.sources.warehouse import TableFiles, Warehouse, collect_partition_values
from climbout.streaming.runner import Stream

SUMS_TABLE = "screened_place_months"
ARRIVALS_TABLE = f"{SUMS_TABLE}_arrivals"
RECOVERY_TABLE = "province_recovery"
QUARANTINE = "quarantine_screening_periods"


def province_recovery_stream(airports: DataFrame) -> Stream:
    return Stream(
        "province_recovery", STAGING[MONTHLY], partial(add_rows, airports=airports)
    )


def add_rows(
    warehouse: Warehouse, rows: DataFrame, airports: DataFrame
) -> dict[str, TableFiles]:
    """Merge a micro-batch of staging rows into the stored sums and recompute the affected months."""
    batch_sums_df = pivot_metrics(
        with_date_key(rows, MONTHLY), PLACE_MONTH_KEY, TOTAL_PASSENGERS, total=exact_sum
    )
    written_files = warehouse.write_all(
        {
            ARRIVALS_TABLE: batch_sums_df,
            QUARANTINE: unreadable_period_rows(rows, airports),
        }
    )
    updates_df = warehouse.load(written_files[ARRIVALS_TABLE])
    month = F.col("date_key")
    affected_months = collect_partition_values(updates_df, month)

    def merge_updates(existing_df: DataFrame) -> DataFrame:
        combined_df = union_all([existing_df, updates_df])
        return combined_df.groupBy(*PLACE_MONTH_KEY).agg(
            F.sum("total_pax").cast(SUM_TYPE).alias("total_pax")
        )

    if SUMS_TABLE not in warehouse:
        warehouse = warehouse.draft({SUMS_TABLE: TableFiles.none_like(updates_df)})
    upsert = partial(
        revise,
        changes=updates_df,
        key=PLACE_MONTH_KEY,
        change=merge_updates,
        gather_by="date_key",
    )
    sums_files = warehouse.rewrite(SUMS_TABLE, affected_months, month, upsert)
    unchanged_dfs = (
        [warehouse.read(RECOVERY_TABLE).filter(~month.isin(affected_months))]
        if RECOVERY_TABLE in warehouse
        else []
    )
    recomputed_df = _province_totals(
        warehouse.load(sums_files.holding(affected_months)), airports
    )
    recovery_df = (
        union_all([recomputed_df, *unchanged_dfs])
        .withColumn("baseline_pax", baseline_month_value("total_pax", ["province"]))
        .withColumn("recovery_pct", percent("total_pax", "baseline_pax"))
    )
    return {
        SUMS_TABLE: sums_files,
        RECOVERY_TABLE: warehouse.write(RECOVERY_TABLE, recovery_df),
        QUARANTINE: warehouse.extended(QUARANTINE, written_files[QUARANTINE]),
    }


def _province_totals(sums_df: DataFrame, airports: DataFrame) -> DataFrame:
    resolved_df = resolve_airports(sums_df, airports, MONTHLY, "province")
    return resolved_df.groupBy("province", "date_key").agg(
        F.count("*").alias("airports"),
        F.sum(truncate_toward_zero("total_pax")).alias("total_pax"),
    )

"""Streams over release notices: the current figure for each cell, and daily data quality counts.

Both streams keep every notice in Spark's state store, so duplicates are detected however late they
arrive. Each micro-batch then merges only its new notices into a warehouse table.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climbout.functions.columns import alias_columns
from climbout.functions.periods import is_valid_period
from climbout.model import CELL, MONTHLY, NOT_AVAILABLE, SUPPRESSED
from climbout.operators.frames import revise, union_all
from climbout.plans.releases.notices import RELEASE_ORDER, period_partition
from climbout.schemas import MONTHLY_RELEASES
from climbout.sources.warehouse import TableFiles, Warehouse, collect_partition_values
from climbout.streaming.runner import Stream

FIGURES_TABLE = "current_figures"
MONITOR_TABLE = "release_days"
WINNERS_TABLE = "cell_winners"
WITHDRAWN_MARKER = "-withdrawn"

FIGURE_COLUMNS = (*RELEASE_ORDER, "withdrawn", "raw_value", "status")
LATENESS_THRESHOLD = timedelta(hours=1)


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row of a stream once, in the micro-batch where it first appears.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas an aggregate combines them
    before the shuffle. ``current_timestamp`` is constant within a micro-batch and is restored on replay,
    so a row is new if and only if all its occurrences have the same timestamp.
    """
    return (
        df.withColumn("seen_at", F.current_timestamp())
        .groupBy(*df.columns)
        .agg((F.min("seen_at") == F.max("seen_at")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def new_figures(notices: DataFrame) -> DataFrame:
    return deduplicate_stream(notices.select(*CELL, *FIGURE_COLUMNS))


def merge_figures(warehouse: Warehouse, batch: DataFrame) -> dict[str, TableFiles]:
    """Upsert the latest notice and the notice count of each cell in the batch.

    Only the months in the batch are rewritten. Withdrawn cells are kept as tombstones, so an older notice
    cannot restore them. Each month's tombstones have their own partition, and the other partitions are
    published as the current figures. The batch is materialized first, so its stateful operator runs once.
    """
    counted_df = batch.withColumn("notices", F.lit(1).cast("bigint"))
    updates_df = warehouse.load(
        warehouse.write(f"{WINNERS_TABLE}_arrivals", counted_df)
    )

    def merge_updates(existing_df: DataFrame) -> DataFrame:
        latest_notice = F.max(F.struct(*FIGURE_COLUMNS)).alias("winner")
        notice_count = F.sum("notices").alias("notices")
        return (
            union_all([existing_df, updates_df])
            .groupBy(*CELL)
            .agg(latest_notice, notice_count)
            .select(*CELL, "winner.*", "notices")
        )

    if WINNERS_TABLE not in warehouse:
        warehouse = warehouse.draft({WINNERS_TABLE: TableFiles.none_like(updates_df)})
    partition_expr = F.concat(
        period_partition().cast("string"),
        F.when(F.col("withdrawn"), WITHDRAWN_MARKER).otherwise(""),
    )
    affected_partitions = [
        f"{month}{suffix}"
        for month in collect_partition_values(updates_df, period_partition())
        for suffix in ("", WITHDRAWN_MARKER)
    ]
    upsert = partial(
        revise, changes=updates_df, key=CELL, change=merge_updates, gather_by="ref_date"
    )
    latest_files = warehouse.rewrite(
        WINNERS_TABLE, affected_partitions, partition_expr, upsert
    )
    schema_df = updates_df.select(
        *CELL, "notice_id", "released_at", "raw_value", "status", "notices"
    )
    return {
        WINNERS_TABLE: latest_files,
        FIGURES_TABLE: latest_files.carve(
            lambda partition: not partition.endswith(WITHDRAWN_MARKER), schema_df
        ),
    }


def new_tallies(notices: DataFrame) -> DataFrame:
    """Return each new notice's release day and a 0/1 indicator for every daily metric."""
    conditions = {
        "notices": F.lit(True),
        "withdrawn_notices": F.col("withdrawn"),
        "suppressed_notices": F.col("status").eqNullSafe(SUPPRESSED),
        "unavailable_notices": F.col("status").eqNullSafe(NOT_AVAILABLE),
        "unreadable_notices": ~is_valid_period(MONTHLY),
        "late_notices": F.col("received_at")
        > F.col("released_at") + LATENESS_THRESHOLD,
    }
    indicators = alias_columns(
        {name: condition.cast("bigint") for name, condition in conditions.items()}
    )
    release_day = F.to_date("released_at").alias("release_day")
    return deduplicate_stream(
        notices.select("notice_id", release_day, *indicators)
    ).drop("notice_id")


def add_tallies(warehouse: Warehouse, batch: DataFrame) -> dict[str, TableFiles]:
    """Add new notices to the stored counts, which have one row per day."""
    existing_dfs = [warehouse.read(MONITOR_TABLE)] if MONITOR_TABLE in warehouse else []
    day_column, *count_columns = batch.columns
    daily_counts_df = (
        union_all([batch, *existing_dfs])
        .groupBy(day_column)
        .agg(*(F.sum(name).alias(name) for name in count_columns))
    )
    return {
        MONITOR_TABLE: warehouse.write(MONITOR_TABLE, daily_counts_df.repartition(1))
    }


CURRENT_FIGURES = Stream(
    "current_figures", MONTHLY_RELEASES, merge_figures, new_figures
)
RELEASE_MONITOR = Stream("release_monitor", MONTHLY_RELEASES, add_tallies, new_tallies)

"""Merge release notices into monthly staging.

A notice inserts, updates or deletes one cell. The latest notice for a cell wins and replaces all of
that cell's staging rows. A ledger stores the winning notice per cell, including withdrawals, so batches
are idempotent and can arrive out of order. Staging and the ledger are partitioned by month.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climbout.functions.periods import is_valid_period, format_month, period_key
from climbout.model import CELL, MONTHLY
from climbout.operators.frames import latest_per_key, revise, union_all
from climbout.operators.skew import (
    apply_bloom_filter,
    salted_join,
    split_by_bloom_filter,
)
from climbout.schemas import STAGING, STAGING_COLUMNS
from climbout.sources.scratch import materialize_with_stats
from climbout.sources.warehouse import TableFiles, Warehouse

RELEASE_ORDER = ("released_at", "notice_id")

TARGET_TABLE = STAGING[MONTHLY].name
LEDGER = "winning_notices"
INVALID_PERIOD_PARTITION = 0


def period_partition() -> Column:
    """Return a cell's partition value: its date key, or ``INVALID_PERIOD_PARTITION`` if unparseable."""
    return F.coalesce(period_key(MONTHLY), F.lit(INVALID_PERIOD_PARTITION))


def partition_filter(partitions: Collection[int]) -> Column:
    """Build a predicate for the given ``period_partition`` values that supports Parquet pushdown."""
    in_months = F.col("ref_date").isin(
        [format_month(p) for p in partitions if p != INVALID_PERIOD_PARTITION]
    )
    return (
        in_months | ~is_valid_period(MONTHLY)
        if INVALID_PERIOD_PARTITION in partitions
        else in_months
    )


def winning_notices(notices: DataFrame) -> DataFrame:
    return latest_per_key(notices, CELL, RELEASE_ORDER)


def apply_notices(staging: DataFrame, winners: DataFrame) -> DataFrame:
    """Apply the winning notices to staging. Upserted rows carry their ``notice_id``."""
    unchanged = salted_join(staging, winners.select(*CELL), CELL, "left_anti")
    upserts = winners.filter(~F.col("withdrawn")).select(*STAGING_COLUMNS, "notice_id")
    return union_all([unchanged, upserts])


def with_releases(
    staging: DataFrame,
    warehouse: Warehouse,
    partitions: Collection[int] | None = None,
    geos: DataFrame | None = None,
) -> DataFrame:
    """Apply the ledger's notices to staging, or to a subset of it covering ``partitions`` and ``geos``.

    A subset is computed once and materialized. The full staging table is scanned twice to avoid copying it.
    """
    if not _has_ledger(warehouse):
        return staging
    winners = warehouse.read(LEDGER, partitions)
    if geos is not None:
        winners = materialize_with_stats(apply_bloom_filter(winners, geos, ["geo"]))
    is_subset = partitions is not None or geos is not None
    candidates, unaffected = split_by_bloom_filter(
        staging, winners, CELL, write_others=is_subset
    )
    return union_all([unaffected, apply_notices(candidates, winners)])


def store_staging(warehouse: Warehouse, staging: DataFrame) -> None:
    """Write and publish monthly staging as the merge target for notices.

    Each task writes directly to the month partitions, because a shuffle would be several times the table's size.
    """
    unrevised = staging.withColumn("notice_id", F.lit(None).cast("bigint"))
    staging_files = warehouse.write(
        TARGET_TABLE,
        with_releases(unrevised, warehouse),
        period_partition(),
        gather=False,
    )
    warehouse.publish({TARGET_TABLE: staging_files})


def write_notices(
    warehouse: Warehouse, notices: DataFrame, partitions: Collection[int]
) -> dict[str, TableFiles]:
    """Merge a batch of notices into the ledger, and into staging if it is stored, without publishing.

    Only ``partitions`` are read and rewritten, so they must cover the whole batch.
    """
    if not _has_ledger(warehouse):
        warehouse = warehouse.draft({LEDGER: TableFiles.none_like(notices)})

    def merge_into(
        name: str, transform: Callable[[DataFrame], DataFrame]
    ) -> TableFiles:
        merge = partial(
            revise, changes=notices, key=CELL, change=transform, gather_by="ref_date"
        )
        return warehouse.rewrite(name, partitions, period_partition(), merge)

    ledger = merge_into(
        LEDGER, lambda existing: winning_notices(existing.unionByName(notices))
    )
    if TARGET_TABLE not in warehouse:
        return {LEDGER: ledger}
    # Use the same Bloom filter as ``revise`` so the winners cover exactly the cells it passes to the transform.
    winners = apply_bloom_filter(
        warehouse.load(ledger.holding(partitions)), notices, CELL
    )
    return {
        LEDGER: ledger,
        TARGET_TABLE: merge_into(TARGET_TABLE, partial(apply_notices, winners=winners)),
    }


def read_merged_staging(warehouse: Warehouse) -> DataFrame:
    """Read stored staging with each row's ``notice_id``, excluding the delivery metadata columns."""
    staging = warehouse.read(TARGET_TABLE)
    notice_id = (
        F.col("notice_id")
        if "notice_id" in staging.columns
        else F.lit(None).cast("bigint")
    )
    return staging.select(*STAGING_COLUMNS, notice_id.alias("notice_id"))


def _has_ledger(warehouse: Warehouse) -> bool:
    """Check whether a valid ledger exists. Reloading staging from files invalidates earlier notices."""
    return LEDGER in warehouse and (
        TARGET_TABLE not in warehouse
        or "notice_id" in warehouse.read(TARGET_TABLE, ()).columns
    )

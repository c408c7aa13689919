"""Jobs that keep stored tables up to date.

Each merge initializes its target table from ``data_dir`` if it is missing from the warehouse at ``out_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climbout.model import MONTHLY, SOURCES
from climbout.plans.releases import airport_edits, history, notices
from climbout.plans.releases.maintenance import StarMaintainer, summarize_star_changes
from climbout.schemas import AIRPORT_EDITS, MONTHLY_RELEASES
from climbout.sources.tables import Tables
from climbout.sources.warehouse import Warehouse, collect_partition_values


def merge_airport_edits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply pending corrections to the stored airport dimension, and quarantine incomplete ones."""
    maintainer = StarMaintainer(Tables(spark, data_dir), Warehouse(spark, out_dir))
    maintainer.apply_edits_to_dimension(maintainer.inputs.read(AIRPORT_EDITS))
    return maintainer.warehouse.read(airport_edits.EDITED_TABLE)


def merge_monthly_releases(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge releases (new months, revisions and withdrawals) into the monthly staging table.

    Rows staged from CSV files have a null ``unit_id``, so only notices with a null ``unit_id`` replace them.
    """
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    if notices.TARGET_TABLE not in warehouse:
        notices.store_staging(warehouse, tables.staging(MONTHLY))
    releases = tables.read(MONTHLY_RELEASES)
    warehouse.publish(
        notices.write_notices(
            warehouse,
            releases,
            collect_partition_values(releases, notices.period_partition()),
        )
    )
    return notices.read_merged_staging(warehouse)


def incremental_monthly_fact(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the stored monthly fact and calendar with new releases, and return the changed rows.

    Releases can be batched arbitrarily. If the warehouse has its own monthly staging table, they are
    also merged into it.
    """
    maintainer = StarMaintainer(Tables(spark, data_dir), Warehouse(spark, out_dir))
    maintainer.store_monthly_if_missing()
    return maintainer.apply_releases(maintainer.inputs.read(MONTHLY_RELEASES))


def maintain_star(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = 2,
    skip_reload: bool = False,
) -> DataFrame:
    """Apply edits and releases to the stored star schema, and summarize the changes per airport.

    ``batches`` sets the number of batches for both edits and releases. Readers see a consistent star schema
    after every batch. Unless ``skip_reload`` is set, each fact is then reloaded to restore contiguous IDs.
    """
    maintainer = StarMaintainer(Tables(spark, data_dir), Warehouse(spark, out_dir))
    maintainer.build_if_missing()
    initial_snapshot = Warehouse(spark, maintainer.warehouse.root)
    edits = maintainer.inputs.read(AIRPORT_EDITS)
    releases = maintainer.inputs.read(MONTHLY_RELEASES)
    for batch_index in range(batches):
        maintainer.apply_edits(edits.filter(F.pmod("edit_id", batches) == batch_index))
        maintainer.apply_releases(
            releases.filter(F.pmod(notices.period_partition(), batches) == batch_index)
        )
    for source in () if skip_reload else SOURCES:
        maintainer.reload_fact(source)
    return summarize_star_changes(initial_snapshot, maintainer.warehouse)


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every published version of each monthly value, with its validity range and revision amount."""
    return history.build_revision_history(
        Tables(spark, data_dir).read(MONTHLY_RELEASES)
    )


def recovery_by_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct system-wide monthly recovery as of the end of each release month."""
    tables = Tables(spark, data_dir)
    releases = tables.read(MONTHLY_RELEASES)
    return history.recovery_by_vintage(
        tables.staging(MONTHLY), releases, tables.airports
    )

"""Load CSV delivery lines into staging and audit the deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climbout.model import SOURCES
from climbout.operators.frames import union_all
from climbout.operators.skew import skew_safe_lookup_join
from climbout.schemas import STAGING, STAGING_COLUMNS
from climbout.sources.deliveries import (
    FILE_COLUMNS,
    HEADERS,
    read_chunks,
    read_delivery_table,
)
from climbout.sources.scratch import materialize_with_stats
from climbout.sources.warehouse import TableFiles, Warehouse

QUARANTINE_TABLE = "quarantine_deliveries"
UNPARSED = "unparsed"


def write_staging(warehouse: Warehouse, lines: DataFrame) -> dict[str, TableFiles]:
    """Write delivery lines to the three staging tables and the quarantine table, without publishing.

    One pass partitions the lines by target table, so the text is read once. A second pass handles
    the remaining chunks of large files. The files have no reporting unit, so ``unit_id`` is null.
    The quarantine table has one row per rejected line or file, with the ``reason``.
    """
    routed = _route_lines(lines)
    partition_col = (
        F.when(F.isnotnull("chunk"), UNPARSED)
        .when(F.isnull("reason"), F.col("dataset"))
        .otherwise(QUARANTINE_TABLE)
    )
    output_files = warehouse.write("deliveries", routed, partition_col, gather=False)
    if UNPARSED in output_files.folders.values():
        chunk_lines = _route_lines(
            read_chunks(warehouse.load(output_files.holding([UNPARSED])))
        )
        chunk_files = warehouse.write(
            "deliveries", chunk_lines, partition_col, gather=False
        )
        output_files = TableFiles(
            output_files.schema, {**output_files.folders, **chunk_files.folders}
        )

    def get_table_files(name: str, *columns: str) -> TableFiles:
        return output_files.carve(
            lambda partition: partition == name, routed.select(*columns)
        )

    staging = {
        STAGING[source].name: get_table_files(
            source.name, "file_id", "dataset", *STAGING_COLUMNS
        )
        for source in SOURCES
    }
    return {
        **staging,
        QUARANTINE_TABLE: get_table_files(
            QUARANTINE_TABLE, *FILE_COLUMNS, "reason", "line"
        ),
    }


def _route_lines(lines: DataFrame) -> DataFrame:
    reason = F.coalesce("file_fault", "line_fault")
    return lines.filter(
        F.isnotnull("line") | F.isnotnull("file_fault") | F.isnotnull("chunk")
    ).select(
        *FILE_COLUMNS,
        "record.*",
        F.lit(None).cast("bigint").alias("unit_id"),
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.col("line")).alias("line"),
        "chunk",
    )


def read_staged_records(warehouse: Warehouse) -> DataFrame:
    """Read and union the three staging tables, including each row's source file."""
    staged = union_all(warehouse.read(table.name) for table in STAGING.values())
    return staged.select("file_id", "dataset", *HEADERS)


def audit_deliveries(files: DataFrame) -> DataFrame:
    """Report each file's acceptance status, staged and rejected line counts, and any file it duplicates.

    Contents are compared by SHA-256 digest. The first file in each duplicate group is found by
    aggregation, so a heavily duplicated file does not cause skew.
    """
    aggregations = (
        (F.count("file_fault") == 0).alias("accepted"),
        (F.count("line") - F.count("line_fault")).alias("staged_rows"),
        F.count("line_fault").alias("rejected_lines"),
    )
    lines = read_delivery_table(
        files.withColumn("digest", F.sha2("csv_text", 256)), carry=["digest"]
    )
    first_pass = materialize_with_stats(
        lines.groupBy(*FILE_COLUMNS, "digest", "chunk").agg(*aggregations)
    )
    file_stats = materialize_with_stats(
        union_all(
            [
                first_pass.drop("chunk"),
                read_chunks(first_pass).groupBy(*FILE_COLUMNS).agg(*aggregations),
            ]
        )
        .groupBy("file_id", "dataset")
        .agg(
            F.max("digest").alias("digest"),
            F.every("accepted").alias("accepted"),
            *(F.sum(name).alias(name) for name in ("staged_rows", "rejected_lines")),
        )
    )
    first_file_ids = file_stats.groupBy("dataset", "digest").agg(
        F.min("file_id").alias("first_id")
    )
    copy_of = F.when(
        F.col("accepted") & (F.col("first_id") < F.col("file_id")), F.col("first_id")
    )
    joined = skew_safe_lookup_join(file_stats, first_file_ids, ["dataset", "digest"])
    return joined.select(
        "file_id", "accepted", "staged_rows", "rejected_lines", copy_of.alias("copy_of")
    )

"""Streaming jobs. Each processes all available input, stops, and returns its output table.

With ``inbox``, a job reads the Parquet files in that directory that earlier runs on the same ``out_dir``
have not processed. Without it, the job backfills the whole table from ``data_dir`` in several rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climbout.plans.staging.loading import read_staged_records
from climbout.sources.tables import Tables
from climbout.sources.warehouse import Warehouse
from climbout.streaming import deliveries, notices, screening
from climbout.streaming.runner import Stream


def stream_source_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Stage each incoming CSV delivery exactly once, and summarize the staged records by period."""
    tables = Tables(spark, data_dir)
    warehouse = _run(deliveries.DELIVERIES, tables, out_dir, inbox, F.col("file_id"))
    return deliveries.period_coverage(read_staged_records(warehouse))


def stream_monthly_recovery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Update each province's monthly recovery from screening rows that may arrive out of order."""
    tables = Tables(spark, data_dir)
    stream = screening.province_recovery_stream(tables.airports)
    filing_key = F.struct("ref_date", "unit_id")
    return _run(stream, tables, out_dir, inbox, filing_key).read(
        screening.RECOVERY_TABLE
    )


def stream_current_figures(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Maintain the current figure for each cell, handling late, duplicate and withdrawn notices."""
    tables = Tables(spark, data_dir)
    warehouse = _run(
        notices.CURRENT_FIGURES, tables, out_dir, inbox, F.to_date("received_at")
    )
    return warehouse.read(notices.FIGURES_TABLE)


def stream_release_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Track daily release metrics: volume, withdrawals, status flags, invalid periods and late arrivals."""
    tables = Tables(spark, data_dir)
    warehouse = _run(
        notices.RELEASE_MONITOR, tables, out_dir, inbox, F.to_date("received_at")
    )
    return warehouse.read(notices.MONITOR_TABLE)


def _run(
    stream: Stream,
    tables: Tables,
    out_dir: str | None,
    inbox: str | None,
    arrival_key: Column,
) -> Warehouse:
    warehouse = Warehouse(tables.spark, out_dir)
    if inbox is not None:
        return stream.catch_up(warehouse, inbox)
    return stream.backfill(warehouse, tables.read(stream.source), arrival_key)

"""Estimation and forecasting jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from climbout.model import ANNUAL, MONTHLY, REPORT_YEAR
from climbout.plans.models import (
    counterfactual,
    disaggregation,
    forecasts,
    nowcast,
    outlook,
    peers,
    series,
)
from climbout.plans.star.facts import fact_airport_annual
from climbout.plans.star.model import Star
from climbout.sources.scratch import materialize
from climbout.sources.tables import Tables
from climbout.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def recovery_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each airport's monthly recovery since 2023 to show if it is still improving."""
    return series.fit_trend_lines(Star(spark, data_dir).monthly_totals)


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's post-pandemic seasonal indices."""
    return series.seasonal_profile(Star(spark, data_dir).monthly_totals)


def detect_traffic_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag monthly totals far from those of neighbouring months, which suggest a publishing or load error."""
    return series.detect_outliers(Star(spark, data_dir).monthly_totals)


def fill_unavailable_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate monthly totals flagged as not available; confidential totals stay suppressed."""
    tables = Tables(spark, data_dir)
    return series.interpolate_unavailable(tables.staging(MONTHLY), tables.airports)


def rake_months_to_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disaggregate annual sector passengers into months, preserving sector totals and monthly shares."""
    star = Star(spark, data_dir)
    monthly = star.reported_monthly(*disaggregation.MONTHLY_MEASURES)
    return disaggregation.rake_to_annual(star.annual, monthly)


def cluster_recovery_paths(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster airports into peer groups by their recovery trajectory from 2020 to 2024."""
    return peers.cluster_paths(Star(spark, data_dir).annual, clusters)


def forecast_monthly_passengers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: int = forecasts.DEFAULT_CUTOFF,
) -> DataFrame:
    """Forecast each airport's next twelve months and evaluate against published actuals.

    The forecast is stored with holdout error metrics for both the model and the naive forecast.
    """
    totals = materialize(Star(spark, data_dir).monthly_totals)
    predictions = forecasts.with_actuals(
        forecasts.forecast_year(totals, cutoff), totals
    )
    table_names = (forecasts.FORECAST_TABLE, forecasts.ERROR_TABLE)
    return _store_with_error_metrics(
        Warehouse(spark, out_dir), predictions, "forecast", *table_names
    )


def nowcast_annual_passengers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    last_year: int = REPORT_YEAR,
) -> DataFrame:
    """Estimate each airport's annual passengers after ``last_year`` from year-to-date screening data.

    The estimates are stored with holdout error metrics for both the model and a no-change forecast.
    """
    star = Star(spark, data_dir)
    annual = fact_airport_annual(star.staging(ANNUAL), star.airports, years=None)
    estimates = nowcast.nowcast(annual, star.monthly_totals, last_year)
    table_names = (nowcast.NOWCAST_TABLE, nowcast.ERROR_TABLE)
    return _store_with_error_metrics(
        Warehouse(spark, out_dir), estimates, "estimated", *table_names
    )


def forecast_full_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the month of full recovery, with an interval, for each airport still below its 2019 level."""
    return outlook.full_recovery_outlook(Star(spark, data_dir).monthly_totals)


def estimate_traffic_without_pandemic(
    spark: SparkSession, data_dir: str, through_year: int | None = None
) -> DataFrame:
    """Estimate each airport's passengers from 2020 without the pandemic, as a fairer recovery benchmark.

    The estimates run through the latest published year, unless ``through_year`` is given.
    """
    tables = Tables(spark, data_dir)
    annual = fact_airport_annual(tables.staging(ANNUAL), tables.airports, years=None)
    return counterfactual.estimate_counterfactual_traffic(
        annual, through_year=through_year
    )


def _store_with_error_metrics(
    warehouse: Warehouse, df: DataFrame, method: str, table: str, error_table: str
) -> DataFrame:
    estimates = warehouse.write(table, df)
    errors = warehouse.write(
        error_table, forecasts.compute_holdout_errors(warehouse.load(estimates), method)
    )
    warehouse.publish({table: estimates, error_table: errors})
    for row in warehouse.load(errors).collect():
        log.info("held-out median error, %s: %.2f%%", row.method, row.median_error_pct)
    return warehouse.load(estimates)

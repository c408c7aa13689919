"""Jobs that build the report tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from climbout.model import ANNUAL, BASELINE_YEAR, REPORT_YEAR
from climbout.plans.quality import suite
from climbout.plans.releases.maintenance import StarMaintainer
from climbout.plans.reports import pages, saved_views
from climbout.plans.staging.loading import write_staging
from climbout.plans.star.model import Star
from climbout.schemas import REPORT_VIEWS
from climbout.sources.tables import Tables
from climbout.sources.warehouse import Warehouse


def files_to_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Run the full pipeline: stage CSV files, build the star schema, run quality checks and write the report pages.

    Deliveries are read from the ``source_files`` table or the ``<csv_dir>/<dataset>`` directories. Each step
    reads the previous step's stored output. Returns the headline recovery metrics per fact table and year.
    """
    inputs = Tables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    warehouse.publish(write_staging(warehouse, inputs.delivery_lines(csv_dir)))

    staging = Tables(spark, warehouse.root).all_staging()
    StarMaintainer(inputs, warehouse).rebuild_from(staging)

    star = Star(spark, warehouse.root)
    warehouse.replace(
        suite.REPORT_TABLE, suite.build_quality_report(star, staging[ANNUAL])
    )
    warehouse.replace_all(
        {
            pages.SCORECARD_PAGE: pages.executive_scorecard(star.annual, star.airports),
            pages.DEEP_DIVE_PAGE: pages.airport_deep_dive(star.monthly, star.airports),
            pages.AIRLINE_PAGE: pages.airline_performance(star.airline),
        }
    )
    return pages.compute_headline_metrics(star.all_facts())


def executive_scorecard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = REPORT_YEAR,
    baseline_year: int = BASELINE_YEAR,
) -> DataFrame:
    """Write the scorecard page: system-wide recovery and airport rankings for the report year."""
    star = Star(spark, data_dir)
    page = pages.executive_scorecard(star.annual, star.airports, year, baseline_year)
    return Warehouse(spark, out_dir).replace(pages.SCORECARD_PAGE, page)


def airport_deep_dive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    years: Sequence[int] = pages.DEEP_DIVE_YEARS,
    cities: Sequence[str] = (),
) -> DataFrame:
    """Write the airport page: monthly trend, recovery and route mix, filtered by year and city."""
    star = Star(spark, data_dir)
    page = pages.airport_deep_dive(star.monthly, star.airports, years, cities)
    return Warehouse(spark, out_dir).replace(pages.DEEP_DIVE_PAGE, page)


def airline_performance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    years: Sequence[int] = (),
) -> DataFrame:
    """Write the airline page: load factor, passengers and revenue with their 2019 baselines."""
    page = pages.airline_performance(Star(spark, data_dir).airline, years)
    return Warehouse(spark, out_dir).replace(pages.AIRLINE_PAGE, page)


def slice_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly trend and fixed baseline for every saved year and city selection."""
    star = Star(spark, data_dir)
    return saved_views.compute_view_trends(
        star.monthly, star.airports, star.read(REPORT_VIEWS)
    )

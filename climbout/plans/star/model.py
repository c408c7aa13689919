"""Read access to the star schema for computing measures."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame

from climbout import schemas
from climbout.model import AIRLINE, ANNUAL, MONTHLY, Source
from climbout.plans.star import facts
from climbout.plans.star.calendar import dim_date
from climbout.sources.tables import Tables


class Star(Tables):
    """The star schema at ``data_dir``. Reads stored tables and lazily derives the rest from staging.

    Every measure can therefore run on a warehouse loaded by ``refresh_star``, which is cheaper for
    repeated queries, or directly on staging, which is cheaper for a single query.
    """

    @cached_property
    def calendar(self) -> DataFrame:
        return self._stored_or(
            schemas.DIM_DATE, lambda: dim_date(self.staging(MONTHLY))
        )

    @cached_property
    def annual(self) -> DataFrame:
        return self._stored_or(
            schemas.FACT_AIRPORT_ANNUAL,
            lambda: facts.fact_airport_annual(self.staging(ANNUAL), self.airports),
        )

    @cached_property
    def monthly(self) -> DataFrame:
        return self._stored_or(
            schemas.FACT_AIRPORT_MONTHLY,
            lambda: facts.fact_airport_monthly(self.staging(MONTHLY), self.airports),
        )

    @cached_property
    def airline(self) -> DataFrame:
        return self._stored_or(
            schemas.FACT_AIRLINE_MONTHLY,
            lambda: facts.fact_airline_monthly(self.staging(AIRLINE)),
        )

    def all_facts(self) -> dict[Source, DataFrame]:
        return {ANNUAL: self.annual, MONTHLY: self.monthly, AIRLINE: self.airline}

    def reported_monthly(self, *measures: str) -> DataFrame:
        """Select the keys and ``measures`` from the monthly fact, dropping rows where any measure is null.

        The result depends on no other metric, so the metric filter is pushed down to the staging scan.
        """

        def build_from_staging() -> DataFrame:
            filtered_staging = facts.filter_by_measures(
                self.staging(MONTHLY), MONTHLY, measures
            )
            return facts.fact_airport_monthly(filtered_staging, self.airports)

        monthly = self._stored_or(schemas.FACT_AIRPORT_MONTHLY, build_from_staging)
        return monthly.select("airport_id", "date_key", *measures).dropna(
            subset=list(measures)
        )

    @cached_property
    def monthly_totals(self) -> DataFrame:
        """Monthly passenger totals: ``airport_id``, ``date_key`` and a non-null ``total_pax``."""
        return self.reported_monthly("total_pax")

    def _stored_or(
        self, table: schemas.Table, fallback: Callable[[], DataFrame]
    ) -> DataFrame:
        return self.read(table) if table.name in self.stored else fallback()

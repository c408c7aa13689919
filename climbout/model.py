"""Domain model for the published statistics: sources, metrics, status flags and reference years."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

BASELINE_YEAR = 2019
PANDEMIC_YEAR = 2020
SETTLED_YEAR = 2023
REPORT_YEAR = 2024
ANNUAL_YEARS = range(BASELINE_YEAR, REPORT_YEAR + 1)
FIRST_MONTH = BASELINE_YEAR * 100 + 1

NATION = "Canada"

# Status flags that explain a missing value.
SUPPRESSED = "x"
NOT_AVAILABLE = ".."

# Staging columns that form the natural key of a published value.
CELL = ("ref_date", "geo", "unit_id", "metric")

# Maps each route sector to the fact column holding its passenger count.
SECTORS = {
    "domestic": "domestic_pax",
    "transborder": "transborder_pax",
    "intl": "intl_pax",
}

# Published monthly totals and the component columns that should sum to each.
MONTHLY_IDENTITIES = {
    "sectors": ("total_pax", tuple(SECTORS.values())),
    "screened": ("total_screened", ("total_pax", "non_pax")),
}


@dataclass(frozen=True, eq=False)
class Source:
    """A published source table in long format, with one value per row.

    Attributes:
        name: The source's name in deliveries and reports.
        label_header: The CSV header of the metric label column.
        metrics: Mapping from each fact column to the exact source label summed into it.
        century_start: The earliest year a ``Mon-YY`` period can resolve to; None for yearly periods.
        name_column: The airport column that holds the location name used by this source; None for a
            national source.
    """

    name: str
    label_header: str
    metrics: Mapping[str, str]
    century_start: int | None
    name_column: str | None


ANNUAL = Source(
    name="annual",
    label_header="Air passenger traffic",
    # Source labels for enplaned and deplaned passengers, keyed by fact column.
    metrics={
        "domestic_pax": "Domestic sector",
        "transborder_pax": "Transborder sector",
        "intl_pax": "Other International sector",
        "total_pax": "Total, passenger sector",
        "passenger_flights": "Passenger flights",
    },
    century_start=None,
    name_column="geo_name_annual",
)

MONTHLY = Source(
    name="monthly",
    label_header="Screened traffic",
    # Source labels for screened traffic, keyed by fact column.
    metrics={
        "total_screened": "Total screened traffic",
        "total_pax": "Total passengers",
        "domestic_pax": "Domestic sector passengers",
        "transborder_pax": "Transborder sector passengers",
        "intl_pax": "Other International sector passengers",
        "non_pax": "Non-passengers",
    },
    century_start=2000,
    name_column="geo_name_monthly",
)

AIRLINE = Source(
    name="airline",
    label_header="Operational and financial statistics",
    # Source labels for airline metrics, keyed by fact column. All but the load factor are in thousands.
    metrics={
        "passengers": "Passengers",
        "load_factor": "Load factor",
        "available_seat_km": "Available seat-kilometres",
        "passenger_km": "Passenger-kilometres",
        "hours_flown": "Hours flown",
        "fuel_consumed": "Turbo fuel consumed",
        "total_revenue": "Total operating revenues",
        "total_expenses": "Total operating expenses",
    },
    century_start=1950,
    name_column=None,
)

SOURCES = (ANNUAL, MONTHLY, AIRLINE)

ADDITIVE_AIRLINE_METRICS = {
    name: label for name, label in AIRLINE.metrics.items() if name != "load_factor"
}

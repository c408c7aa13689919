"""Explicit schemas and constraints for the input and star schema tables. No schema is inferred."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from climbout.model import AIRLINE, ANNUAL, MONTHLY, SOURCES


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, its column types, the keys that must be unique and the required columns."""

    name: str
    columns: Mapping[str, str]
    keys: tuple[tuple[str, ...], ...] = ()
    required: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def with_fact_id(self) -> Table:
        """Return a copy of this definition with ``fact_id`` added as a surrogate primary key."""
        return Table(
            self.name,
            {"fact_id": "bigint", **self.columns},
            keys=(("fact_id",), *self.keys),
            required=("fact_id", *self.required),
        )


STAGING_COLUMNS = {
    "ref_date": "string",
    "geo": "string",
    "unit_id": "bigint",
    "metric": "string",
    "raw_value": "string",
    "status": "string",
    "scalar_factor": "string",
}

AIRPORT_STRING_COLUMNS = (
    "iata_code",
    "city",
    "province",
    "airport_name_full",
    "geo_name_annual",
    "geo_name_monthly",
)
AIRPORT_COLUMNS = {
    "airport_id": "bigint",
    **dict.fromkeys(AIRPORT_STRING_COLUMNS, "string"),
}

CALENDAR_COLUMNS = {
    "date_key": "int",
    "year": "int",
    "month_num": "int",
    "month_name": "string",
    "quarter": "int",
    "is_baseline": "int",
    "is_pandemic": "int",
}

STAGING = {source: Table(f"stg_{source.name}", STAGING_COLUMNS) for source in SOURCES}

AIRPORT_LIST = Table("airport_list", AIRPORT_COLUMNS, keys=(("airport_id",),))

AIRPORT_EDITS = Table(
    "airport_edits",
    {
        "edit_id": "bigint",
        "edited_at": "timestamp_ntz",
        "removed": "boolean",
        **AIRPORT_COLUMNS,
    },
    keys=(("edit_id",),),
)

MONTHLY_RELEASES = Table(
    "monthly_releases",
    {
        "notice_id": "bigint",
        "released_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "withdrawn": "boolean",
        **STAGING_COLUMNS,
    },
    keys=(("notice_id",),),
)

SOURCE_FILES = Table(
    "source_files",
    {
        "file_id": "bigint",
        "dataset": "string",
        "file_name": "string",
        "csv_text": "string",
    },
    keys=(("file_id",),),
)

REPORT_VIEWS = Table(
    "report_views",
    {
        "view_id": "bigint",
        "year_list": "array<int>",
        "city_list": "array<string>",
        "exclude_pandemic": "boolean",
    },
    keys=(("view_id",),),
)

DIM_AIRPORT = Table(
    "dim_airport",
    AIRPORT_COLUMNS,
    keys=(("airport_id",),),
    required=tuple(AIRPORT_COLUMNS),
)

DIM_DATE = Table(
    "dim_date",
    CALENDAR_COLUMNS,
    keys=(("date_key",),),
    required=tuple(CALENDAR_COLUMNS),
)

FACT_AIRPORT_ANNUAL = Table(
    "fact_airport_annual",
    {"airport_id": "bigint", "year": "int", **dict.fromkeys(ANNUAL.metrics, "bigint")},
    keys=(("airport_id", "year"),),
    required=("airport_id", "year"),
)

FACT_AIRPORT_MONTHLY = Table(
    "fact_airport_monthly",
    {
        "airport_id": "bigint",
        "date_key": "int",
        **dict.fromkeys(MONTHLY.metrics, "bigint"),
    },
    keys=(("airport_id", "date_key"),),
    required=("airport_id", "date_key"),
)

FACT_AIRLINE_MONTHLY = Table(
    "fact_airline_monthly",
    {
        "date_key": "int",
        **dict.fromkeys(AIRLINE.metrics, "bigint"),
        "load_factor": "double",
    },
    keys=(("date_key",),),
    required=("date_key",),
)

DIMENSIONS = (DIM_AIRPORT, DIM_DATE)
FACTS = {
    ANNUAL: FACT_AIRPORT_ANNUAL,
    MONTHLY: FACT_AIRPORT_MONTHLY,
    AIRLINE: FACT_AIRLINE_MONTHLY,
}

STAR = (*DIMENSIONS, *FACTS.values())

# Snapshot of the airport list before any edits, for warehouses with no list stored alongside them.
LISTED_AIRPORTS = Table("listed_airports", AIRPORT_COLUMNS)

INVALID_PERIODS = Table("quarantine_unreadable_periods", STAGING_COLUMNS)

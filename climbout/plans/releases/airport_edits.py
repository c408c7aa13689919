"""Apply corrections to the airport dimension.

Only the latest edit for each airport is applied, as either a delete or a full-row upsert. An upsert
with a null string column is rejected, and the airport keeps its row from the airport list. A ledger
stores the latest edit per airport, so results are unaffected by batching, late arrivals or duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climbout.operators.constraints import validate_constraints
from climbout.operators.frames import latest_per_key, union_all
from climbout.schemas import (
    AIRPORT_COLUMNS,
    AIRPORT_STRING_COLUMNS,
    DIM_AIRPORT,
    LISTED_AIRPORTS,
)
from climbout.sources.warehouse import TableFiles, Warehouse

LEDGER_TABLE = "last_airport_edits"
EDITED_TABLE = "edited_airports"
QUARANTINE_TABLE = "quarantine_airport_edits"

# Snapshot of the dimension used to load the facts, retained until the facts reflect the edits.
LOADED_TABLE = "loaded_airports"

# All warehouse tables that hold state from previous edits.
HISTORY_TABLES = (
    LISTED_AIRPORTS.name,
    LEDGER_TABLE,
    EDITED_TABLE,
    QUARANTINE_TABLE,
    LOADED_TABLE,
)


def get_latest_edits(edits: DataFrame) -> DataFrame:
    return latest_per_key(edits, ["airport_id"], ["edited_at", "edit_id"])


def apply_edits(airports: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply the latest edits to the airports. ``edit_id`` identifies the edit applied to a row, if any."""
    valid_edits = edits.filter(~_is_rejected())
    unchanged = airports.join(valid_edits, "airport_id", "left_anti")
    upserts = valid_edits.filter(~F.col("removed")).select(*AIRPORT_COLUMNS, "edit_id")
    return union_all([unchanged, upserts])


def write_edits(
    warehouse: Warehouse, listed_airports: DataFrame, edits: DataFrame
) -> dict[str, TableFiles]:
    """Apply a batch of edits and write the validated dimension and its history tables without publishing."""
    previous_edits = [warehouse.read(LEDGER_TABLE)] if LEDGER_TABLE in warehouse else []
    written = warehouse.write_all(
        {
            LISTED_AIRPORTS.name: listed_airports,
            LEDGER_TABLE: get_latest_edits(union_all([*previous_edits, edits])),
        }
    )
    listed_airports, latest_edits = map(warehouse.load, written.values())

    null_columns = F.array(
        *(F.when(F.col(name).isNull(), name) for name in AIRPORT_STRING_COLUMNS)
    )
    rejected_edits = latest_edits.filter(_is_rejected()).withColumn(
        "missing", F.array_join(null_columns, ", ")
    )
    written |= warehouse.write_all(
        {
            EDITED_TABLE: apply_edits(listed_airports, latest_edits),
            QUARANTINE_TABLE: rejected_edits,
        }
    )
    validate_constraints(warehouse.load(written[EDITED_TABLE]), DIM_AIRPORT)
    return {
        **written,
        DIM_AIRPORT.name: written[EDITED_TABLE].carve(lambda _: True, listed_airports),
    }


def _is_rejected() -> Column:
    return ~F.col("removed") & F.greatest(
        *(F.col(name).isNull() for name in AIRPORT_STRING_COLUMNS)
    )

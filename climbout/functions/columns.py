"""Helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def sql_string_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def sql_name(name: str) -> str:
    """Escape and quote ``name`` as a SQL identifier."""
    return f"`{name.replace('`', '``')}`"


def alias_columns(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    return [as_column(value).alias(name) for name, value in columns.items()]


def unpivot_columns(
    label_col: str, rows: Mapping[str, Mapping[str, ColumnOrName]]
) -> Column:
    """Unpivot multiple columns into one row per entry of ``rows``, with the entry's key in ``label_col``."""
    structs = [
        F.struct(F.lit(label).alias(label_col), *alias_columns(row))
        for label, row in rows.items()
    ]
    return F.inline(F.array(*structs))

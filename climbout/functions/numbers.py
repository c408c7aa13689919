"""Parsing and aggregation of numeric strings. The ``text`` argument is the name of a string column.

A valid number has an optional minus sign, 1-15 digits and an optional decimal point with 1-6 digits, and
may be padded with spaces. Anything else (blank, ``1,234``, ``n/a``) parses to null, never to 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from climbout.functions.columns import ColumnOrName, as_column

NUMBER_PATTERN = r"\A *-?[0-9]{1,15}(?:\.[0-9]{1,6})? *\z"
NUMBER_TYPE = "decimal(24,6)"
SUM_TYPE = "decimal(38,6)"

# Integer parts are split at this digit into high and low halves, summed separately to avoid 64-bit overflow.
LOW_DIGITS = 7


def is_number(text: str) -> Column:
    """Check whether the string is a valid number. The result is never null."""
    return F.expr(f"{text} IS NOT NULL AND {_is_number_sql(text)}")


def number(text: str) -> Column:
    """Parse the string as an exact decimal, returning null if it is invalid."""
    return F.expr(_value(text))


def sum_of_whole_parts(text: str, where: str) -> Column:
    """Sum the integer parts of the values in rows matching the SQL predicate ``where``."""
    return F.expr(_sum_integer_parts_sql(text, where))


def exact_sum(text: str, where: str) -> Column:
    """Compute the exact sum of the values in rows matching the SQL predicate ``where``.

    Integer parts and millionths are summed as integers. This is as precise as summing wide decimals and
    much faster, because few values are long or have a fractional part.
    """
    integer_sum = _sum_integer_parts_sql(text, where)
    millionths_sum = _sum_millionths_sql(text, where)
    return F.expr(f"CAST({integer_sum} + {millionths_sum} * 0.000001 AS {SUM_TYPE})")


def fractional_sum(text: str, where: str) -> Column:
    """Return ``exact_sum`` if it has a fractional part, otherwise null."""
    return F.when(
        F.expr(f"{_sum_millionths_sql(text, where)} % 1000000 != 0"),
        exact_sum(text, where),
    )


def truncated_sum(text: str, where: str) -> Column:
    """Return ``exact_sum`` truncated toward zero. Fails on 64-bit overflow."""
    return truncate_toward_zero(exact_sum(text, where))


def truncate_toward_zero(value: ColumnOrName) -> Column:
    """Cast the value to bigint, truncating toward zero."""
    return as_column(value).cast("bigint")


def _is_number_sql(text: str) -> str:
    return f"{text} RLIKE r'{NUMBER_PATTERN}'"


def _case_when_sql(condition: str, value: str) -> str:
    return f"CASE WHEN {condition} THEN {value} END"


def _value(text: str) -> str:
    return _case_when_sql(_is_number_sql(text), f"CAST({text} AS {NUMBER_TYPE})")


def _sum_integer_parts_sql(text: str, where: str) -> str:
    int_part = _case_when_sql(
        _is_number_sql(text), f"CAST(SUBSTRING_INDEX({text}, '.', 1) AS BIGINT)"
    )
    low = _case_when_sql(where, f"{int_part} % {10**LOW_DIGITS}")
    high = _case_when_sql(
        f"OCTET_LENGTH({text}) > {LOW_DIGITS} AND {where}",
        f"{int_part} DIV {10**LOW_DIGITS}",
    )
    return f"(COALESCE(SUM({high}), 0) * {10**LOW_DIGITS}BD + SUM({low}))"


def _sum_millionths_sql(text: str, where: str) -> str:
    fraction = _case_when_sql(
        f"{text} LIKE '%.%'", f"CAST({_value(text)} % 1 * 1000000 AS BIGINT)"
    )
    return f"COALESCE(SUM({_case_when_sql(where, fraction)}), 0)"

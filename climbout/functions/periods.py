"""Period string parsing and month arithmetic.

A date key is the integer YYYYMM. A month index counts months from year 0, so that differences and
window ranges are in calendar months.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from climbout.functions.columns import ColumnOrName, as_column
from climbout.model import Source

# Month abbreviations as they appear in the source data.
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

MONTH_PATTERN = rf"\A(?:{'|'.join(MONTHS)})-[0-9]{{2}}\z"
YEAR_PATTERN = r"\A[0-9]{4}\z"


def is_valid_period(source: Source, period: ColumnOrName = "ref_date") -> Column:
    """Check whether the string exactly matches the source's period format. The result is never null."""
    period = as_column(period)
    pattern = YEAR_PATTERN if source.century_start is None else MONTH_PATTERN
    return period.isNotNull() & period.rlike(pattern)


def period_key(source: Source, period: ColumnOrName = "ref_date") -> Column:
    """Parse a period into a year or date key, depending on the source. Invalid periods become null.

    Spark's date parser is avoided because it accepts ``jan-19`` and always parses ``Jan-81`` as 2081.
    """
    period = as_column(period)
    if source.century_start is None:
        return F.when(is_valid_period(source, period), period.cast("int"))
    two_digit_year = F.substring(period, 5, 2).cast("int")
    year = (
        F.pmod(two_digit_year - source.century_start, F.lit(100)) + source.century_start
    )
    month = F.find_in_set(F.substring(period, 1, 3), F.lit(",".join(MONTHS)))
    return F.when(is_valid_period(source, period), year * 100 + month)


def format_month(date_key: int) -> str:
    return f"{MONTHS[date_key % 100 - 1]}-{date_key // 100 % 100:02d}"


def january_key(year: int) -> int:
    return year * 100 + 1


def december_key(year: int) -> int:
    return year * 100 + 12


def shift_months(date_key: int, months: int) -> int:
    year_offset, month = divmod(date_key % 100 - 1 + months, 12)
    return (date_key // 100 + year_offset) * 100 + month + 1


def year_of(date_key: ColumnOrName = "date_key") -> Column:
    return (as_column(date_key) / 100).cast("int")


def month_of(date_key: ColumnOrName = "date_key") -> Column:
    return as_column(date_key) % 100


def quarter_of(date_key: ColumnOrName = "date_key") -> Column:
    return ((month_of(date_key) + 2) / 3).cast("int")


def month_name(date_key: ColumnOrName = "date_key") -> Column:
    return F.date_format(
        F.make_date(year_of(date_key), month_of(date_key), F.lit(1)), "MMMM"
    )


def month_index(date_key: ColumnOrName = "date_key") -> Column:
    return year_of(date_key) * 12 + month_of(date_key) - 1


def months_since(start_key: int, date_key: ColumnOrName = "date_key") -> Column:
    return month_index(date_key) - month_index(F.lit(start_key))


def month_index_to_date_key(index: ColumnOrName) -> Column:
    index = as_column(index)
    return (F.floor(index / 12) * 100 + index % 12 + 1).cast("int")


def in_years(years: Iterable[int], date_key: ColumnOrName = "date_key") -> Column:
    """Build a year filter from date key ranges, so Parquet statistics can be used for pruning."""
    date_key = as_column(date_key)
    predicates = (
        date_key.between(january_key(year), december_key(year))
        for year in sorted(set(years))
    )
    return reduce(or_, predicates, F.lit(False))

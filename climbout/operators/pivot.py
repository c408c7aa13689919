"""Add period keys to long-format rows and pivot their metrics into columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climbout.functions import numbers
from climbout.functions.columns import alias_columns, sql_string_literal
from climbout.functions.periods import period_key
from climbout.model import Source

MONTHS_PER_CENTURY = 1200

Total = Callable[[str, str], Column]


def with_date_key(df: DataFrame, source: Source, how: str = "inner") -> DataFrame:
    """Add ``date_key`` from a ``Mon-YY`` ``ref_date``; an inner join drops unparseable periods.

    There are only 1,200 valid strings, so they are broadcast as a lookup table. This is cheaper than
    parsing every row, and downstream ``date_key`` filters shrink the lookup and drop rows at the scan.
    """
    month_sql = f"add_months(DATE '{source.century_start}-01-01', CAST(id AS INT))"
    lookup_df = df.sparkSession.range(
        0, MONTHS_PER_CENTURY, numPartitions=1
    ).selectExpr(
        f"date_format({month_sql}, 'MMM-yy') AS ref_date",
        f"year({month_sql}) * 100 + month({month_sql}) AS date_key",
    )
    return df.join(F.broadcast(lookup_df), "ref_date", how)


def with_period_key(df: DataFrame, source: Source) -> DataFrame:
    """Add ``period_key`` to every row: its year or date key, or null if the period is unparseable."""
    if source.century_start is None:
        return df.withColumn("period_key", period_key(source))
    return with_date_key(df, source, "left").withColumnRenamed("date_key", "period_key")


def pivot_metrics(
    df: DataFrame,
    grain: Sequence[str],
    metrics: Mapping[str, str],
    *extra_aggs: Column,
    total: Total = numbers.truncated_sum,
) -> DataFrame:
    """Pivot to one row per ``grain``, summing each metric's numeric values (null if there are none).

    ``metrics`` maps output columns to labels, and ``extra_aggs`` are additional aggregates. A group
    is kept even if none of its labels is mapped. ``total`` controls how fractional values are handled.

    Conditional sums need one shuffle where ``DataFrame.pivot`` needs two. Partial aggregation keeps
    a hub's rows from being shuffled to a single task, and a row is parsed only if its sum is used.
    """
    sums = {name: metric_total(label, total) for name, label in metrics.items()}
    return df.groupBy(*grain).agg(*extra_aggs, *alias_columns(sums))


def metric_total(label: str, total: Total) -> Column:
    return total("raw_value", f"metric = {sql_string_literal(label)}")

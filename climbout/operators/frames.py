"""Helpers to union, update and deduplicate DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climbout.functions.columns import ColumnOrName
from climbout.operators.skew import split_by_bloom_filter


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def revise(
    rows: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    change: Callable[[DataFrame], DataFrame],
    gather_by: str,
) -> DataFrame:
    """Apply the ``change`` transform, which must not alter rows whose key is absent from ``changes``.

    Rows excluded by the Bloom filter pass through without a shuffle. The rest are transformed and
    rebalanced by ``gather_by``, so that they can be written to few files.
    """
    candidates_df, unchanged_df = split_by_bloom_filter(rows, changes, key)
    return union_all([unchanged_df, change(candidates_df).hint("rebalance", gather_by)])


def top_n_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[ColumnOrName],
    n: int,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``place``.

    Spark applies the limit in every task before the shuffle, so skewed groups stay small.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return rows.withColumn("place", row_number).filter(F.col("place") <= n)


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the greatest ``order_cols`` values."""
    return top_n_per_group(rows, key, [F.desc(name) for name in order_cols], 1).drop(
        "place"
    )

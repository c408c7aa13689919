"""Column type, uniqueness, not-null and foreign key constraints, none of which Parquet enforces."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climbout.functions.columns import unpivot_columns
from climbout.operators.frames import union_all
from climbout.schemas import Table


class ConstraintError(ValueError):
    """Raised when a table has a duplicate key or a null in a required column."""


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns in schema order and cast them to their declared types."""
    return df.selectExpr(
        *(f"CAST({name} AS {data_type})" for name, data_type in table.columns.items())
    )


def find_duplicate_keys(
    df: DataFrame, key: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return duplicate values of ``key`` with their ``row_count`` and any extra aggregates."""
    counts_df = df.groupBy(*key).agg(F.count("*").alias("row_count"), *extra_aggs)
    return counts_df.filter(F.col("row_count") > 1)


def find_orphan_keys(
    fact_df: DataFrame, dimension_df: DataFrame, key: str, *extra_aggs: Column
) -> DataFrame:
    """Return fact ``key`` values missing from the dimension, each with an ``orphan_rows`` count.

    Aggregating first means the join processes each key only once.
    """
    counts_df = fact_df.groupBy(key).agg(F.count("*").alias("orphan_rows"), *extra_aggs)
    return counts_df.join(dimension_df, key, "left_anti")


def find_constraint_violations(df: DataFrame, table: Table) -> DataFrame:
    """Return each violated constraint with its ``offending_rows`` count, using a single scan.

    Each rule is a maximum group size: one row per key value, and zero with a null required column.
    """
    key_cols = sorted({name for key in table.keys for name in key})

    def build_rule(
        condition: Column, key: Sequence[str], max_rows: int
    ) -> dict[str, Column]:
        key_values = {
            name: F.when(F.lit(name in key), F.col(name)) for name in key_cols
        }
        return {"applies": condition, "limit": F.lit(max_rows), **key_values}

    unique_rules = {
        f"({', '.join(key)}) must be unique": build_rule(F.lit(True), key, 1)
        for key in table.keys
    }
    not_null_rules = {
        f"{name} is required": build_rule(F.col(name).isNull(), (), 0)
        for name in table.required
    }
    return (
        df.select(unpivot_columns("rule", {**unique_rules, **not_null_rules}))
        .filter("applies")
        .groupBy("rule", "limit", *key_cols)
        .count()
        .filter(F.col("count") > F.col("limit"))
        .groupBy("rule")
        .agg(F.sum("count").alias("offending_rows"))
    )


def are_unique_and_non_null(
    df: DataFrame, keys: Sequence[Sequence[str]], required_cols: Sequence[str] = ()
) -> bool:
    """Return whether all keys are unique and all key columns and ``required_cols`` are non-null.

    If a key's last column is an integer, 64 consecutive values share one bitmap, and only the bitmaps
    are shuffled. A row with a null sets no bit, so nulls need no separate scan: a constraint is
    violated if and only if a bitmap has fewer set bits than rows.
    """
    non_key_cols = [
        name for name in required_cols if not any(name in key for key in keys)
    ]

    def has_null(*key: str) -> Column:
        return reduce(or_, map(F.isnull, [*key, *non_key_cols]), F.lit(False))

    def find_violations(key: Sequence[str]) -> DataFrame:
        *leading_cols, last_col = key
        if dict(df.dtypes)[last_col] not in ("int", "bigint"):
            return union_all(
                check.select()
                for check in (df.filter(has_null(*key)), find_duplicate_keys(df, key))
            )
        bit = F.when(has_null(*key), 0).otherwise(
            F.expr(f"shiftleft(1L, CAST({last_col} & 63 AS INT))")
        )
        buckets = df.groupBy(*leading_cols, F.shiftright(last_col, 6))
        return buckets.agg(
            (F.count("*") > F.bit_count(F.bit_or(bit))).alias("_broken")
        ).filter("_broken")

    checks = [find_violations(key) for key in keys] or [df.filter(has_null())]
    return union_all(check.select() for check in checks).count() == 0


def validate_constraints(df: DataFrame, table: Table) -> None:
    """Raise ``ConstraintError`` if ``df`` violates the table's uniqueness or not-null constraints."""
    if are_unique_and_non_null(df, table.keys, table.required):
        return
    if violations := find_constraint_violations(df, table).collect():
        details = "; ".join(
            f"{row.rule} ({row.offending_rows} rows)" for row in violations
        )
        raise ConstraintError(f"{table.name}: {details}")

"""Column profiling for published tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climbout.functions.columns import unpivot_columns
from climbout.operators.frames import union_all

COLUMN_METADATA_FIELDS = ("table_name", "column_name", "data_type")


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's type, row count, null count and exact distinct count, in one scan per table.

    Values of all types are compared as strings, which preserves distinctness.
    """

    def unpivot_table(name: str, df: DataFrame) -> DataFrame:
        # An all-null row with zero weight keeps the columns of an empty table in the result.
        placeholder = df.sparkSession.range(1).select(F.lit(0).alias("_rows"))
        weighted = union_all([df.withColumn("_rows", F.lit(1)), placeholder])
        values = {
            column: {
                "data_type": F.lit(data_type.upper()),
                "value": F.col(column).cast("string"),
            }
            for column, data_type in df.dtypes
        }
        return weighted.select(
            F.lit(name).alias("table_name"),
            unpivot_columns("column_name", values),
            "_rows",
        )

    return (
        union_all(unpivot_table(name, df) for name, df in tables.items())
        .groupBy(*COLUMN_METADATA_FIELDS, "value")
        .agg(F.sum("_rows").alias("rows"))
        .groupBy(*COLUMN_METADATA_FIELDS)
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(F.when(F.isnull("value"), F.col("rows"))).alias("null_rows"),
            F.count("value").alias("distinct_values"),
        )
    )

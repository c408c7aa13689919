"""Row numbers, ranks, lag/lead values and medians for groups too large for one task.

A window function sends each entire group to one task. These operators instead range-partition on
both the group and sort columns, so a large group spans several partitions. Each partition is
processed independently, using a boundary table with one row per partition that describes the data
before and after it. Sort keys are ascending and must be unique within a group. ``num_partitions``
sets the partition count; by default Spark chooses it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from climbout.functions.columns import alias_columns
from climbout.sources.scratch import materialize

PARTITION_ID_COLUMN = "_slice"
ROW_INDEX_COLUMN = "_seat"

# monotonically_increasing_id stores a row's index within its partition in the low 33 bits.
MAX_ROWS_PER_PARTITION = 1 << 33


def with_row_number(
    df: DataFrame,
    order_cols: Sequence[str],
    output_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Prepend a consecutive, 1-based global row number, ordered by ``order_cols``."""
    partitioned_df = _range_partition(df, order_cols, num_partitions)
    row_number = F.col("_offset") + F.col(ROW_INDEX_COLUMN) + 1
    return _with_partition_boundaries(partitioned_df, {}).select(
        row_number.alias(output_col), *df.columns
    )


def with_group_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    tie_break_col: str,
    output_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add each row's rank: 1 plus the number of rows in its group with a lower ``value_col``.

    ``tie_break_col`` does not affect the rank; it lets a very common value span several partitions.
    """
    partitioned_df = _range_partition(
        df, [*group_cols, value_col, tie_break_col], num_partitions
    )
    annotated_df = _with_partition_boundaries(
        partitioned_df,
        {"_group_before": group_cols, "_ties_before": [*group_cols, value_col]},
    )
    local_rank = F.rank().over(
        Window.partitionBy(PARTITION_ID_COLUMN, *group_cols).orderBy(value_col)
    )
    rank = local_rank + F.col("_group_before") - F.col("_ties_before")
    return annotated_df.select(*df.columns, rank.alias(output_col))


def with_position_and_neighbours(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    carry: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Add the 1-based ``position`` within the group, and the lag and lead of the ``carry`` columns.

    The lag and lead are the structs ``previous`` and ``following``, null at group boundaries.
    """
    group_key = F.struct(*group_cols)
    payload = F.struct(*carry)
    annotated_df = _with_partition_boundaries(
        _range_partition(df, [*group_cols, *order_cols], num_partitions),
        {"_group_before": group_cols},
        edge=F.struct(group_key.alias("key"), payload.alias("carried")),
    )
    local_window = Window.partitionBy(PARTITION_ID_COLUMN, *group_cols).orderBy(
        ROW_INDEX_COLUMN
    )

    def get_boundary_payload(boundary_col: str) -> Column:
        return F.when(
            F.col(f"{boundary_col}.key") == group_key, F.col(f"{boundary_col}.carried")
        )

    return annotated_df.select(
        *df.columns,
        (F.row_number().over(local_window) + F.col("_group_before")).alias("position"),
        F.coalesce(
            F.lag(payload).over(local_window), get_boundary_payload("_row_before")
        ).alias("previous"),
        F.coalesce(
            F.lead(payload).over(local_window), get_boundary_payload("_row_after")
        ).alias("following"),
    )


def summarize_with_median(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    tie_break_col: str,
    aggregates: Mapping[str, Column],
    num_partitions: int | None = None,
) -> DataFrame:
    """Compute each group's ``aggregates`` and the exact ``median`` of a non-null ``value_col``.

    Spark's built-in exact median collects all of a group's values in one task. This numbers the
    sorted rows and looks up the middle two instead.
    """
    numbered_df = with_row_number(
        df, [*group_cols, value_col, tie_break_col], "_position", num_partitions
    )
    endpoint_sum = F.min("_position") + F.max("_position")
    middle_positions = F.array(
        F.shiftright(endpoint_sum, 1), F.shiftright(endpoint_sum + 1, 1)
    )
    return (
        numbered_df.groupBy(*group_cols)
        .agg(middle_positions.alias("_middle"), *alias_columns(aggregates))
        .withColumn("_position", F.explode("_middle"))
        .join(
            numbered_df.select("_position", F.col(value_col).alias("_value")),
            "_position",
        )
        .groupBy(*group_cols, *aggregates)
        .agg(F.avg("_value").alias("median"))
    )


def _range_partition(
    df: DataFrame, order_cols: Sequence[str], num_partitions: int | None
) -> DataFrame:
    """Range-partition and sort rows, adding the partition ID and a 0-based index within it.

    Spark resamples the range bounds each time a plan runs. The checkpoint ensures that the rows and
    their boundary table use the same bounds.
    """
    partitioned_df = (
        df.repartitionByRange(num_partitions, *order_cols)
        if num_partitions
        else df.repartitionByRange(*order_cols)
    )
    index_cols = {
        PARTITION_ID_COLUMN: F.spark_partition_id(),
        ROW_INDEX_COLUMN: F.monotonically_increasing_id() % MAX_ROWS_PER_PARTITION,
    }
    return materialize(
        partitioned_df.sortWithinPartitions(*order_cols).withColumns(index_cols)
    )


def _with_partition_boundaries(
    partitioned_df: DataFrame,
    run_keys: Mapping[str, Sequence[str]],
    edge: Column | None = None,
) -> DataFrame:
    """Add partition boundary metadata to each row.

    ``_offset`` counts the rows in earlier partitions. ``run_keys`` maps output columns to prefixes of
    the sort key; each counts the rows in earlier partitions that match this row on that prefix.
    ``_row_before`` and ``_row_after`` hold ``edge`` for the rows just before and after the partition.
    """
    aggregates = {"_size": F.count("*")}
    for name, columns in run_keys.items():
        # The maximum key is the partition's last; negating the index selects that key's first row.
        aggregates[name] = F.max(
            F.struct(
                F.struct(*columns).alias("key"), (-F.col(ROW_INDEX_COLUMN)).alias("at")
            )
        )
    if edge is not None:
        aggregates.update(
            _row_before=F.max_by(edge, ROW_INDEX_COLUMN),
            _row_after=F.min_by(edge, ROW_INDEX_COLUMN),
        )

    window = Window.orderBy(PARTITION_ID_COLUMN)
    boundaries_df = (
        partitioned_df.groupBy(PARTITION_ID_COLUMN)
        .agg(*alias_columns(aggregates))
        .withColumn("_offset", F.sum("_size").over(window) - F.col("_size"))
        .withColumns({name: _last_run_in_partition(name, window) for name in run_keys})
        .withColumns({name: _carried_over_run(name, window) for name in run_keys})
    )
    if edge is not None:
        row_before = F.lag("_row_before").over(window)
        row_after = F.lead("_row_after").over(window)
        boundaries_df = boundaries_df.withColumns(
            {"_row_before": row_before, "_row_after": row_after}
        )

    def count_preceding_rows(run_col: str) -> Column:
        is_same_run = F.col(f"{run_col}.key") == F.struct(*run_keys[run_col])
        return F.when(
            is_same_run, F.col("_offset") - F.col(f"{run_col}.start")
        ).otherwise(0)

    joined_df = partitioned_df.join(F.broadcast(boundaries_df), PARTITION_ID_COLUMN)
    return joined_df.withColumns(
        {name: count_preceding_rows(name) for name in run_keys}
    )


def _last_run_in_partition(run_col: str, window: WindowSpec) -> Column:
    """Return the last run's key and global start index, or null if it began in an earlier partition."""
    key = F.col(f"{run_col}.key")
    start = F.col("_offset") - F.col(f"{run_col}.at")
    is_new_run = ~key.eqNullSafe(F.lag(key).over(window))
    return F.when(is_new_run, F.struct(key.alias("key"), start.alias("start")))


def _carried_over_run(run_col: str, window: WindowSpec) -> Column:
    """Return the previous partition's last run, regardless of which partition it began in."""
    return F.last(run_col, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )

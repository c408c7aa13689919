"""Helpers for running NumPy functions in Spark tasks on Arrow batch slices that fit in the CPU cache."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from climbout.llm.arrays import mark_run_starts, counts_to_offsets, find_run_offsets

SLICE_BYTES = 1 << 19
ROW_OVERHEAD_BYTES = 64

Columns = Mapping[str, object]


def text_udf(
    func: Callable[[pa.Array], Columns], schema: str
) -> Callable[[str], Column]:
    """Wrap a function over a column of UTF-8 bytes as an Arrow UDF that returns one struct per row."""
    build_batch = _make_batch_builder(schema)

    @F.arrow_udf(StructType.fromDDL(schema))
    def apply(texts: pa.Array) -> pa.Array:
        batches = [build_batch(func(texts[start:end])) for start, end in slices(texts)]
        return pa.concat_batches(batches).to_struct_array()

    return lambda col_name: apply(F.col(col_name).cast("binary"))


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to batch slices sized by the ``text`` column. It may return any number of rows."""
    build_batch = _make_batch_builder(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch["text"]):
                yield build_batch(func(batch[start:end]))

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    payload_col: str = "text",
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, avoiding the overhead of one call per small group.

    The caller must ensure that group sizes are bounded. Slices are sized by the bytes in ``payload_col``.
    """
    build_batch = _make_batch_builder(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            batch = pa.concat_batches([*pending, batch])
            *complete_slices, last_slice = slices(
                batch[payload_col], find_run_offsets(batch[key].to_numpy())[:-1]
            )
            for start, end in complete_slices:
                yield build_batch(func(batch[start:end]))
            pending = [batch[last_slice[0] :]]
        for batch in pending:
            yield build_batch(func(batch))

    return (
        df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )


def slices(
    column: pa.Array, starts: np.ndarray | None = None, max_bytes: int = SLICE_BYTES
) -> list[tuple[int, int]]:
    """Return row ranges of roughly ``max_bytes`` each, splitting only at ``starts`` if provided."""
    starts = np.arange(len(column)) if starts is None else starts
    byte_offsets = counts_to_offsets(
        pc.binary_length(column).fill_null(0).to_numpy() + ROW_OVERHEAD_BYTES
    )
    starts = starts[mark_run_starts(byte_offsets[starts] // max_bytes)]
    return list(pairwise([*starts.tolist(), len(column)]))


def _make_batch_builder(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.record_batch(
        [columns[name] for name in arrow_schema.names], schema=arrow_schema
    )

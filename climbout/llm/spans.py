"""Half-open spans of a document, as arrays of (start, end)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climbout.llm.rows import ROW_KEY_COLUMNS, join_results

SPANS_TYPE = "array<struct<start: int, end: int>>"


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent (``start``, ``end``) intervals into one ``spans`` array per row key.

    With starts and ends sorted independently, a gap occurs exactly where a start exceeds the previous end.
    """
    distinct_spans = F.collect_set(F.struct("start", "end"))
    sorted_bounds = spans.groupBy(*ROW_KEY_COLUMNS).agg(
        F.sort_array(distinct_spans["start"]).alias("starts"),
        F.sort_array(distinct_spans["end"]).alias("ends"),
    )
    starts = F.filter(
        "starts", lambda start, i: F.coalesce(start > F.get("ends", i - 1), F.lit(True))
    )
    ends = F.filter(
        "ends", lambda end, i: F.coalesce(end < F.get("starts", i + 1), F.lit(True))
    )
    return sorted_bounds.select(
        *ROW_KEY_COLUMNS, F.arrays_zip(starts, ends).cast(SPANS_TYPE).alias("spans")
    )


def with_merged_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return ``select_keyed_rows(docs)`` with merged ``spans``, defaulting to an empty array."""
    return join_results(docs, merge_spans(spans)).withColumn(
        "spans", F.coalesce("spans", F.array().cast(SPANS_TYPE))
    )


def slice_between_spans(
    spans: Column, doc_length: Column, slice_fn: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``slice_fn(position, length)`` to each gap before, between and after the spans. Positions are 1-based."""
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(doc_length))
    return F.zip_with(starts, ends, lambda start, end: slice_fn(start + 1, end - start))


def total_length(spans: str) -> Column:
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )

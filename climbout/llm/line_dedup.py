"""Removal of boilerplate lines that appear on many different sites.

Boilerplate is identified by distinct site count, not frequency: a line repeated a million times on one
site is kept. Distinct sites per line are estimated with a HyperLogLog sketch, which has a fixed size and
supports partial aggregation. Exact counts are computed only for lines whose estimate is too close to the
threshold to be reliable. Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climbout.llm.rows import ROW_KEY_COLUMNS, row_key, stored, unpack_doc
from climbout.llm.spans import slice_between_spans, total_length, with_merged_spans
from climbout.llm.texts import WORD_PATTERN
from climbout.operators.skew import skew_safe_lookup_join

LINE_KEY = ["line_hash", "line_check"]

# An estimate is trusted when it differs from the threshold by this many standard errors plus two sites.
MARGIN_STDDEVS = 7


def remove_boilerplate(
    docs_df: DataFrame,
    site_col: str = "source",
    min_sites: int = 10,
    sketch_bits: int = 12,
) -> DataFrame:
    """Remove lines found on at least ``min_sites`` sites from ``text`` and add ``n_removed_lines``.

    Lines are split on LF and matched exactly. Lines with no words are always kept. Documents are never
    dropped, even if left empty, and null text stays null. Null sites are not counted, but their
    documents are still cleaned. Duplicate rows do not affect site counts.
    """
    lines_df = stored(_hash_lines(docs_df, site_col))
    boilerplate_df = stored(find_boilerplate_lines(lines_df, min_sites, sketch_bits))
    spans_df = lines_df.join(boilerplate_df, LINE_KEY, "left_semi").select(
        *ROW_KEY_COLUMNS, "start", (F.col("start") + 1).alias("end")
    )

    annotated_df = with_merged_spans(docs_df, spans_df).withColumn(
        "lines", F.split("doc.text", "\n")
    )
    retained_slices = slice_between_spans(
        F.col("spans"),
        F.size("lines"),
        lambda start, length: F.slice("lines", start, length),
    )
    cleaned_text = F.when(
        F.size("spans") > 0, F.array_join(F.flatten(retained_slices), "\n")
    ).otherwise(F.col("doc.text"))
    return unpack_doc(
        annotated_df, text=cleaned_text, n_removed_lines=total_length("spans")
    )


def find_boilerplate_lines(
    lines_df: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return the hashes of lines with at least ``min_sites`` distinct ``site`` values."""
    margin = 2 + math.ceil(
        MARGIN_STDDEVS * min_sites * 1.04 / math.sqrt(1 << sketch_bits)
    )
    approx_site_count = F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits))
    approx_counts_df = lines_df.groupBy(*LINE_KEY).agg(approx_site_count.alias("sites"))
    candidates_df = stored(
        approx_counts_df.filter(F.col("sites") >= min_sites - margin)
    )

    is_above_margin = F.col("sites") >= min_sites + margin
    exact_counts_df = (
        skew_safe_lookup_join(
            lines_df, candidates_df.filter(~is_above_margin), LINE_KEY, "left_semi"
        )
        .groupBy(*LINE_KEY)
        .agg(F.count_distinct("site").alias("sites"))
    )
    return (
        candidates_df.filter(is_above_margin)
        .union(exact_counts_df.filter(F.col("sites") >= min_sites))
        .select(*LINE_KEY)
    )


def _hash_lines(docs_df: DataFrame, site_col: str) -> DataFrame:
    """Return the index, site hash and two hashes of each line containing a word. One hash would collide at scale."""
    site_hash = F.when(F.col(site_col).isNotNull(), F.xxhash64(site_col))
    keyed_df = docs_df.select(*row_key(), site_hash.alias("site"), "text")
    lines_df = keyed_df.select(
        *ROW_KEY_COLUMNS,
        "site",
        F.posexplode(F.split("text", "\n")).alias("start", "line"),
    )
    hash_cols = {"line_hash": F.xxhash64("line"), "line_check": F.hash("line")}
    return (
        lines_df.filter(F.col("line").rlike(WORD_PATTERN))
        .withColumns(hash_cols)
        .drop("line")
    )

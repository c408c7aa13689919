"""Prefix filtering to split oversized groups of similar sets without missing any similar pair.

Millions of pages generated from one template can share LSH bands, although few are duplicates. Sort the
elements of all sets by ascending global frequency. If the first element that two sets share is at
zero-based position ``i`` in one set and ``j`` in the other, their similarity is at most

    (size - i) / (size + j)

where ``size`` is the size of the first set (Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection", 2008). Template elements sort last, so they only group pages with little unique text, all of
which are similar to the page with the least.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climbout.llm.rows import stored


def split_oversized_group(
    elements_df: DataFrame, threshold: tuple[int, int]
) -> DataFrame:
    """Build candidate groups (``pivot``, ``node``, ``size``) from one row per ``node`` and ``element``.

    Input rows also contain the node's ``component`` and set ``size``. Any two nodes in different components
    with similarity of at least ``threshold`` share a group, either as members or as pivot and member.
    """
    numerator, denominator = threshold
    is_cross_component = (F.min("component") < F.max("component")).alias("is_mixed")

    def can_meet_threshold(other_position: Column) -> Column:
        return denominator * (F.col("size") - F.col("before")) >= numerator * (
            F.col("size") + other_position
        )

    # Elements found in only one component cannot link components, so treat them as rarest without ranking them.
    counts_df = elements_df.groupBy("element").agg(
        F.count("*").alias("frequency"), is_cross_component
    )
    shared_df = stored(counts_df.filter("is_mixed").drop("is_mixed"))
    reverse_rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("frequency"), "element")
    )
    ranked_df = elements_df.join(shared_df, "element").withColumn(
        "before", F.col("size") - reverse_rank
    )
    prefix_df = stored(ranked_df.filter(can_meet_threshold(F.lit(0))).drop("frequency"))

    pivots_df = prefix_df.groupBy("element").agg(
        F.min(F.struct("before", "node")).alias("leader"), is_cross_component
    )
    return (
        prefix_df.join(stored(pivots_df.filter("is_mixed").drop("is_mixed")), "element")
        .filter(
            can_meet_threshold(F.col("leader.before"))
            & (F.col("node") != F.col("leader.node"))
        )
        .select(F.col("leader.node").alias("pivot"), "node", "size")
        .distinct()
    )

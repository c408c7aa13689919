"""Exact top-k inner product search with term-at-a-time scoring.

Queries and candidates are each partitioned into blocks, and every pair of blocks forms a tile of bounded
size. Each tile builds an inverted index of its candidates, with one posting list per dimension. For each
non-zero query dimension, the weighted postings are accumulated into a dense score matrix. A partial sort
then selects the tile's top k, and Spark merges the results across tiles.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climbout.llm.arrays import (
    counts_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
)
from climbout.operators.frames import top_n_per_group
from climbout.operators.skew import spread

QUERIES_PER_PASS = 64
MAX_SCORE = (1 << 63) - 1
EXCLUDED_SCORE = -MAX_SCORE - 1


def quantize(embedding_col: str, scale: int) -> Column:
    """Multiply each component by ``scale`` and floor it; return null if any is null or non-finite."""
    components = F.col(embedding_col).cast("array<double>")
    is_finite = F.forall(components, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return F.when(is_finite, F.transform(components, lambda x: F.floor(x * scale)))


def find_top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int = 10, block_rows: int = 4096
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` candidates.

    Both inputs need a ``vec_id`` and an integer ``vector``. Candidates with the query's own id are
    excluded, and ties are broken by ascending id. Rows with a null id, vector or component are dropped.
    Shorter vectors are treated as zero-padded. Duplicate candidates are ranked once per row. Duplicate
    queries are deduplicated, but different query vectors with the same id are ranked separately. Scores
    are clamped to the 64-bit range.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    queries, candidates = _filter_valid_vectors(
        queries
    ).distinct(), _filter_valid_vectors(candidates)
    num_query_blocks, num_candidate_blocks = (
        max(-(-df.count() // block_rows), 1) for df in (queries, candidates)
    )

    def assign_tiles(
        df: DataFrame, num_blocks: int, num_replicas: int, block_cols: list[str]
    ) -> DataFrame:
        bucketed = df.withColumn(
            block_cols[0],
            F.pmod(F.xxhash64("vec_id", "vector"), F.lit(num_blocks)).cast("int"),
        )
        return bucketed.withColumn(
            block_cols[1], F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )

    tile_cols = ["query_block", "candidate_block"]
    tiled_queries = assign_tiles(
        queries, num_query_blocks, num_candidate_blocks, tile_cols
    )
    tiled_candidates = assign_tiles(
        _limit_duplicates(candidates, k),
        num_candidate_blocks,
        num_query_blocks,
        tile_cols[::-1],
    )
    tiles = tiled_queries.withColumn("query", F.xxhash64("vector")).unionByName(
        tiled_candidates, allowMissingColumns=True
    )

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, k)

    schema = "query_id long, query long, vec_id long, score long"
    tile_results = (
        spread(tiles, *tile_cols).groupBy(*tile_cols).applyInArrow(search, schema)
    )
    top_k = top_n_per_group(
        tile_results, ["query_id", "query"], [F.desc("score"), "vec_id"], k
    )
    return top_k.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    return typed.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )


def _limit_duplicates(df: DataFrame, k: int) -> DataFrame:
    """Cap each row at ``k`` copies, since duplicates hash to one block and at most ``k`` can be in a result."""
    counted = df.groupBy("vec_id", "vector").agg(
        F.least(F.count("*"), F.lit(k)).cast("int").alias("copies")
    )
    return counted.select(
        F.inline(F.array_repeat(F.struct("vec_id", "vector"), F.col("copies")))
    )


@dataclass(frozen=True)
class Postings:
    """Inverted index mapping each dimension to the rows where it is non-zero and their weights."""

    lists: dict[int, tuple[np.ndarray, np.ndarray]]
    rows: int
    max_norm: float

    @classmethod
    def of(cls, vectors: pa.ChunkedArray) -> Postings:
        lengths = pc.list_value_length(vectors).to_numpy()
        weight = pc.list_flatten(vectors).to_numpy()
        row = offsets_to_segment_ids(counts_to_offsets(lengths))
        term = concat_ranges(0, lengths)
        nonzero_idx = np.flatnonzero(weight)
        nonzero_idx = nonzero_idx[np.argsort(term[nonzero_idx], kind="stable")]
        by_term = np.split(nonzero_idx, find_run_offsets(term[nonzero_idx]))[1:-1]
        posting_lists = {
            int(term[entries[0]]): (row[entries], weight[entries])
            for entries in by_term
        }
        return cls(
            posting_lists,
            len(lengths),
            math.sqrt(np.bincount(row, weight.astype(float) ** 2).max(initial=1)),
        )


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    queries = tile.filter(pc.is_valid(tile["query"]))
    candidates = tile.filter(pc.is_null(tile["query"])).sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    postings = Postings.of(candidates["vector"])

    results = [np.zeros((3, 0), np.int64)]
    for start in range(0, len(queries) if len(candidate_ids) else 0, QUERIES_PER_PASS):
        query_slice = slice(start, start + QUERIES_PER_PASS)
        scores = _accumulate_scores(
            Postings.of(queries["vector"][query_slice]), postings
        )
        scores[query_ids[query_slice, None] == candidate_ids] = EXCLUDED_SCORE
        query_idx, candidate_idx = _select_top_k(scores, k)
        results.append(
            np.stack(
                (
                    start + query_idx,
                    candidate_ids[candidate_idx],
                    scores[query_idx, candidate_idx],
                )
            )
        )
    query_idx, vec_id, score = np.concatenate(results, axis=1)
    columns = [query_ids[query_idx], queries["query"].take(query_idx), vec_id, score]
    return pa.table(columns, names=["query_id", "query", "vec_id", "score"])


def _accumulate_scores(queries: Postings, candidates: Postings) -> np.ndarray:
    """Compute the query-by-candidate score matrix, accumulating in the narrowest dtype that cannot overflow."""
    score_bound = queries.max_norm * candidates.max_norm
    dtype = (
        np.int32 if score_bound < 2**30 else np.int64 if score_bound < 2**62 else object
    )
    scores = np.zeros((candidates.rows, queries.rows), dtype)
    for term in queries.lists.keys() & candidates.lists.keys():
        (query_idx, query_weights), (candidate_idx, candidate_weights) = (
            queries.lists[term],
            candidates.lists[term],
        )
        dense_query_weights = np.zeros(queries.rows, dtype)
        dense_query_weights[query_idx] = query_weights.astype(dtype)
        scores[candidate_idx] += (
            candidate_weights.astype(dtype)[:, None] * dense_query_weights
        )
    if dtype is object:
        scores = scores.clip(-MAX_SCORE, MAX_SCORE)
    return np.ascontiguousarray(scores.T, np.int64)


def _select_top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``k`` highest scores in each row, breaking ties by lowest column index."""
    kth = max(scores.shape[1] - k, 0)
    threshold = np.partition(scores, kth, axis=1)[:, kth, None]
    is_above = scores > threshold
    is_tied = scores == threshold
    is_tied &= is_tied.cumsum(axis=1) <= k - is_above.sum(axis=1, keepdims=True)
    return np.nonzero((is_above | is_tied) & (scores != EXCLUDED_SCORE))

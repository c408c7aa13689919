import math
import random
from collections import Counter

import pytest

from climbout.llm.top_k import MAX_SCORE, quantize, find_top_inner_products

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def reference_top_k(queries, candidates, k):
    def filter_valid(rows):
        return [
            (vec_id, tuple(vector))
            for vec_id, vector in rows
            if None not in (vec_id, vector) and None not in vector
        ]

    def score(query, vector):
        return max(
            -MAX_SCORE, min(sum(a * b for a, b in zip(query, vector)), MAX_SCORE)
        )

    for query_id, query in set(filter_valid(queries)):
        scored = sorted(
            (-score(query, vector), vec_id)
            for vec_id, vector in filter_valid(candidates)
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        )


def assert_matches_reference(spark, queries, candidates, k=10, **options):
    queries_df, candidates_df = (
        spark.createDataFrame(rows, VECTORS_SCHEMA) for rows in (queries, candidates)
    )
    conflicting_exprs = ("*", "1 AS query", "1 AS score")
    result = find_top_inner_products(
        queries_df.selectExpr(*conflicting_exprs),
        candidates_df.selectExpr(*conflicting_exprs),
        k,
        **options,
    )
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert Counter(map(tuple, result.collect())) == Counter(
        reference_top_k(queries, candidates, k)
    )


@pytest.mark.parametrize(
    "values",
    [(-1, 0, 0, 0, 1), range(-600, 600), (-(10**7), 3, 10**8), (-(10**12), 1, 10**12)],
)
def test_matches_reference_across_blocks(large, values):
    rng = random.Random(0)
    rows = [
        (vec_id, rng.choices(values, k=8))
        for vec_id in rng.sample(range(-500, 500), 400)
    ]
    assert_matches_reference(large, rows[::2], rows, block_rows=90)


def test_edge_case_rows_and_fewer_than_k_candidates(spark):
    rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (1, [5]),
        (2, []),
        (3, [0, 0]),
        (4, None),
        (None, [1]),
        (5, [1, None]),
    ]
    rows += [(6, [-3, 1, 7]), (7, [1] * 5_000)]
    assert_matches_reference(spark, rows, rows, block_rows=2)
    assert_matches_reference(spark, rows, rows * 20, k=3)


@pytest.mark.parametrize(
    "queries, candidates",
    [([], []), ([(1, [1])], []), ([], [(1, [1])]), ([(1, [1])],) * 2],
)
def test_empty_input_or_self_match_returns_no_rows(spark, queries, candidates):
    assert_matches_reference(spark, queries, candidates)


def test_quantize_rounds_down_and_rejects_non_finite_values(spark):
    embeddings = [
        [0.5, -0.0001, 0.9999],
        [],
        None,
        [1.0, None],
        [math.nan],
        [-math.inf],
        [3e38],
    ]
    df = spark.createDataFrame(
        [(embedding,) for embedding in embeddings], "embedding array<float>"
    )
    actual = [row[0] for row in df.select(quantize("embedding", 1024)).collect()]
    assert actual == [[512, -1, 1023], [], None, None, None, None, [MAX_SCORE]]

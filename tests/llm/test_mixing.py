import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from climbout.llm.mixing import cyclic_weights, mix_sources, named_weights, plan_mix
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    with_conflicting_columns,
    split_words,
)
from tests.support import get_physical_plan, collect_sorted_rows

DOCS_SCHEMA = "doc_id long, source string, text string"
CYCLIC_WEIGHTS = cyclic_weights((3, 1, 2))


def expected_targets(sizes):
    ordered = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(ordered)}
    targets = {}
    while weights:
        size_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if size_per_weight * weights[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return {
                **targets,
                **{
                    source: size_per_weight * weight
                    for source, weight in weights.items()
                },
            }
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]
    return targets


def assert_meets_targets(spark, rows):
    by_source = defaultdict(list)
    for row in plan_mix(
        spark.createDataFrame(rows, DOCS_SCHEMA), CYCLIC_WEIGHTS, volume=1.5
    ).collect():
        assert row.size == len(split_words(row.text)) and 0 <= row.copies <= 2
        by_source[row.source].append(row)
    assert sum(map(len, by_source.values())) == len(rows)
    sizes = {
        source: sum(row.size for row in group) for source, group in by_source.items()
    }
    for source, target in expected_targets(sizes).items():
        group = by_source[source]
        assert {row.source_size for row in group} == {sizes[source]}
        assert [row.target for row in group] == pytest.approx([target] * len(group))
        assert (
            abs(sum(row.size * row.copies for row in group) - target)
            <= max(row.size for row in group) / 2 + 1
        )


def random_rows(seed, count):
    rng = random.Random(seed)
    sources = [None, "", "B", "a", "a", "a", "a", "~", "é", "￿", "😀", "z"]
    return [
        (i, rng.choice(sources), "w " * int(rng.lognormvariate(3, 1.2)))
        for i in range(count)
    ]


def test_each_source_is_within_half_a_document_of_target(large):
    assert_meets_targets(large, random_rows(0, 3_000))


def test_meets_targets_with_edge_cases_and_many_duplicates(large):
    edge_cases = [(None, "odd", text) for text in EDGE_CASE_TEXTS] + [
        (1, "void", None),
        (2, "long", "w " * 200_000),
    ]
    assert_meets_targets(
        large,
        edge_cases
        + [(7, "copies", "w " * 90)] * 2_000
        + [(7, "other", "w " * 90)] * 900,
    )


def test_identical_rows_meet_target_without_partition_skew(large):
    docs = large.createDataFrame([(7, "a", "w w")] * 4_000, DOCS_SCHEMA).repartition(4)
    plan = (
        plan_mix(docs, CYCLIC_WEIGHTS, volume=1.25)
        .select("copies", F.spark_partition_id().alias("task"))
        .collect()
    )
    assert Counter(row.copies for row in plan) == {1: 3_000, 2: 1_000}
    assert max(Counter(row.task for row in plan).values()) < 2_000


def test_small_mix_plan_avoids_shuffling_texts(spark):
    mixed = mix_sources(
        spark.createDataFrame(random_rows(2, 200), DOCS_SCHEMA),
        CYCLIC_WEIGHTS,
        volume=1.5,
    )
    assert mixed.collect() and "Exchange hashpartitioning" not in get_physical_plan(
        mixed
    )


def test_sampling_rates_are_exponential_in_document_size(spark):
    rows = [(i, "a", "w " * (10, 20, 30)[i % 3]) for i in range(3_000)]
    plan = plan_mix(
        spark.createDataFrame(rows, DOCS_SCHEMA), CYCLIC_WEIGHTS, volume=0.5
    )
    sizes, rates = np.array(collect_sorted_rows(plan.groupBy("size").avg("copies"))).T
    assert np.log(rates) / sizes == pytest.approx(
        np.full(3, np.log(rates[0]) / 10), rel=0.01
    )


def test_plan_is_independent_of_row_order(spark):
    rows = random_rows(1, 400)
    first = plan_mix(spark.createDataFrame(rows, DOCS_SCHEMA), CYCLIC_WEIGHTS, 1.5)
    second = plan_mix(
        spark.createDataFrame(rows[::-1], DOCS_SCHEMA).repartition(3),
        CYCLIC_WEIGHTS,
        1.5,
    )
    assert collect_sorted_rows(first) == collect_sorted_rows(second)


def test_mixing_repeats_and_drops_whole_rows(spark):
    docs = spark.createDataFrame(
        [(1, "a", "x y"), (2, "b", "x y"), (3, None, "x y"), (4, "b", None)],
        DOCS_SCHEMA,
    )
    docs = with_conflicting_columns(docs, "copies", "size")
    mixed = mix_sources(docs, named_weights({"a": 1}), max_copies=3)
    assert mixed.columns == docs.columns
    assert collect_sorted_rows(mixed, "doc_id", "copies") == [(1, "copies")] * 3 + [
        (4, "copies")
    ]


def test_empty_table_and_extra_columns(spark):
    assert_meets_targets(spark, [])
    docs = with_conflicting_columns(
        spark.createDataFrame([(1, "a", "x")], DOCS_SCHEMA), "stratum", "seat", "target"
    )
    assert_columns_preserved(plan_mix(docs, CYCLIC_WEIGHTS), docs, "target")

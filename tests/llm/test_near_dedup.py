import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from climbout.llm import setsketch
from climbout.llm.arrays import mix64, counts_to_offsets
from climbout.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.corpora import (
    DOCS_SCHEMA,
    assert_columns_preserved,
    apply_random_edits,
    last_if_null,
    generate_words,
    generate_overlapping_corpus,
    with_conflicting_columns,
    split_words,
)


def shingles(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force(rows, percent=75):
    sets = [shingles(text) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        if sets[left] and 100 * len(sets[left] & sets[right]) >= percent * len(
            sets[left] | sets[right]
        ):
            merged = components[left] | components[right]
            for member in merged:
                components[member] = merged
    for (doc_id, _), doc_shingles, component in zip(rows, sets, components):
        yield doc_id, len(doc_shingles), min(
            (rows[member][0] for member in component), key=last_if_null
        )


def assert_matches_brute_force(spark, rows, percent=75, **options):
    result = group_near_duplicates(
        spark.createDataFrame(rows, DOCS_SCHEMA),
        SimilarityConfig(percent / 100, **options),
    )
    actual = map(tuple, result.select("doc_id", "n_shingles", "component_id").collect())
    assert Counter(actual) == Counter(brute_force(rows, percent))


def sketches(*sets):
    return setsketch.build_sketches(
        mix64(np.concatenate(sets)), counts_to_offsets(list(map(len, sets)))
    )


def test_sketches_are_mergeable_and_batch_independent():
    left, right, union = sketches(np.arange(3), np.arange(2, 900), np.arange(900))
    assert (setsketch.merge(left, right) == union).all()
    assert (sketches(np.arange(3))[0] == left).all()


@pytest.mark.parametrize("shared", [100, 600, 850, 1_000])
def test_jaccard_estimate_is_unbiased_with_low_variance(shared):
    offsets = 10_000 * np.arange(200)
    left = sketches(*(offset + np.arange(1_000) for offset in offsets))
    right = sketches(
        *(offset + 1_000 - shared + np.arange(1_100) for offset in offsets)
    )
    estimates = setsketch.estimate_jaccard(
        left, right, np.full(200, 1_000), np.full(200, 1_100)
    )
    assert estimates.mean() == pytest.approx(shared / (2_100 - shared), abs=0.01)
    assert estimates.std() < 0.036


@pytest.mark.parametrize("percent", [50, 75])
def test_matches_brute_force(large, percent):
    assert_matches_brute_force(large, generate_overlapping_corpus(percent), percent)


def test_small_tiles_find_all_pairs_in_cluster_near_threshold(large):
    rng = random.Random(4)
    variants = [generate_words(rng, 120)]
    for _ in range(250):
        variants.append(
            apply_random_edits(rng, rng.choice(variants[:12]), rng.randrange(3, 9))
        )
    assert_matches_brute_force(
        large, list(enumerate(map(" ".join, variants[1:]))), tile_shingles=10_000
    )


def test_splitting_skewed_buckets_preserves_matches(large):
    rng = random.Random(8)
    template = generate_words(rng, 124)
    snippets = [generate_words(rng, 20) for _ in range(30)]
    pages = [template + generate_words(rng, rng.randrange(15, 60)) for _ in range(120)]
    pages += [
        template + rng.choice(snippets) + generate_words(rng, rng.randrange(15, 30))
        for _ in range(90)
    ]
    pages += [
        apply_random_edits(rng, rng.choice(pages), rng.randrange(2, 7))
        for _ in range(90)
    ]
    rows = [(20_000 + i, " ".join(words)) for i, words in enumerate(pages)]
    assert_matches_brute_force(
        large,
        rows + generate_overlapping_corpus(8),
        tile_shingles=10_000,
        crowd_tiles=1,
    )


def test_pairs_match_at_threshold_but_not_below(spark):
    rng, texts = random.Random(5), []
    for _ in range(60):
        words = generate_words(rng, 104)
        texts += [words, words[: rng.choice((78, 79))]]
    assert_matches_brute_force(spark, list(enumerate(map(" ".join, texts))))


def test_long_chain_forms_one_connected_component(spark):
    words = generate_words(random.Random(6), 700)
    assert_matches_brute_force(
        spark, [(i * 7 % 601, " ".join(words[i : i + 100])) for i in range(0, 600, 10)]
    )


def test_short_very_long_and_upper_case_texts(spark):
    words = generate_words(random.Random(7), 150_000)
    texts = [
        "A b",
        "a  B",
        "a b c",
        "É",
        "é",
        "b a",
        " ".join(words),
        " ".join(words[9_000:]),
        "",
        " ",
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)))


def test_keeps_exactly_one_row_per_component(spark):
    rows = [
        (3, "a b"),
        (3, "a b"),
        (4, "A B"),
        (None, "c"),
        (None, "c"),
        (5, None),
        (6, None),
        (3, "d"),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCS_SCHEMA), "first", "size"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [(3, "a b"), (None, "c"), (5, None), (6, None), (3, "d")]
    assert Counter((row.doc_id, row.text) for row in deduplicated.collect()) == Counter(
        expected
    )


def test_empty_table_and_extra_columns(spark):
    assert_matches_brute_force(spark, [])
    docs = with_conflicting_columns(
        spark.createDataFrame([(1, "a"), (2, "a")], DOCS_SCHEMA), "size", "component_id"
    )
    assert_columns_preserved(group_near_duplicates(docs), docs, "component_id")

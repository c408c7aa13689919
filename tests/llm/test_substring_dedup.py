import random
from collections import Counter

import pytest

from climbout.llm.substring_dedup import DIFFERENCE_COVERS, remove_copied_passages
from tests.llm.corpora import (
    DOCS_SCHEMA,
    assert_columns_preserved,
    last_if_null,
    generate_words,
    generate_overlapping_corpus,
    with_conflicting_columns,
    split_words,
)


def reference_substring_dedup(rows, width):
    def get_ngrams(words):
        return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]

    first_doc_ids = {}
    for doc_id, text in sorted(rows, key=lambda row: last_if_null(row[0])):
        for ngram in get_ngrams(split_words(text)):
            first_doc_ids.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        words = split_words(text)
        duplicate_starts = [
            i
            for i, ngram in enumerate(get_ngrams(words))
            if first_doc_ids[ngram] != doc_id
        ]
        removed = {i + offset for i in duplicate_starts for offset in range(width)}
        yield doc_id, len(words), len(removed), " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


def assert_matches_reference(spark, rows, width, **options):
    result = remove_copied_passages(
        spark.createDataFrame(rows, DOCS_SCHEMA), width, **options
    ).collect()
    actual = [
        (
            row.doc_id,
            row.n_words,
            sum(end - start for start, end in row.removed_spans),
            row.kept_text,
        )
        for row in result
    ]
    assert Counter(actual) == Counter(reference_substring_dedup(rows, width))


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_covers_generate_every_residue(period):
    assert {
        (a - b) % period
        for a in DIFFERENCE_COVERS[period]
        for b in DIFFERENCE_COVERS[period]
    } == set(range(period))


@pytest.mark.parametrize("width", [1, 11, 50, 90])
def test_matches_reference(large, width):
    assert_matches_reference(large, generate_overlapping_corpus(width), width)


def test_extending_skewed_anchors_preserves_matches(large):
    assert_matches_reference(
        large, generate_overlapping_corpus(3, documents=300), 50, group_bytes=1_000
    )


def test_minimum_width_passage_is_detected_at_every_offset_pair(spark):
    rng, rows = random.Random(0), []
    for first_offset in range(31):
        for second_offset in range(31):
            passage = generate_words(rng, 50)
            for offset in (first_offset, second_offset):
                words = (
                    generate_words(rng, offset)
                    + passage
                    + generate_words(rng, rng.randrange(3))
                )
                rows.append((len(rows), " ".join(words)))
    assert_matches_reference(spark, rows, 50)


def test_very_long_text(spark):
    words = generate_words(random.Random(1), 120_000)
    rows = [
        (2, " ".join(words)),
        (1, " ".join(words[70_001:70_051])),
        (3, " ".join(words[7:])),
    ]
    assert_matches_reference(spark, rows, 50)


def test_empty_table_and_extra_columns(spark):
    assert_matches_reference(spark, [], 50)
    docs = with_conflicting_columns(
        spark.createDataFrame([(1, "a b"), (2, "a b")], DOCS_SCHEMA),
        "anchor",
        "n_words",
    )
    assert_columns_preserved(remove_copied_passages(docs, 2), docs, "n_words")

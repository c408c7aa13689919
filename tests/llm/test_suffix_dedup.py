import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from climbout.llm.arrays import mark_run_starts
from climbout.llm.suffix_dedup import remove_repeated_bytes, find_tied_suffixes
from climbout.llm.texts import Texts
from tests.llm.corpora import (
    DOCS_SCHEMA,
    assert_columns_preserved,
    generate_words,
    generate_overlapping_corpus,
    with_conflicting_columns,
)


def reference_suffix_dedup(rows, width):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[i : i + width] for text in texts for i in range(len(text) - width + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removed = np.zeros(len(text), bool)
        for i in range(len(text) - width + 1):
            if counts[text[i : i + width]] > 1:
                removed[i : i + width] = True
        boundaries = np.flatnonzero(
            np.diff(removed, prepend=False, append=False)
        ).tolist()
        yield doc_id, tuple(zip(boundaries[::2], boundaries[1::2])), np.frombuffer(
            text, np.uint8
        )[~removed].tobytes()


def assert_matches_reference(spark, rows, width, **options):
    result = remove_repeated_bytes(
        spark.createDataFrame(rows, DOCS_SCHEMA), width, **options
    ).collect()
    actual = [
        (row.doc_id, tuple(map(tuple, row.removed_spans)), bytes(row.kept_bytes))
        for row in result
    ]
    assert Counter(actual) == Counter(reference_suffix_dedup(rows, width))


@pytest.mark.parametrize("width", [1, 13, 400])
def test_matches_reference(large, width):
    assert_matches_reference(large, generate_overlapping_corpus(width), width)


def test_splitting_skewed_buckets_preserves_matches(large):
    assert_matches_reference(
        large, generate_overlapping_corpus(2), 100, bucket_bytes=300
    )


def test_repeats_must_meet_minimum_width_and_not_span_documents(spark):
    rows = [
        (1, "abcdX"),
        (2, "abcdY"),
        (3, "01234"),
        (4, "z01234"),
        (5, "pqr"),
        (6, "st"),
        (7, "pqrst"),
    ]
    assert_matches_reference(spark, rows, 5)


def test_removed_spans_may_split_multibyte_characters(spark):
    assert_matches_reference(spark, [(1, "xabcdé"), (2, "yabcdè")], 5)


def test_very_long_text(spark):
    text = " ".join(generate_words(random.Random(1), 150_000))
    assert_matches_reference(
        spark,
        [(1, text + "y" * 140_000), (2, text[65_000:66_000]), (3, text[-50:])],
        40,
    )


def test_radix_sort_orders_tied_suffixes():
    text = bytes(random.Random(0).choices(b"ab\xff", k=3_000))
    starts = np.arange(len(text) - 10)
    tied_starts = find_tied_suffixes(
        Texts.of(pa.array([text])), starts, mark_run_starts(0 * starts), 11
    )
    counts = Counter(text[i : i + 11] for i in starts)
    assert [text[i : i + 11] for i in tied_starts] == sorted(
        ngram for ngram in counts.elements() if counts[ngram] > 1
    )


def test_empty_table_and_extra_columns(spark):
    assert_matches_reference(spark, [], 400)
    docs = with_conflicting_columns(
        spark.createDataFrame([(1, "aaaa"), (2, None)], DOCS_SCHEMA),
        "copies",
        "kept_bytes",
    )
    assert_columns_preserved(remove_repeated_bytes(docs, 3), docs, "kept_bytes")

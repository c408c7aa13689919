"""Run the jobs on the sample tables and compare with reference SQL or brute-force implementations."""

import hashlib
import zlib
from collections import Counter

import pytest

from climbout.llm import jobs
from climbout.llm.pii_patterns import PII_KINDS
from tests.llm.corpora import split_words
from tests.llm.test_mixing import expected_targets
from tests.llm.test_packing import assert_contiguous, expected_pieces, tokenizer_file
from tests.llm.test_pii import reference_regex_spans
from tests.llm.test_suffix_dedup import reference_suffix_dedup as remove_repeats
from tests.support import assert_matches_reference_sql, assert_same_rows, read_table


def sha256(content):
    return hashlib.sha256(content).hexdigest()


def read_texts(data_dir):
    return [row[:2] for row in read_table(data_dir, "documents")]


@pytest.mark.parametrize(
    "name",
    [
        "nearest_embeddings",
        "archived_pages",
        "boilerplate_lines",
        "near_duplicate_groups",
        "copied_passages",
    ],
)
def test_job_matches_reference_sql(large, medium_dir, name):
    assert_matches_reference_sql(
        getattr(jobs, name)(large, medium_dir), name, medium_dir
    )


def test_personal_data_matches_reference_regex(spark, medium_dir):
    actual = {
        row.doc_id: row for row in jobs.personal_data(spark, medium_dir).collect()
    }
    for doc_id, text in read_texts(medium_dir):
        spans = sorted(
            (start, kind, end) for kind, start, end in reference_regex_spans(text or "")
        )
        formatted_spans = [
            f"{PII_KINDS[kind]}:{start}:{end}" for start, kind, end in spans
        ]
        counts = Counter(PII_KINDS[kind] for _, kind, _ in spans)
        assert actual[doc_id][1:6] == (
            *(counts[kind] for kind in PII_KINDS[1:5]),
            sha256(",".join(formatted_spans).encode()),
        )
        assert set(formatted_spans) <= set(actual[doc_id].spans.split(","))


def test_repeated_bytes_matches_reference(spark, small_dir):
    rows = read_texts(small_dir)
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduped_bytes),
            len(spans),
            sha256(deduped_bytes),
        )
        for (_, text), (doc_id, spans, deduped_bytes) in zip(
            rows, remove_repeats(rows, 400)
        )
    ]
    assert any(row[2] for row in expected)
    assert_same_rows(jobs.repeated_bytes(spark, small_dir).collect(), expected)


def test_document_quality_meets_accuracy_threshold(spark, medium_dir):
    predictions = {
        row.doc_id: row.kept
        for row in jobs.document_quality(spark, medium_dir).collect()
    }
    labels = read_table(medium_dir, "labels")
    assert len(predictions) == len(read_texts(medium_dir))
    assert sum(
        predictions[doc_id] == quality for doc_id, quality, _ in labels
    ) >= 0.95 * len(labels)


def test_packed_pieces_match_reference_and_fill_sequences(spark, medium_dir):
    actual = jobs.packed_pieces(spark, medium_dir).collect()
    pieces = expected_pieces(read_texts(medium_dir), tokenizer_file(), 2048)
    assert_same_rows(
        [row[:5] for row in actual],
        [(*piece[:4], zlib.crc32(piece[4])) for piece in pieces],
    )
    num_sequences = assert_contiguous(
        [(row.sequence_id, row.offset, row.length) for row in actual], 2048
    )
    assert num_sequences <= sum(row.length for row in actual) / 2048 + 2


def test_source_mix_matches_target_word_counts(spark, medium_dir):
    source_sizes, sampled_sizes = Counter(), Counter()
    for _, text, _, source, _ in read_table(medium_dir, "documents"):
        source_sizes[source] += len(split_words(text))
    for row in jobs.source_mix(spark, medium_dir).collect():
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_sizes[row.source] += row.taken
    assert sampled_sizes == pytest.approx(expected_targets(source_sizes), rel=0.02)

"""Document quality scoring based on full-text statistics.

Two fixed rules reject texts that are too short or too repetitive. Gradient-boosted trees, trained on
labelled documents, classify the rest. Monotonic constraints ensure that more symbols, uppercase letters
or repetition can never increase a document's score, regardless of the training labels.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climbout.llm.arrays import mark_run_starts, offsets_to_segment_ids, salt_hashes
from climbout.llm.batches import Columns, text_udf
from climbout.llm.boosting import Forest, fit_forest
from climbout.llm.rows import bounded_sample, unpack_doc
from climbout.llm.texts import Texts, Words

REPEAT_NGRAM_SIZE = 8

REPORTED_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Byte values included in each count. A non-ASCII character is counted as a letter via its UTF-8 lead byte.
BYTE_CLASSES = {
    "uncounted": b" \t\n\v\f\r" + bytes(range(0x80, 0xC0)),
    "n_symbols": b"#*$%&|<>",
    "n_digits": b"0123456789",
    "n_capitals": bytes(range(ord("A"), ord("Z") + 1)),
    "n_small_letters": bytes(range(ord("a"), ord("z") + 1)) + bytes(range(0xC0, 0x100)),
    "n_stops": b".,;:?",
}
BYTE_COUNTS = (*BYTE_CLASSES, "n_other_marks")

# Ratio features as (numerator, denominator, monotonic constraint): 1 increasing, -1 decreasing, 0 none.
FEATURES = (
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
    ("n_stops", "n_words", 0),
    ("n_distinct_words", "n_words", 0),
    ("n_small_letters", "word_chars", 1),
    ("n_capitals", "word_chars", -1),
    ("n_digits", "word_chars", -1),
    ("n_symbols", "n_words", -1),
    ("n_other_marks", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_doubled_words", "n_words", -1),
)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> Forest:
    """Fit boosted trees on at most ``max_examples`` documents with a ``quality`` of 0 or 1 in ``labels``.

    Labels with a null id or quality are ignored. With no usable labels, the model rejects nothing.
    """
    valid_labels = labels.select(
        "doc_id", (F.col("quality") > 0).alias("is_good")
    ).dropna()
    labelled = docs.select("doc_id", "text").join(
        F.broadcast(bounded_sample(valid_labels, max_examples)), "doc_id"
    )
    features_udf = text_udf(
        lambda texts: {"features": list(_features(compute_text_statistics(texts)))},
        "features array<double>",
    )
    featurized = labelled.select(
        "doc_id", "is_good", features_udf("text")["features"].alias("features")
    ).distinct()
    examples = (
        featurized.orderBy(F.xxhash64(*featurized.columns))
        .limit(max_examples)
        .toArrow()
    )
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_forest(
        features,
        examples["is_good"].to_numpy().astype(float),
        [constraint for *_, constraint in FEATURES],
    )


def score_quality(
    docs: DataFrame,
    model: Forest,
    min_words: int = 20,
    max_repeat_pct: int = 30,
    min_score: float = 0.5,
) -> DataFrame:
    """Add the ``REPORTED_STATISTICS`` columns, ``base_failed``, the model's ``quality_score`` and ``kept``.

    Each row is scored on its text alone. A null or empty text has all counts 0 and fails the base rules.
    """

    def score_batch(texts: pa.Array) -> Columns:
        statistics = compute_text_statistics(texts)
        return {**statistics, "score": model.probability(_features(statistics))}

    schema = ", ".join(
        [*(f"{name} long" for name in REPORTED_STATISTICS), "score double"]
    )
    rows = docs.select(
        F.struct("*").alias("doc"), text_udf(score_batch, schema)("text").alias("found")
    )
    metrics = F.col("found")
    failed = (metrics["n_words"] < min_words) | (
        100 * metrics["n_repeat_words"] > max_repeat_pct * metrics["n_words"]
    )
    quality_columns = {
        "base_failed": failed,
        "quality_score": metrics["score"],
        "kept": ~failed & (metrics["score"] >= min_score),
    }
    return unpack_doc(
        rows, **{name: metrics[name] for name in REPORTED_STATISTICS}, **quality_columns
    )


def drop_low_quality(docs: DataFrame, model: Forest, **thresholds: float) -> DataFrame:
    """Return the documents that pass ``score_quality``, with their original columns."""
    packed = docs.select("text", F.struct("*").alias("row"))
    return score_quality(packed, model, **thresholds).filter("kept").select("row.*")


def compute_text_statistics(column: pa.Array) -> dict[str, np.ndarray]:
    """Compute character, word, line and repetition counts for each text."""
    texts = Texts.of(column)
    words = texts.words()
    return {
        **_count_byte_classes(texts),
        **_compute_word_statistics(words),
        **_compute_line_statistics(texts, words),
    }


def _count_byte_classes(texts: Texts) -> dict[str, np.ndarray]:
    class_by_byte = np.full(256, len(BYTE_CLASSES))
    for class_id, byte_values in enumerate(BYTE_CLASSES.values()):
        class_by_byte[list(byte_values)] = class_id
    bin_ids = class_by_byte.take(texts.data) * len(texts) + offsets_to_segment_ids(
        texts.offsets
    )
    counts = np.bincount(bin_ids, minlength=len(BYTE_COUNTS) * len(texts)).reshape(
        len(BYTE_COUNTS), -1
    )
    return {
        **dict(zip(BYTE_COUNTS[1:], counts[1:])),
        "word_chars": counts[1:].sum(axis=0),
    }


def _compute_word_statistics(words: Words) -> dict[str, np.ndarray]:
    text_ids = offsets_to_segment_ids(words.offsets)
    ngram_text_ids, ngram_starts, hashes = words.windows(REPEAT_NGRAM_SIZE)
    order, is_run_start = _sort_within_segments(hashes, ngram_text_ids)
    repeat_starts = ngram_starts[order[~(is_run_start & np.roll(is_run_start, -1))]]
    is_covered = np.zeros(len(text_ids), bool)
    for step in range(REPEAT_NGRAM_SIZE):
        is_covered[repeat_starts + step] = True

    order, is_run_start = _sort_within_segments(words.hashes, text_ids)
    is_doubled = ~mark_run_starts(text_ids, words.hashes)
    selectors = {
        "n_repeat_words": is_covered,
        "n_distinct_words": order[is_run_start],
        "n_doubled_words": is_doubled,
    }
    counts = {
        name: np.bincount(text_ids[selector], minlength=len(words.counts))
        for name, selector in selectors.items()
    }
    return {"n_words": words.counts, **counts}


def _compute_line_statistics(texts: Texts, words: Words) -> dict[str, np.ndarray]:
    """Count total and duplicate lines per text, ignoring lines with no words."""
    start, end = texts.runs(texts.data != ord("\n"))
    has_word = np.searchsorted(words.start, start) < np.searchsorted(words.start, end)
    start, end = start[has_word], end[has_word]
    text_ids = np.searchsorted(texts.offsets, start, "right") - 1
    order, is_run_start = _sort_within_segments(texts.hashes(start, end), text_ids)
    return {
        "n_lines": np.bincount(text_ids, minlength=len(texts)),
        "n_dup_lines": np.bincount(
            text_ids[order[~is_run_start]], minlength=len(texts)
        ),
    }


def _sort_within_segments(
    hashes: np.ndarray, segment_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sort indices that group equal hashes per text, and a mask of group starts in that order."""
    keys = salt_hashes(hashes, segment_ids)
    order = np.argsort(keys)
    return order, mark_run_starts(keys[order])


def _features(statistics: Mapping[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [
            statistics[numerator] / np.maximum(statistics[denominator], 1)
            for numerator, denominator, _ in FEATURES
        ]
    )

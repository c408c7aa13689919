import random
from collections import Counter

import numpy as np
import pytest

from climbout.llm.boosting import fit_forest
from climbout.llm.jobs import read_table
from climbout.llm.quality import (
    REPORTED_STATISTICS,
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from tests.llm.corpora import (
    DOCS_SCHEMA,
    assert_columns_preserved,
    generate_words,
    generate_overlapping_corpus,
    with_conflicting_columns,
    split_words,
)

LABELS_SCHEMA = "doc_id long, quality int"


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeated_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * n_repeated_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


@pytest.fixture(scope="module")
def unlabelled_model(spark):
    labels = spark.createDataFrame([(None, 1), (1, None)], LABELS_SCHEMA)
    return fit_quality_model(
        spark.createDataFrame([(1, "a"), (None, "b")], DOCS_SCHEMA), labels
    )


def test_metrics_match_reference(spark, unlabelled_model):
    long_text = " ".join(generate_words(random.Random(0), 200_000, vocabulary=5))
    rows = [
        *generate_overlapping_corpus(0),
        (1, "a#\n \na#\n \na# \n<b>|\na#"),
        (2, long_text),
    ]
    result = score_quality(
        spark.createDataFrame(rows, DOCS_SCHEMA), unlabelled_model
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        assert tuple(
            row[name] for name in (*REPORTED_STATISTICS, "base_failed")
        ) == reference_quality_metrics(row.text)
        assert row.kept != row.base_failed


def test_held_out_accuracy(spark, medium_dir):
    docs, labels = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(docs, labels.filter("doc_id % 2 = 0"))
    held_out = (
        score_quality(docs, model)
        .join(labels.filter("doc_id % 2 = 1"), "doc_id")
        .collect()
    )
    for quality in (0, 1):
        predictions = [
            row.kept
            for row in held_out
            if row.quality == quality and not row.base_failed
        ]
        assert np.mean(np.array(predictions) == quality) >= 0.9


def test_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((4_000, 3))
    labels = (features[:, 0] > 0.3) != (features[:, 1] > 0.6)
    forest = fit_forest(features[:3_000], labels[:3_000].astype(float), [0, 0, 0])
    assert (
        np.mean((forest.probability(features[3_000:]) > 0.5) == labels[3_000:]) > 0.97
    )


def test_monotonic_constraints_hold_with_non_monotonic_labels():
    rng = np.random.default_rng(1)
    features = rng.random((2_000, 3))
    labels = np.sin(9 * features).sum(axis=1) + rng.normal(size=2_000) > 0.5
    forest = fit_forest(features, labels.astype(float), [1, -1, 0])
    for row in features[:40]:
        sweeps = np.tile(row, (3, 100, 1))
        sweeps[np.arange(3), :, np.arange(3)] = np.linspace(-0.1, 1.1, 100)
        increasing, decreasing, unconstrained = (
            np.diff(forest.probability(sweep)) for sweep in sweeps
        )
        assert (
            increasing.min() > -1e-12
            and decreasing.max() < 1e-12
            and unconstrained.min() < 0 < unconstrained.max()
        )


def test_empty_table_and_extra_columns(spark, unlabelled_model):
    empty = spark.createDataFrame([], DOCS_SCHEMA)
    assert (
        score_quality(
            empty, fit_quality_model(empty, spark.createDataFrame([], LABELS_SCHEMA))
        ).collect()
        == []
    )
    docs = spark.createDataFrame(
        [(1, " ".join(map(str, range(30)))), (2, None)], DOCS_SCHEMA
    )
    docs = with_conflicting_columns(docs, "kept", "is_good")
    assert_columns_preserved(score_quality(docs, unlabelled_model), docs, "kept")
    assert_columns_preserved(
        drop_low_quality(docs, unlabelled_model), docs.filter("doc_id = 1")
    )

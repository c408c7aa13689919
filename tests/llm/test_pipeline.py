import random
from collections import Counter

import pytest

import corpus_pipeline
from climbout.llm.rows import stored
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_words, with_conflicting_columns

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def create_data_dir(spark, data_dir, rows, labels=()):
    documents = [
        (doc_id, text, None, source, text and len(text) or None)
        for doc_id, source, text in rows
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(documents, DOCS_SCHEMA),
        "kept",
        "copies",
        "n_removed_lines",
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(list(labels), "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    bodies = [" ".join(generate_words(rng, 60)) for _ in range(36)]
    footer = " ".join(generate_words(rng, 25))
    clean = [(i, f"site{i % 12}", f"{body}\n{footer}") for i, body in enumerate(bodies)]
    low_quality = [
        (100 + i, "site0", "### ".join(generate_words(rng, 60))) for i in range(12)
    ]
    duplicates = [
        (200, None, bodies[0]),
        (201, "site1", bodies[1] + " more"),
        (None, "site2", bodies[2]),
        clean[3],
    ]
    edge_cases = [(300 + i, None, text) for i, text in enumerate(EDGE_CASE_TEXTS)] + [
        (400, "site0", footer)
    ]
    labels = [(row[0], 1) for row in clean[::2] + duplicates[:2] + edge_cases[-1:]] + [
        (row[0], 0) for row in low_quality[::2]
    ]
    data_dir = create_data_dir(
        spark, tmp_path, clean + low_quality + duplicates + edge_cases, labels
    )

    input_docs = docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_docs.dtypes
        docs = stored(stage(spark, docs, data_dir))
        results.append(docs.collect())
    filtered, stripped, deduplicated, mixed, packed = results

    assert Counter(row.doc_id for row in filtered) == Counter(
        row[0] for row in clean + duplicates + edge_cases[-1:]
    )
    assert len(stripped) == len(filtered) - 1 and all(
        row.n_chars == len(row.text) for row in stripped
    )
    assert sorted((row.doc_id, row.text) for row in deduplicated) == list(
        enumerate(bodies)
    )
    assert set(mixed) <= set(deduplicated) and len(mixed) == pytest.approx(
        1.5 * len(deduplicated), abs=6
    )
    assert Counter(row.doc_id for row in packed) == Counter(row.doc_id for row in mixed)


def test_every_stage_handles_edge_case_rows(spark, tmp_path):
    data_dir = create_data_dir(
        spark, tmp_path, [(None, None, text) for text in EDGE_CASE_TEXTS] * 2
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    filtered, stripped, deduplicated, mixed, packed = (
        stage(spark, docs, data_dir) for _, stage in corpus_pipeline.STAGES
    )
    assert (filtered.count(), stripped.count(), deduplicated.count()) == (
        0,
        2 * len(EDGE_CASE_TEXTS),
        len(EDGE_CASE_TEXTS),
    )
    assert set(mixed.collect()) == set(docs.collect())
    assert packed.filter("piece = 0").count() == 2 * len(EDGE_CASE_TEXTS)


def test_empty_corpus(spark, tmp_path):
    result = corpus_pipeline.run(spark, create_data_dir(spark, tmp_path, []))
    assert result.collect() == [] and "sequence_id" in result.columns

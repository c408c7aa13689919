"""All names, addresses and numbers in this module are synthetic test data."""

import random
import re
from dataclasses import replace

import pytest

from climbout.llm.jobs import read_table
from climbout.llm.pii import find_personal_data, fit_pii_model
from climbout.llm.pii_examples import make_examples
from climbout.llm.pii_patterns import CARD, EMAIL, IP, PHONE, find_pattern_spans
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    with_conflicting_columns,
)

FILLER = "the onha thre of eren and inth was erst. "


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return fit_pii_model(read_table(spark, small_dir, "documents"))


def detect_pii(spark, model, text):
    spans = (
        find_personal_data(spark.createDataFrame([(1, text)], DOCS_SCHEMA), model)
        .first()
        .pii_spans
    )
    return [(span.kind, text[span.start : span.end]) for span in spans]


def reference_regex_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn(value):
        return (
            sum(
                int(part)
                for i, digit in enumerate(extract_digits(value)[::-1])
                for part in str(digit << i % 2)
            )
            % 10
            == 0
        )

    rules = (
        (EMAIL, r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            IP,
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            CARD,
            r"[0-9]([ -]?[0-9])+",
            lambda value: 12 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
        ),
        (
            PHONE,
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    )
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_linear_time_patterns_match_reference_regexes():
    rng, kinds = random.Random(0), set()
    parts = [*"0123459..-+ (@aé", "255", "256", "0007", ".1.", "4111", "a.b"]
    for _ in range(5_000):
        text = "".join(rng.choices(parts, k=40))
        assert find_pattern_spans(text) == reference_regex_spans(text)
        kinds |= {kind for kind, *_ in find_pattern_spans(text)}
    assert kinds == {EMAIL, IP, CARD, PHONE}


def test_pattern_spans_use_code_point_offsets_and_may_overlap(spark, model):
    text = "é😀 ann@example.com of 10.0.0.256 and 10.0.0.255 the 4111 1111 1111 1111, +378282246310005 the"
    assert detect_pii(spark, model, text) == [
        ("email", "ann@example.com"),
        ("ip", "10.0.0.255"),
        ("card", "4111 1111 1111 1111"),
        ("phone", "+378282246310005"),
        ("card", "378282246310005"),
    ]


def test_crf_detects_pii_missed_by_patterns(spark, model):
    text = f"{FILLER}my name is Ilse Varnhagen and {FILLER}(415) 555-0199 or ilse at postbox dot org {FILLER}"
    expected = [
        ("name", "Ilse Varnhagen"),
        ("phone", "(415) 555-0199"),
        ("email", "ilse at postbox dot org"),
    ]
    assert detect_pii(spark, model, text) == expected


def test_skip_edges_propagate_labels_to_distant_similar_mentions(spark, model):
    without_cue = f"Quillon {FILLER * 50}QUILLON {FILLER * 50}Quillon {FILLER}"
    with_cue = f"{without_cue}with Dr. Quillon {FILLER}"
    assert detect_pii(spark, model, without_cue) == []
    assert detect_pii(spark, model, with_cue) == [
        ("name", name) for name in ("Quillon", "QUILLON", "Quillon", "Quillon")
    ]
    assert detect_pii(spark, replace(model, skip=0 * model.skip), with_cue) == [
        ("name", "Quillon")
    ]


def test_batched_documents_are_tagged_independently(model):
    texts = [f"{FILLER}Dr. Quillon {FILLER}Dr.", f"Quillon {FILLER}"]
    assert model.tag(texts, [[], []]) == [model.tag([text], [[]])[0] for text in texts]


def test_held_out_accuracy_and_false_positive_rate(spark, medium_dir, model):
    docs = read_table(spark, medium_dir, "documents")
    result = find_personal_data(docs, model).collect()
    assert (
        sum(not span.by_pattern for row in result for span in row.pii_spans)
        <= len(result) / 200
    )

    examples = make_examples([row.text[-300:] for row in result], 300, seed=1)
    tagged = model.tag(
        [example.text for example in examples], [example.hints for example in examples]
    )
    expected = {
        (i, span) for i, example in enumerate(examples) for span in example.spans
    }
    predicted = {(i, span) for i, spans in enumerate(tagged) for span in spans}
    assert len(expected & predicted) >= 0.9 * max(len(expected), len(predicted))


def test_very_long_text_is_fully_scanned(spark, model):
    text = f"Mr. Quillon {FILLER * 20_000}{'a' * 100_000} {'7' * 100_000}.1.1.1 Quillon is ann@example.com"
    assert detect_pii(spark, model, text) == [
        ("name", "Quillon"),
        ("name", "Quillon"),
        ("email", "ann@example.com"),
    ]


def test_edge_case_rows_empty_table_and_extra_columns(spark, model):
    assert (
        find_personal_data(spark.createDataFrame([], DOCS_SCHEMA), model).collect()
        == []
    )
    docs = with_conflicting_columns(
        spark.createDataFrame(
            [(None, text) for text in EDGE_CASE_TEXTS] * 2, DOCS_SCHEMA
        ),
        "pii_spans",
    )
    result = find_personal_data(docs, model)
    assert_columns_preserved(result, docs, "pii_spans")
    assert [row.pii_spans for row in result.collect()] == [[]] * 2 * len(
        EDGE_CASE_TEXTS
    )

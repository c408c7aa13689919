"""Detect PII using regexes for unambiguous formats and a skip-chain conditional random field (CRF) for the rest.

The CRF adds names, national-format phone numbers and obfuscated email and IP addresses. Once a title or
a context cue such as "call" identifies a token, its other mentions in the document are detected even
without that context.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climbout.llm.batches import Columns, text_udf
from climbout.llm.pii_examples import make_examples
from climbout.llm.pii_patterns import PII_KINDS, find_pattern_spans
from climbout.llm.rows import bounded_sample, unpack_doc
from climbout.llm.skip_chain import Example, SkipChainModel, Span, fit_skip_chain

EXCERPT_CHARS = 250
PII_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
)


def fit_pii_model(
    docs: DataFrame, max_examples: int = 2_500, labelled: Sequence[Example] = ()
) -> SkipChainModel:
    """Fit a CRF on ``max_examples`` synthetic examples built from ``docs`` excerpts, plus any ``labelled`` ones."""
    excerpts = docs.select(
        "doc_id", F.make_valid_utf8(F.substring("text", 1, EXCERPT_CHARS)).alias("text")
    )
    sample = [
        row.text for row in bounded_sample(excerpts, max_examples).collect() if row.text
    ]
    return fit_skip_chain(
        [*make_examples(sample, max_examples), *labelled], len(PII_KINDS)
    )


def find_personal_data(docs: DataFrame, model: SkipChainModel) -> DataFrame:
    """Add ``pii_spans`` with the ``kind``, ``start``, ``end`` and ``by_pattern`` of each detection in the full text.

    Offsets are in code points and end-exclusive. Spans are sorted by start, then kind. All regex matches
    are kept; model spans are added only if they do not overlap a regex match. Rows are processed
    independently, and null or empty text yields no spans.
    """

    def detect_spans(column: pa.Array) -> Columns:
        texts = [(text or b"").decode(errors="replace") for text in column.to_pylist()]
        pattern_spans = [find_pattern_spans(text) for text in texts]
        return {
            "spans": [
                _combine_pii_spans(*spans)
                for spans in zip(pattern_spans, model.tag(texts, pattern_spans))
            ]
        }

    annotated = docs.select(
        F.struct("*").alias("doc"),
        text_udf(detect_spans, PII_SPANS_SCHEMA)("text").alias("found"),
    )
    return unpack_doc(annotated, pii_spans=F.col("found.spans"))


def _combine_pii_spans(
    pattern_spans: list[Span], model_spans: list[Span]
) -> list[tuple[str, int, int, bool]]:
    spans = sorted((start, kind, end, True) for kind, start, end in pattern_spans)
    starts = [span[0] for span in spans]
    running_max_end = [0, *accumulate((span[2] for span in spans), max)]
    spans += [
        (start, kind, end, False)
        for kind, start, end in model_spans
        if running_max_end[bisect_left(starts, end)] <= start
    ]
    return [
        (PII_KINDS[kind], start, end, by_pattern)
        for start, kind, end, by_pattern in sorted(spans)
    ]

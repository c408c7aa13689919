import random
from collections import Counter, defaultdict

import pytest

from climbout.llm.line_dedup import remove_boilerplate
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    with_conflicting_columns,
    split_words,
)
from tests.support import get_physical_plan

DOCS_SCHEMA = "doc_id long, source string, text string"


def brute_force(rows, min_sites):
    sites_by_line = defaultdict(set)
    for _, source, text in rows:
        for line in (text or "").split("\n"):
            sites_by_line[line] |= {source} - {None}
    for doc_id, source, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(sites_by_line[line]) < min_sites or not split_words(line)
        ]
        yield doc_id, source, None if text is None else "\n".join(retained_lines), len(
            lines
        ) - len(retained_lines)


def assert_matches_brute_force(spark, rows, min_sites, **options):
    result_df = remove_boilerplate(
        spark.createDataFrame(rows, DOCS_SCHEMA), min_sites=min_sites, **options
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(
        brute_force(rows, min_sites)
    )
    return result_df


def test_threshold_counts_distinct_sites_not_occurrences(spark):
    rows = [(i, "a", "own\nown\nshared\n\nbody") for i in range(50)] + [
        (50, "b", "shared\n \nshared")
    ]
    result_df = assert_matches_brute_force(
        spark, [*rows, (51, None, "own\nshared"), (52, "b", "shared")], 2
    )
    assert "Python" not in get_physical_plan(result_df)


@pytest.mark.parametrize("sketch_bits", [4, 12])
def test_results_near_threshold_are_exact_with_coarse_sketches(large, sketch_bits):
    rng = random.Random(0)
    sites_by_line = {
        f"on {count} sites": set(rng.sample(range(900), count))
        for count in (3, *range(590, 610), 900)
    }
    rows = [
        (
            i,
            f"site{i}",
            "\n".join(line for line in sites_by_line if i in sites_by_line[line]),
        )
        for i in range(900)
    ]
    assert_matches_brute_force(large, rows, 600, sketch_bits=sketch_bits)


def test_handles_edge_case_rows(large):
    long_text = "\n".join(f"line {i}" for i in range(60_000))
    texts = [*EDGE_CASE_TEXTS, long_text, "\n".join(long_text.split("\n")[::2])]
    rng = random.Random(1)
    rows = [
        (rng.choice((None, 1, i)), rng.choice((None, "", "a")), text)
        for i, text in enumerate(texts * 3)
    ]
    assert_matches_brute_force(large, rows + rows[:5], 2)


def test_handles_empty_input_and_preserves_extra_columns(spark):
    assert_matches_brute_force(spark, [], 2)
    docs = spark.createDataFrame([(1, "a", "x\ny"), (2, "b", "x")], DOCS_SCHEMA)
    docs = with_conflicting_columns(docs, "site", "line", "lines", "n_removed_lines")
    assert_columns_preserved(
        remove_boilerplate(docs, min_sites=2), docs, "text", "n_removed_lines"
    )

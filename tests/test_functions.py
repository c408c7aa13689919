import random
import re
import sys
import unicodedata
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from climbout.functions import numbers, periods, ratios
from climbout.functions.names import base_letters, normalize_name
from climbout.model import AIRLINE, ANNUAL, MONTHLY
from climbout.operators.pivot import with_period_key

# Synthetic, deliberately malformed periods.
INVALID_MONTHS = [
    "jan-19",
    "2019-01",
    "Jan-2019",
    "Jan-xx",
    "Jan-19\n",
    " Jan-19",
    "anF-19",
    "",
    None,
]


def evaluate(spark, expression, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.groupBy("text").agg(expression).collect())


def test_number_parsing_is_strict_and_never_defaults_to_zero(spark):
    valid = {
        " 12 ": "12",
        "-12.7": "-12.7",
        "007": "7",
        "9" * 15 + ".999999": "9" * 15 + ".999999",
    }
    # Synthetic, deliberately malformed values.
    invalid = [
        None,
        "",
        "..",
        "1,234",
        "1.",
        ".5",
        "+1",
        "1e3",
        "\t1",
        "1\n",
        "9" * 16,
        "1.1234567",
    ]
    expected = {text: Decimal(value) for text, value in valid.items()} | dict.fromkeys(
        invalid
    )
    assert evaluate(spark, numbers.number("text"), expected) == expected

    assert (
        evaluate(spark, numbers.exact_sum("text", where="true"), expected) == expected
    )


def test_sums_of_mixed_signs_are_exact(spark):
    rng = random.Random(1)
    texts = [
        "-2",
        "1",
        "0.5",
        "-0.5",
        "-1.999999",
        "0.000001",
        "2.75",
        "-0",
        "9" * 15 + ".999999",
    ]
    groups = [rng.choices(texts, k=rng.randint(1, 6)) for _ in range(500)]
    rows = [(index, text) for index, group in enumerate(groups) for text in group]
    sum_funcs = (numbers.exact_sum, numbers.truncated_sum, numbers.fractional_sum)
    grouped = spark.createDataFrame(rows, "id int, text string").groupBy("id")
    expected_sums = [sum(map(Decimal, group)) for group in groups]
    assert sorted(
        grouped.agg(*(sum_func("text", "true") for sum_func in sum_funcs)).collect()
    ) == [
        (index, total, int(total), total if total % 1 else None)
        for index, total in enumerate(expected_sums)
    ]


def test_sum_of_whole_parts_truncates_toward_zero(spark):
    expected = {"12.7": 12, "-12.7": -12, "-0.5": 0, " 3.9 ": 3}
    assert (
        evaluate(spark, numbers.sum_of_whole_parts("text", where="true"), expected)
        == expected
    )


@pytest.mark.parametrize(
    ("source", "keys"),
    [
        (MONTHLY, [201904, 204912, 205001, 208101]),
        (AIRLINE, [201904, 204912, 195001, 198101]),
    ],
)
def test_two_digit_years_use_source_specific_century_rule(spark, source, keys):
    expected = dict(
        zip(["Apr-19", "Dec-49", "Jan-50", "Jan-81"], keys)
    ) | dict.fromkeys(INVALID_MONTHS)
    assert evaluate(spark, periods.period_key(source, "text"), expected) == expected


def test_annual_periods_are_exactly_four_digits(spark):
    expected = {"2019": 2019, "0019": 19, "2019 ": None, "FY2019": None, "20190": None}
    assert evaluate(spark, periods.period_key(ANNUAL, "text"), expected) == expected


@pytest.mark.parametrize("source", [MONTHLY, AIRLINE])
def test_month_lookup_matches_parser_for_all_inputs(spark, source):
    texts = [
        f"{month}-{year:02d}" for month in periods.MONTHS for year in range(100)
    ] + INVALID_MONTHS
    df = spark.createDataFrame([(text,) for text in texts], "ref_date string")
    key_pairs = (
        with_period_key(df, source)
        .select("period_key", periods.period_key(source))
        .collect()
    )
    assert len(key_pairs) == len(texts)
    assert all(lookup_key == parsed_key for lookup_key, parsed_key in key_pairs)


def test_month_arithmetic_crosses_year_boundaries(spark):
    offsets = range(-30, 31)
    shifted_key = periods.month_index_to_date_key(
        periods.month_index(F.lit(202001)) + F.col("id")
    )
    actual = [row[0] for row in spark.range(-30, 31).select(shifted_key).collect()]
    assert actual == [periods.shift_months(202001, months) for months in offsets]
    assert actual[29:32] == [201912, 202001, 202002]


def test_ratios_round_half_up_and_are_null_for_zero_or_null_divisor(spark):
    df = spark.createDataFrame(
        [(1, 16), (1, 0), (1, None), (None, 4)], "a long, b long"
    )
    actual = df.select(
        ratios.percent("a", "b"), ratios.percent_to_one_decimal("a", "b")
    ).collect()
    assert actual == [(6.25, 6.3), (None, None), (None, None), (None, None)]


def test_base_letters_cover_all_of_unicode():
    decomposed = (
        (chr(n), unicodedata.normalize("NFD", chr(n)))
        for n in range(128, sys.maxunicode)
    )
    letters = (
        (character, re.sub("[^A-Za-z0-9]", "", nfd_form))
        for character, nfd_form in decomposed
    )
    assert base_letters() == {
        character: ascii_form for character, ascii_form in letters if ascii_form
    }


def test_normalize_name_ignores_case_accents_and_punctuation(spark):
    expected = {
        "Montréal/Trudeau, QC 2": "montrealtrudeauqc2",
        "MONTRE\N{COMBINING ACUTE ACCENT}AL": "montreal",
        "İzmir Øst \N{KELVIN SIGN} \N{AIRPLANE DEPARTURE}": "izmirstk",
        "***": "",
    }
    assert evaluate(spark, normalize_name("text"), expected) == expected

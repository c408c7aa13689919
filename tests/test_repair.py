"""Test staging repair using synthetic rows with deliberate misspellings."""

import re
from collections import defaultdict
from decimal import Decimal

import pytest

from climbout.functions.periods import MONTHS
from climbout.model import AIRLINE, ANNUAL, MONTHLY
from climbout.plans.staging import jobs, repair
from climbout.sources.warehouse import Warehouse
from tests.brute_force import fold
from tests.support import (
    airport,
    assert_same_rows,
    figure,
    read_table,
    collect_sorted_rows,
)


def reference_repair_period(text, source):
    for year in (
        range(source.century_start, source.century_start + 100)
        if source.century_start and text
        else ()
    ):
        if f"{year % 100:02d}" in text:
            for month, name in enumerate(MONTHS, 1):
                short_year = f"{year % 100:02d}"
                variants = (
                    f"{name}-{short_year}",
                    f"{short_year}-{name}",
                    f"{name}-{year}",
                    f"{year}-{month:02d}",
                )
                if text.strip(" ").lower() in map(str.lower, variants):
                    return variants[0]
    return text


def reference_repair_name(text, canonical_names):
    matches = {
        name
        for name in canonical_names
        if text and fold(text) and fold(name) == fold(text)
    }
    return matches.pop() if len(matches) == 1 else text


def reference_repair_number(text):
    text = (text or "").strip(" ")
    text = (
        text.replace(",", "")
        if re.fullmatch(r"-?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]+)?", text)
        else text
    )
    return (
        Decimal(text) if re.fullmatch(r"-?[0-9]{1,15}(\.[0-9]{1,6})?", text) else None
    )


@pytest.mark.parametrize("dataset", ["small_dir", "messy_dir"])
def test_repaired_staging_matches_row_by_row_reference(large, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    rows_by_key = defaultdict(list)
    *_, annual_names, monthly_names = zip(*read_table(data_dir, "airport_list"))
    for source, places in (
        (ANNUAL, annual_names),
        (MONTHLY, monthly_names),
        (AIRLINE, ["Canada"]),
    ):
        for period, geo, unit, metric, value, *_ in read_table(
            data_dir, f"stg_{source.name}"
        ):
            label = reference_repair_name(metric, source.metrics.values())
            key = (
                reference_repair_period(period, source),
                reference_repair_name(geo, places),
                unit,
                label,
            )
            rows_by_key[(source.name, *key)].append(
                (reference_repair_number(value), key != (period, geo, unit, metric))
            )
    expected = []
    for key, rows in rows_by_key.items():
        distinct_values = {number for number, _ in rows} - {None}
        value = min(distinct_values) if len(distinct_values) == 1 else None
        expected.append(
            (
                *key,
                value,
                len(distinct_values) > 1,
                len(rows),
                sum(key_changed for _, key_changed in rows),
            )
        )
    assert_same_rows(jobs.repair_staging(large, data_dir).collect(), expected)


def test_repairs_only_unambiguous_values_and_quarantines_conflicts(
    spark, tables, out_dir
):
    total_metric = "Total passengers"
    conflicting = [
        figure("2019-05", "Béla", total_metric, "1"),
        figure("19-MAY", "bela", total_metric, "2"),
    ]
    monthly = [
        figure(" apr-2019", "BELA!", "total  passengers", "-1,234.50"),
        figure("Apr-19", "Béla", total_metric, "-1234.5"),
        figure("Apr-1981", "corr", "Totals", "12,34"),
    ]
    data_dir = tables(
        stg_monthly=monthly + conflicting,
        stg_airline=[figure("Apr-1981", "CANADA", None, "1")],
        airport_list=[
            airport(1, "Béla"),
            airport(2, "Béla"),
            airport(3, "Corr"),
            airport(4, "CORR"),
        ],
    )
    assert collect_sorted_rows(jobs.repair_staging(spark, data_dir, out_dir)) == [
        ("airline", "Apr-81", "Canada", 1, None, 1, False, 1, 1),
        ("monthly", "Apr-19", "Béla", 1, total_metric, Decimal("-1234.5"), False, 2, 1),
        ("monthly", "Apr-1981", "corr", 1, "Totals", None, False, 1, 0),
        ("monthly", "May-19", "Béla", 1, total_metric, None, True, 2, 2),
    ]
    quarantined = Warehouse(spark, out_dir).read(repair.QUARANTINE_TABLE).collect()
    assert_same_rows(quarantined, [("monthly", *row) for row in conflicting])

from datetime import datetime

import pytest

from climbout.functions.periods import MONTHS
from climbout.model import ANNUAL
from climbout.plans.quality import jobs
from climbout.plans.releases.jobs import merge_airport_edits
from climbout.plans.staging.jobs import approx_staging_profile
from climbout.plans.star.jobs import fact_airport_monthly
from tests.support import (
    airport,
    get_reference_rows,
    figure,
    sort_rows,
    make_monthly_total,
    collect_sorted_rows,
)


def test_reports_sector_sum_mismatch_unless_a_sector_is_null(spark, tables):
    values_by_year = {
        "2019": ("5", "3", "2", "10"),
        "2020": ("5", "3", "2", "11"),
        "2021": ("5", None, "2", "0"),
    }
    rows = [
        figure(year, "Avon", label, value)
        for year, values in values_by_year.items()
        for label, value in zip(ANNUAL.metrics.values(), values)
    ]
    data_dir = tables(airport_list=[airport(1, "Avon")], stg_annual=rows)
    assert collect_sorted_rows(jobs.dq_component_variance(spark, data_dir)) == [
        (1, 2020, 5, 3, 2, 11, -1)
    ]
    assert collect_sorted_rows(jobs.dq_nonpositive_totals(spark, data_dir)) == [
        (1, 2021, 0)
    ]


def test_orphan_row_masks_missing_month_in_net_count_but_not_in_detail(spark, tables):
    keys = [
        ("Jan-19", "Avon"),
        ("Feb-19", "Avon"),
        ("Jan-19", "Béla"),
        ("Dec-18", "Béla"),
    ]
    data_dir = tables(
        airport_list=[airport(1, "Avon"), airport(2, "Béla")],
        stg_monthly=[make_monthly_total(*key, "1") for key in keys],
    )
    report = {
        row[0]: row[1:] for row in collect_sorted_rows(jobs.dq_report(spark, data_dir))
    }
    assert report["missing_airport_month_rows"] == (0, True)
    assert report["orphan_airport_monthly_dates"] == (1, False)
    assert report["missing_airport_year_rows"] == (12, False)
    assert report["pct_null_revenue"] == (None, None)
    assert collect_sorted_rows(jobs.dq_missing_airport_months(spark, data_dir)) == [
        (2, 201902, "after_last")
    ]


def test_deleting_airport_orphans_stored_fact_rows(spark, tables, out_dir):
    data_dir = tables(
        airport_list=[airport(1, "Avon")],
        airport_edits=[(1, datetime(2026, 9, 1), True, 1, *[None] * 6)],
        stg_monthly=[
            make_monthly_total(month, "Avon", "1") for month in ("Jan-19", "Feb-19")
        ],
    )
    fact_airport_monthly(spark, data_dir, out_dir)
    merge_airport_edits(spark, data_dir, out_dir)
    assert collect_sorted_rows(jobs.dq_orphan_monthly_airports(spark, out_dir)) == [
        (2,)
    ]


def test_null_percentage_rounds_half_up(spark, tables):
    months = [f"{month}-{year}" for year in (19, 20) for month in MONTHS][:16]
    rows = [
        make_monthly_total(month, "Avon", None if month == "Jan-19" else "0")
        for month in months
    ]
    data_dir = tables(airport_list=[airport(1, "Avon")], stg_monthly=rows)
    assert collect_sorted_rows(jobs.dq_null_pct_total_pax(spark, data_dir)) == [(6.3,)]


def test_load_factor_one_point_tolerance_is_inclusive(spark, tables):
    kilometre_metrics = [
        ("Passenger-kilometres", "634"),
        ("Available seat-kilometres", "1000"),
    ]
    rows = [
        figure(month, "West", label, value)
        for month, load_factor in [
            ("Jan-19", "64.4"),
            ("Feb-19", "64.400001"),
            ("Mar-19", "62.4"),
        ]
        for label, value in [("Load factor", load_factor), *kilometre_metrics]
    ]
    assert collect_sorted_rows(
        jobs.dq_load_factor(spark, tables(stg_airline=rows)), "date_key"
    ) == [(201902,)]


@pytest.mark.parametrize("dataset", ["medium_dir", "messy_dir"])
def test_approx_staging_profile_is_within_tolerance_of_exact_counts(
    spark, request, dataset
):
    data_dir = request.getfixturevalue(dataset)
    approx_rows = collect_sorted_rows(approx_staging_profile(spark, data_dir))
    exact_rows = sort_rows(get_reference_rows("exact_staging_profile", data_dir))
    assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
    for estimates, counts in zip(approx_rows, exact_rows):
        assert estimates[3:] == pytest.approx(counts[3:], rel=0.05, abs=2)

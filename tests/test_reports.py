from collections import defaultdict

import pytest

from climbout.catalog import get_all_jobs
from climbout.functions.periods import MONTHS
from climbout.plans.quality.jobs import dq_report
from climbout.plans.recovery import jobs as recovery
from climbout.plans.reports import jobs
from climbout.plans.star.jobs import refresh_star
from climbout.sources.warehouse import Warehouse
from tests.support import (
    airport,
    make_annual_total,
    assert_matches_reference_sql,
    figure,
    read_table,
    collect_sorted_rows,
    query_reference,
)


@pytest.fixture(scope="module")
def stored_star(spark, messy_dir, tmp_path_factory):
    out_dir = str(tmp_path_factory.mktemp("star"))
    refresh_star(spark, messy_dir, out_dir)
    return out_dir


@pytest.mark.parametrize(
    "name",
    [
        "executive_scorecard",
        "airport_deep_dive",
        "airline_performance",
        "recovery_streaks",
        "star_join_annual",
        "dq_missing_airport_months",
        "dq_null_rates",
    ],
)
def test_jobs_match_reference_sql_on_stored_star(spark, messy_dir, stored_star, name):
    assert_matches_reference_sql(
        get_all_jobs()[name](spark, stored_star), name, messy_dir
    )


def test_dq_report_validates_stored_star_without_rebuild(
    spark, tables, messy_dir, stored_star
):
    annual_only_dir = tables(stg_annual=read_table(messy_dir, "stg_annual"))
    report_df = dq_report(spark, annual_only_dir, stored_star, skip_rebuild=True)
    assert_matches_reference_sql(report_df, "dq_report", messy_dir)


def test_scorecard_uses_requested_years_and_ranks_ties_equally(spark, tables):
    totals = {"Avon": (300, 100), "Béla": (30, 10), "Corr": (100, 10), "Dune": (0, 5)}
    rows = [
        make_annual_total(year, name, str(value))
        for name, values in totals.items()
        for year, value in zip((2020, 2022), values)
    ]
    airports = [
        airport(index, name) for index, name in enumerate([*totals, "Silent"], start=1)
    ]
    data_dir = tables(airport_list=airports, stg_annual=rows)
    scorecard_df = jobs.executive_scorecard(
        spark, data_dir, year=2022, baseline_year=2020
    )
    assert collect_sorted_rows(
        scorecard_df, "airport_id", "total_pax", "baseline_pax", "recovery_rank"
    ) == [
        (None, 125, 430, None),
        (1, 100, 300, 1),
        (2, 10, 30, 1),
        (3, 10, 100, 3),
        (4, 5, 0, None),
        (5, None, None, None),
    ]


def test_slicers_filter_rows_without_changing_baselines(spark, stored_star):
    unfiltered_df = jobs.airport_deep_dive(spark, stored_star, years=[])
    filtered_df = jobs.airport_deep_dive(
        spark, stored_star, years=[2022], cities=["Eyre", "Nowhere"]
    )
    expected = collect_sorted_rows(
        unfiltered_df.filter("city = 'Eyre' AND date_key DIV 100 = 2022")
    )
    assert expected and collect_sorted_rows(filtered_df) == expected

    single_year_df = jobs.airline_performance(spark, stored_star, years=[2023])
    all_years_df = jobs.airline_performance(spark, stored_star)
    assert collect_sorted_rows(single_year_df) == collect_sorted_rows(
        all_years_df.filter("date_key DIV 100 = 2023")
    )


def test_yoy_change_is_null_when_prior_year_is_missing(spark, tables):
    rows = [
        make_annual_total(year, "Avon", value)
        for year, value in [(2019, "10"), (2020, "4"), (2022, "8")]
    ]
    yoy_df = recovery.yoy_change(
        spark, tables(airport_list=[airport(1, "Avon")], stg_annual=rows)
    )
    assert collect_sorted_rows(yoy_df, "period_key", "yoy_pct") == [
        (2019, None),
        (2020, -60),
        (2022, None),
    ]


def test_partial_year_is_compared_with_same_baseline_months(spark, tables):
    revenue = [(f"{month}-19", "100") for month in MONTHS] + [
        (f"{month}-26", "120") for month in MONTHS[:4]
    ]
    rows = [
        figure(month, "Canada", "Total operating revenues", value)
        for month, value in revenue
    ]
    actual = collect_sorted_rows(
        recovery.revenue_recovery(spark, tables(stg_airline=rows))
    )
    assert actual == [(2019, 12, 1200, 1200, 100), (2026, 4, 480, 400, 120)]


@pytest.mark.parametrize("dataset", ["medium_dir", "messy_dir"])
def test_approx_quantiles_are_observed_rates_within_rank_tolerance(
    spark, request, dataset
):
    data_dir = request.getfixturevalue(dataset)
    rates = defaultdict(list)
    for date_key, rate in sorted(
        query_reference("date_key, recovery_pct", "rated_months", data_dir)
    ):
        rates[date_key].append(rate)
    actual = recovery.approx_recovery_quantiles(spark, data_dir).collect()
    assert {row.date_key: row.airports for row in actual} == {
        k: len(v) for k, v in rates.items()
    }
    for date_key, count, *quantiles in actual:
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.1, 0.5, 0.9), quantiles):
            ranks = [
                i for i, rate in enumerate(rates[date_key], start=1) if rate == value
            ]
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.01 * count + 1
            )


def test_end_to_end_pipeline_writes_all_tables_and_is_idempotent(
    spark, messy_dir, out_dir
):
    def run_pipeline():
        jobs.files_to_report(spark, messy_dir, out_dir)
        warehouse = Warehouse(spark, out_dir)
        return {
            name: collect_sorted_rows(warehouse.read(name))
            for name in warehouse.table_names
        }

    first_run = run_pipeline()
    assert list(first_run) == [
        *(
            "airline_performance",
            "airport_deep_dive",
            "dim_airport",
            "dim_date",
            "dq_report",
        ),
        *("executive_scorecard", "fact_airline_monthly", "fact_airport_annual"),
        *(
            "fact_airport_monthly",
            "quarantine_deliveries",
            "quarantine_unreadable_periods",
        ),
        *("stg_airline", "stg_annual", "stg_monthly"),
    ]
    assert all(first_run.values())
    assert run_pipeline() == first_run

import math
import random
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from climbout.functions.periods import shift_months
from climbout.model import ANNUAL, SECTORS
from climbout.plans.models import counterfactual, forecasts, jobs, nowcast, peers
from climbout.plans.models.outlook import full_recovery_outlook
from climbout.plans.recovery.monthly import rated_months
from climbout.plans.star.facts import fact_airport_annual
from climbout.plans.star.model import Star
from climbout.sources.warehouse import Warehouse
from tests import brute_force
from tests.support import (
    airport,
    make_annual_total,
    assert_same_rows,
    make_monthly_total,
    collect_sorted_rows,
    query_reference,
)

MONTHLY_TOTALS_SCHEMA = "airport_id long, date_key int, total_pax long"
YEARLY_TOTALS_SCHEMA = "airport_id long, year int, total_pax long"


def get_totals_by_key(fact_table, period_col, data_dir):
    rows = query_reference(f"airport_id, {period_col}, total_pax", fact_table, data_dir)
    return {row[:2]: row[2] for row in rows}


@pytest.mark.parametrize("dataset", ["small_dir", "messy_dir"])
def test_raking_matches_iterative_proportional_fitting(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    sector_cols = ", ".join(SECTORS.values())
    annual = query_reference(
        f"airport_id, year, {sector_cols}", "fact_airport_annual", data_dir
    )
    columns = f"airport_id, date_key, total_pax, {sector_cols}"
    monthly = {
        row[:2]: row[2:]
        for row in query_reference(columns, "fact_airport_monthly", data_dir)
    }
    expected = []
    for airport_id, year, *sector_totals in annual:
        keys = [(airport_id, year * 100 + month) for month in range(1, 13)]
        monthly_pax = np.array(
            [monthly.get(key, [None] * 4) for key in keys], dtype=float
        )
        sector_totals = np.array(sector_totals, dtype=float)
        if (monthly_pax > 0).all() and (sector_totals > 0).all():
            shares = monthly_pax[:, 0] / monthly_pax[:, 0].sum()
            fitted = brute_force.iterative_proportional_fit(
                monthly_pax[:, 1:], shares * sector_totals.sum(), sector_totals
            )
            expected += [
                (*key, sector, monthly[key][j + 1], float(fitted[i, j]))
                for i, key in enumerate(keys)
                for j, sector in enumerate(SECTORS)
            ]
    assert expected
    assert_same_rows(jobs.rake_months_to_annual(spark, data_dir).collect(), expected)


@pytest.mark.parametrize("dataset", ["medium_dir", "messy_dir"])
def test_peer_clusters_are_compact_and_assign_airports_to_nearest_centroid(
    spark, request, dataset
):
    data_dir = request.getfixturevalue(dataset)
    totals = get_totals_by_key("fact_airport_annual", "year", data_dir)
    series = {
        i: [totals.get((i, year)) or 0 for year in range(2019, 2025)] for i, _ in totals
    }
    expected = [
        (i, *(min(100 * value / values[0], 200.0) for value in values[1:]))
        for i, values in series.items()
        if min(values) > 0
    ]
    actual = collect_sorted_rows(jobs.cluster_recovery_paths(spark, data_dir))
    assert_same_rows([row[:-1] for row in actual], expected)

    features = np.array([row[1:-1] for row in actual])
    labels = np.array([row[-1] for row in actual])
    expected_labels = range(min(4, len(np.unique(features, axis=0))))
    assert set(labels) == set(expected_labels)
    centroids = np.array(
        [features[labels == label].mean(axis=0) for label in expected_labels]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    assert ((features - centroids[labels]) ** 2).sum() <= 0.4 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()


def test_peer_clusters_are_independent_of_partitioning(spark, medium_dir):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "7")
    first_df, second_df = (
        peers.cluster_paths(Star(s, medium_dir).annual) for s in (spark, other_session)
    )
    assert collect_sorted_rows(first_df) == collect_sorted_rows(second_df)


@pytest.mark.parametrize("dataset", ["medium_dir", "messy_dir"])
def test_forecasts_twelve_months_for_airports_with_complete_prior_year(
    spark, request, dataset
):
    data_dir = request.getfixturevalue(dataset)
    totals = get_totals_by_key("fact_airport_monthly", "date_key", data_dir)
    prior_year_keys = [shift_months(202405, offset) for offset in range(12)]
    expected = [
        (i, key + 100, totals.get((i, key + 100)), totals[i, key])
        for i in {i for i, _ in totals}
        if all((totals.get((i, key)) or 0) > 0 for key in prior_year_keys)
        for key in prior_year_keys
    ]
    forecast_df = jobs.forecast_monthly_passengers(spark, data_dir)
    assert_same_rows(forecast_df.drop("forecast_pax").collect(), expected)
    assert all(0 <= row.forecast_pax < math.inf for row in forecast_df.collect())


def test_forecast_outperforms_seasonal_naive_on_holdout_months(
    spark, medium_dir, out_dir
):
    rows = (
        jobs.forecast_monthly_passengers(spark, medium_dir, out_dir)
        .filter("actual_pax > 0")
        .collect()
    )
    errors = {
        method: median(
            100 * abs(row[f"{method}_pax"] / row.actual_pax - 1) for row in rows
        )
        for method in ("forecast", "naive")
    }
    assert errors["forecast"] <= 0.85 * errors["naive"]
    stored_errors_df = Warehouse(spark, out_dir).read(forecasts.ERROR_TABLE)
    assert dict(
        collect_sorted_rows(stored_errors_df, "method", "median_error_pct")
    ) == pytest.approx(errors, rel=0.01)


def test_forecast_ignores_months_after_cutoff(spark, small_dir):
    totals_df = Star(spark, small_dir).monthly_totals
    modified_df = totals_df.withColumn(
        "total_pax", F.expr("IF(date_key > 202504, 1, total_pax)")
    )
    assert collect_sorted_rows(
        forecasts.forecast_year(modified_df, 202504)
    ) == collect_sorted_rows(forecasts.forecast_year(totals_df, 202504))


def generate_seasonal_totals(airport_id, rates, last=202512):
    """Generate strongly seasonal synthetic totals whose recovery follows ``rates`` through month ``last``."""
    baseline = {month: 100_000 * (1 + month % 4) for month in range(1, 13)}
    keys = [shift_months(last, offset + 1 - len(rates)) for offset in range(len(rates))]
    return [(airport_id, 201900 + month, pax) for month, pax in baseline.items()] + [
        (airport_id, key, int(baseline[key % 100] * rate / 100))
        for key, rate in zip(keys, rates)
    ]


def test_outlook_classifies_airports_by_recovery_status(spark):
    rising_rates = [70.5 + month for month in range(24)]
    rows = [
        *generate_seasonal_totals(1, rising_rates),
        *generate_seasonal_totals(2, [*rising_rates[:-1], 2]),
        *generate_seasonal_totals(3, rising_rates[::-1]),
        *generate_seasonal_totals(4, [80] * 24),
        *generate_seasonal_totals(5, [101] * 24),
        *generate_seasonal_totals(6, [50, 60]),
        *generate_seasonal_totals(7, rising_rates, last=202301),
        *generate_seasonal_totals(8, [0] * 24),
    ]
    outlook_df = full_recovery_outlook(
        spark.createDataFrame(rows, MONTHLY_TOTALS_SCHEMA)
    )
    assert collect_sorted_rows(
        outlook_df.filter("airport_id <> 6"),
        "airport_id",
        "outlook",
        "expected_key",
        "latest_key",
    ) == [
        (1, "on_track", 202607, 202607),
        (2, "on_track", 202607, 202607),
        (3, "stalled", None, None),
        (4, "stalled", None, None),
        (7, "not_reporting", None, None),
        (8, "stalled", None, None),
    ]
    earliest = dict(collect_sorted_rows(outlook_df, "airport_id", "earliest_key"))
    assert (earliest[1], earliest[2], earliest[3], earliest[7]) == (
        202607,
        202607,
        None,
        None,
    )
    assert earliest[4] > 220000
    short_history = outlook_df.filter("airport_id = 6").first()
    assert (
        short_history.earliest_key < short_history.expected_key
        and short_history.preview_high_pct - short_history.preview_low_pct > 20
    )


def test_outlook_predicts_recovery_month_for_slow_and_delayed_growth(spark):
    slow_rates = [65.8 + 0.25 * month for month in range(-47, 1)]
    delayed_rates = [40] * 16 + list(range(62, 91, 4))
    rows = generate_seasonal_totals(1, slow_rates) + generate_seasonal_totals(
        2, delayed_rates
    )
    outlook_df = full_recovery_outlook(
        spark.createDataFrame(rows, MONTHLY_TOTALS_SCHEMA)
    )
    assert collect_sorted_rows(
        outlook_df, "airport_id", "months", "outlook", "expected_key"
    ) == [
        (1, 48, "on_track", shift_months(202512, 137)),
        (2, 24, "on_track", 202603),
    ]


def test_recovery_month_interval_has_nominal_coverage(spark):
    rng = random.Random(1)
    rows, true_months = [], {}
    for airport_id in range(300):
        slope, months_to_recovery = rng.uniform(0.2, 1), rng.uniform(6, 40)
        rates = [
            100 + slope * (x - months_to_recovery) + rng.gauss(0, 3)
            for x in range(-23, 1)
        ]
        rows += generate_seasonal_totals(airport_id, rates)
        true_months[airport_id] = shift_months(202512, math.ceil(months_to_recovery))
    predictions = (
        full_recovery_outlook(spark.createDataFrame(rows, MONTHLY_TOTALS_SCHEMA))
        .fillna(999912)
        .collect()
    )
    assert len(predictions) == len(true_months)
    assert all(
        202512 < row.earliest_key <= row.expected_key <= row.latest_key
        for row in predictions
    )
    assert (
        0.75
        <= mean(
            r.earliest_key <= true_months[r.airport_id] <= r.latest_key
            for r in predictions
        )
        <= 0.92
    )


def test_outlook_backtest_matches_observed_recovery(spark, data_root):
    totals_df = Star(spark, str(data_root / "sf0.1")).monthly_totals
    holdout_df = rated_months(totals_df).filter("date_key BETWEEN 202510 AND 202604")
    levels = dict(
        holdout_df.groupBy("airport_id").agg(F.median("recovery_pct")).collect()
    )
    predictions = (
        full_recovery_outlook(totals_df.filter("date_key <= 202504"))
        .fillna(999912)
        .collect()
    )

    def get_recovered_share(rows):
        return mean(
            levels[row.airport_id] >= 100 for row in rows if row.airport_id in levels
        )

    assert (
        get_recovered_share(row for row in predictions if row.latest_key <= 202601)
        >= 0.85
    )
    assert (
        get_recovered_share(row for row in predictions if row.earliest_key > 202601)
        <= 0.05
    )


@pytest.mark.parametrize("cutoff", [202310, 202404, 202504])
def test_recovery_pct_interval_has_nominal_coverage(spark, data_root, cutoff):
    """Evaluate on holdout data: the model was tuned on even airport IDs at January and July cutoffs."""
    totals_df = Star(spark, str(data_root / "sf0.1")).monthly_totals.filter(
        "airport_id % 2 = 1"
    )
    holdout_df = rated_months(totals_df).filter(
        F.col("date_key").between(shift_months(cutoff, 6), shift_months(cutoff, 12))
    )
    levels_df = holdout_df.groupBy("airport_id").agg(
        F.median("recovery_pct").alias("level")
    )
    outlook_df = full_recovery_outlook(
        totals_df.filter(F.col("date_key") <= cutoff), preview_months=9
    )
    rows = (
        outlook_df.filter("preview_pct IS NOT NULL")
        .join(levels_df, "airport_id")
        .collect()
    )
    assert len(rows) > 200
    assert (
        0.7
        <= mean(
            row.preview_low_pct <= row.level <= row.preview_high_pct for row in rows
        )
        <= 0.9
    )


def test_counterfactual_follows_level_shifts_and_ignores_outlier_years(spark):
    histories = {
        1: (100, 101, 102, 200, 205),
        2: (100, 101, 102, 103, 1040),
        3: (100, 101, 102, 10, 104),
    }
    rows = [
        (i, 2015 + offset, 1000 * pax)
        for i, history in histories.items()
        for offset, pax in enumerate(history)
    ]
    projected_df = counterfactual.estimate_counterfactual_traffic(
        spark.createDataFrame(rows, YEARLY_TOTALS_SCHEMA)
    )
    assert dict(
        collect_sorted_rows(projected_df, "airport_id", "expected_pax")
    ) == pytest.approx({1: 207e3, 2: 105e3, 3: 105e3}, rel=0.02)


def test_counterfactual_extends_through_latest_published_year(spark, tables):
    places = ("Avon", "Béla", "Corr")
    rows = [
        make_annual_total(year, place, "100")
        for place in places
        for year in (1990, *range(2018, 2026))
    ]
    rows += [make_annual_total(year, "Avon", "100") for year in (2026, 2205)]
    airports = [airport(airport_id, place) for airport_id, place in enumerate(places)]
    projected_df = jobs.estimate_traffic_without_pandemic(
        spark, tables(stg_annual=rows, airport_list=airports)
    )
    assert set(collect_sorted_rows(projected_df, "year", "history_years")) == {
        (year, 3) for year in range(2020, 2026)
    }


def test_monthly_forecast_uses_full_history(spark):
    def forecast_may(historical_may_pax):
        rows = [
            (1, year * 100 + month, 1000)
            for year in range(2012, 2026)
            for month in range(1, 13)
        ]
        rows = [
            (1, key, historical_may_pax if key % 100 == 5 and key < 201800 else pax)
            for _, key, pax in rows
        ]
        return (
            forecasts.forecast_year(
                spark.createDataFrame(rows, MONTHLY_TOTALS_SCHEMA), 202504
            )
            .filter("date_key = 202505")
            .first()
        )

    assert forecast_may(1000).forecast_pax == pytest.approx(1000)
    assert 1010 < forecast_may(1050).forecast_pax < 1040


def test_nowcast_scales_last_annual_total_by_observed_monthly_growth(spark, tables):
    annual = [
        make_annual_total(year, "Avon", pax)
        for year, pax in ((2019, "500"), (2024, "1000"), (2025, "7"))
    ]
    pax_by_month = {
        "Jan-24": 10,
        "Feb-24": 20,
        "Mar-24": 10,
        "Jan-25": 11,
        "Feb-25": 22,
        "Mar-25": 90,
        "Apr-25": 0,
    }
    monthly = [
        make_monthly_total(month, place, str(pax))
        for month, pax in pax_by_month.items()
        for place in ("Avon", "Béla")
    ]
    monthly.append(make_monthly_total("May-26", "Avon", "5"))
    data_dir = tables(
        stg_annual=annual,
        stg_monthly=monthly,
        airport_list=[airport(1, "Avon"), airport(2, "Béla")],
    )
    expected = [(1, key, 1100.0, 220.0, 7, 1000) for key in (202501, 202502, 202503)]
    actual = jobs.nowcast_annual_passengers(spark, data_dir).collect()
    assert_same_rows(actual, [*expected, (1, 202605, 1000.0, 200.0, None, 1000)])


def test_nowcast_outperforms_naive_baseline_on_holdout_year(spark, data_root, out_dir):
    rows = (
        jobs.nowcast_annual_passengers(spark, str(data_root / "sf0.1"), out_dir)
        .filter("actual_pax > 0")
        .collect()
    )
    errors = {
        method: median(
            100 * abs(row[f"{method}_pax"] / row.actual_pax - 1) for row in rows
        )
        for method in ("estimated", "naive")
    }
    assert errors["estimated"] <= 0.7 * errors["naive"]
    stored_errors_df = Warehouse(spark, out_dir).read(nowcast.ERROR_TABLE)
    assert dict(
        collect_sorted_rows(stored_errors_df, "method", "median_error_pct")
    ) == pytest.approx(errors, rel=0.01)


def test_counterfactual_extrapolates_constant_growth_through_pandemic(spark):
    growth_rates = {1: 0.05, 2: -0.02, 3: 0.0}
    rows = [
        (i, year, int(1e9 * (1 + rate) ** (year - 2019)))
        for i, rate in growth_rates.items()
        for year in range(2014, 2020)
    ]
    rows += [
        (1, 2013, 7),
        (1, 2012, None),
        (1, 2011, -4),
        (1, 2021, 10**8),
        (4, 2022, 500),
    ]
    projections = counterfactual.estimate_counterfactual_traffic(
        spark.createDataFrame(rows, YEARLY_TOTALS_SCHEMA), through_year=2024
    ).collect()
    assert len(projections) == 15
    for row in projections:
        expected = 1e9 * (1 + growth_rates[row.airport_id]) ** (row.year - 2019)
        assert row.expected_pax == pytest.approx(expected, rel=1e-6)
    (observed_row,) = [row for row in projections if row.actual_pax is not None]
    assert (observed_row.recovery_pct, observed_row.pct_of_expected) == pytest.approx(
        (10, 10 / 1.05**2)
    )


def test_counterfactual_outperforms_flat_baseline_on_holdout_years(spark, data_root):
    star = Star(spark, str(data_root / "sf0.1"))
    annual_df = fact_airport_annual(
        star.staging(ANNUAL), star.airports, range(2015, 2020)
    )
    projected_df = counterfactual.estimate_counterfactual_traffic(
        annual_df, 2018, through_year=2019, baseline_year=2017
    )
    rows = projected_df.filter("recovery_pct > 0").collect()
    model_error, baseline_error = (
        median(abs(r[name] - 100) for r in rows)
        for name in ("pct_of_expected", "recovery_pct")
    )
    assert model_error < 0.9 * baseline_error
    assert (
        0.7
        <= mean(r.expected_low <= r.actual_pax <= r.expected_high for r in rows)
        <= 0.95
    )


def test_prediction_interval_bounds_are_ordered_on_messy_data(spark, messy_dir):
    projections = jobs.estimate_traffic_without_pandemic(spark, messy_dir).collect()
    assert projections
    assert all(
        0 < r.expected_low <= r.expected_pax <= r.expected_high < math.inf
        for r in projections
    )
    outlook = jobs.forecast_full_recovery(spark, messy_dir).fillna(999912).collect()
    assert outlook
    assert all(
        r.reported_key < r.earliest_key <= r.expected_key <= r.latest_key
        for r in outlook
    )

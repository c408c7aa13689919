"""Edge-case tests for each job, using small inputs and hand-computed expected results."""

from datetime import datetime
from decimal import Decimal

from climbout.functions.periods import format_month, shift_months
from climbout.model import ANNUAL, MONTHLY
from climbout.plans.models import jobs as models
from climbout.plans.quality import jobs as quality
from climbout.plans.recovery import jobs as recovery
from climbout.plans.releases import jobs as releases
from climbout.plans.reports import jobs as reports
from tests.support import (
    airport,
    make_annual_total,
    assert_same_rows,
    figure,
    make_monthly_total,
    make_release_notice,
)

AIRPORTS = [
    airport(1, "A"),
    airport(2, "B"),
    airport(3, "C", city="Corr"),
    airport(4, "D", city="Corr"),
]


def years(geo, start_year, *values):
    return [
        make_annual_total(start_year + offset, geo, str(value))
        for offset, value in enumerate(values)
        if value is not None
    ]


def months(geo, start_month, *values, **kwargs):
    month_values = (
        (format_month(shift_months(start_month, offset)), value)
        for offset, value in enumerate(values)
    )
    return [
        make_monthly_total(month, geo, str(value), **kwargs)
        for month, value in month_values
        if value is not None
    ]


def test_recovery_by_airport(spark, tables):
    rows = (
        years("A", 2019, 200, 199, 220, "n/a")
        + years("B", 2019, 0, 5)
        + years("C", 2021, 7)
    )
    assert_same_rows(
        recovery.recovery_by_airport(
            spark, tables(stg_annual=rows, airport_list=AIRPORTS)
        ).collect(),
        [
            (1, 2019, "A1", 200, 200, 100.0, 0.0, True),
            (1, 2020, "A1", 199, 200, 99.5, -0.5, False),
            (1, 2021, "A1", 220, 200, 110.0, 10.0, True),
            (1, 2022, "A1", None, 200, None, None, None),
            (2, 2019, "A2", 0, 0, None, None, None),
            (2, 2020, "A2", 5, 0, None, None, None),
            (3, 2021, "A3", 7, None, None, None, None),
        ],
    )


def test_recovery_ranking_handles_ties_and_missing_years(spark, tables):
    rows = (
        years("A", 2019, 10, 5, None, 9)
        + years("B", 2019, 30, 15, 3, 30)
        + years("C", 2019, 10, 1, 2)
    )
    rows += years("D", 2019, 0, 9)
    assert_same_rows(
        recovery.recovery_ranking(
            spark, tables(stg_annual=rows, airport_list=AIRPORTS)
        ).collect(),
        [
            (1, 2020, "A1", 50.0, 1, None),
            (2, 2020, "A2", 50.0, 1, None),
            (3, 2020, "A3", 10.0, 3, None),
            (3, 2021, "A3", 20.0, 1, 3),
            (2, 2021, "A2", 10.0, 2, 1),
            (2, 2022, "A2", 100.0, 1, 2),
            (1, 2022, "A1", 90.0, 2, None),
        ],
    )


def test_route_mix_divides_by_published_total(spark, tables):
    sectors = [
        ("A", "domestic_pax", "50"),
        ("A", "intl_pax", "70"),
        ("B", "domestic_pax", "30"),
    ]
    rows = [
        figure("2019", geo, ANNUAL.metrics[metric], value)
        for geo, metric, value in sectors
    ]
    rows += years("A", 2019, 100) + years("B", 2019, 0) + years("C", 2019, 100)
    assert_same_rows(
        recovery.route_mix(
            spark, tables(stg_annual=rows, airport_list=AIRPORTS)
        ).collect(),
        [
            ("airport", 1, 2019, 100, 50.0, None, 70.0),
            ("airport", 2, 2019, 0, None, None, None),
            ("airport", 3, 2019, 100, None, None, None),
            ("system", None, 2019, 200, 40.0, None, 35.0),
        ],
    )


def test_slice_star_baseline_includes_all_airports_in_selected_cities(spark, tables):
    rows = (
        months("A", 201901, 10)
        + months("A", 202001, 5)
        + months("B", 201901, 10)
        + months("C", 202101, 8)
    )
    views = [
        (1, [2020, 2020], ["Avon", "Avon", None], None),
        (2, [2020], None, True),
        (3, [None], [], False),
        (4, [], None, True),
        (5, None, ["Corr", "avon"], False),
    ]
    assert_same_rows(
        reports.slice_star(
            spark, tables(stg_monthly=rows, airport_list=AIRPORTS, report_views=views)
        ).collect(),
        [
            (1, 202001, 1, 5, 20, 25.0),
            (4, 201901, 2, 20, 20, 100.0),
            (4, 202101, 1, 8, 20, 40.0),
            (5, 202101, 1, 8, None, None),
        ],
    )


def test_crash_and_comeback_uses_earliest_trough_and_includes_gains(spark, tables):
    rows = months("A", 201901, *[10] * 12, 12, 2, 2, 9) + months("A", 202102, 10, 1)
    rows += (
        months("B", 201901, 10, 0)
        + months("B", 202001, 4, 0)
        + months("C", 201901, 10)
        + months("C", 202101, 1)
    )
    assert_same_rows(
        recovery.crash_and_comeback(
            spark, tables(stg_monthly=rows, airport_list=AIRPORTS)
        ).collect(),
        [(1, 202002, 20.0, 202102, 12, 15), (2, 202001, 40.0, None, None, 6)],
    )


def test_recovery_streaks_cross_years_and_end_at_gaps(spark, tables):
    rows = months("A", 201901, *[10] * 12) + months(
        "A", 202211, 10, 11, 12, None, 15, 9, 10
    )
    assert_same_rows(
        recovery.recovery_streaks(
            spark, tables(stg_monthly=rows, airport_list=AIRPORTS)
        ).collect(),
        [
            (1, 202211, 202301, 3, 3, False),
            (1, 202303, 202303, 1, 5, False),
            (1, 202305, 202305, 1, 0, True),
        ],
    )


def test_seasonal_profile_requires_full_13_month_window(spark, tables):
    # The trend for January 2023 is (34 + 10) / 24 + (10 * 10 + 22) / 12 = 12.
    rows = months("A", 202206, 10, 34, *[10] * 5, 22, *[10] * 6) + months(
        "B", 202207, *[10] * 11, None, 10, 10
    )
    profile_df = models.seasonal_profile(
        spark, tables(stg_monthly=rows, airport_list=AIRPORTS)
    )
    assert_same_rows(profile_df.collect(), [(1, 1, 1, 22 / 12)])


def test_traffic_outliers_differ_from_median_by_more_than_factor_of_three(
    spark, tables
):
    rows = months("A", 202201, 8, 10, 34, 12, 14) + months(
        "B", 202201, 8, 10, 33, 12, 14
    )
    rows += months("C", 202011, 30, 1, 9, 30, 30, 30) + months(
        "D", 202201, 10, 99, 10, 10
    )
    outliers_df = models.detect_traffic_outliers(
        spark, tables(stg_monthly=rows, airport_list=AIRPORTS)
    )
    assert_same_rows(
        outliers_df.collect(),
        [(1, 202203, 34, 11.0, "high"), (3, 202101, 9, 30.0, "low")],
    )


def test_fill_unavailable_months_skips_suppressed_months(spark, tables):
    rows = months("A", 202211, 10, None, None, None, 50) + months(
        "A", 202212, "", "", "", "", "", status=".."
    )
    rows += months("A", 202301, "", status="x", unit_id=2)
    assert_same_rows(
        models.fill_unavailable_months(
            spark, tables(stg_monthly=rows, airport_list=AIRPORTS)
        ).collect(),
        [
            (1, 202212, 202211, 202303, 20.0),
            (1, 202302, 202211, 202303, 40.0),
            (1, 202304, 202303, None, None),
        ],
    )


def test_revision_history_breaks_ties_by_id_and_includes_withdrawals(spark, tables):
    def make_notice(notice_id, day, value, withdrawn=False):
        return make_release_notice(
            notice_id,
            f"2026-08-0{day}",
            make_monthly_total("May-26", None, value),
            withdrawn,
        )

    notices = [
        make_notice(7, 1, "10"),
        make_notice(7, 1, "10"),
        make_notice(8, 1, " 12.5 "),
        make_notice(2, 2, "1", True),
    ]
    history_df = releases.revision_history(
        spark, tables(monthly_releases=[*notices, make_notice(1, 3, "20")])
    )
    day1, day2, day3 = (datetime(2026, 8, day) for day in (1, 2, 3))
    assert_same_rows(
        history_df.select(
            "notice_id", "version_no", "valid_from", "valid_to", "value_num", "revision"
        ).collect(),
        [
            (7, 1, day1, day1, 10, None),
            (8, 2, day1, day2, Decimal("12.5"), Decimal("2.5")),
            (2, 3, day2, day3, None, None),
            (1, 4, day3, None, 20, None),
        ],
    )


def test_recovery_by_vintage_leaves_earlier_vintages_unchanged(spark, tables):
    rows = months("A", 201901, 100) + months("A", 202401, 50, 70)
    notices = [
        make_release_notice(
            1, "2026-08-31T23:59", make_monthly_total("Jan-24", "A", "80.9")
        ),
        make_release_notice(2, "2026-10-01", make_monthly_total("Jan-19", "A", "160")),
        make_release_notice(
            3, "2026-10-02", make_monthly_total("Feb-24", "A", None), withdrawn=True
        ),
    ]
    data_dir = tables(stg_monthly=rows, airport_list=AIRPORTS, monthly_releases=notices)
    assert_same_rows(
        releases.recovery_by_vintage(spark, data_dir).collect(),
        [
            (202608, 201901, 100, 100, 100.0),
            (202608, 202401, 80, 100, 80.0),
            (202608, 202402, 70, None, None),
            (202610, 201901, 160, 160, 100.0),
            (202610, 202401, 80, 160, 50.0),
        ],
    )


def test_suppressed_value_is_derivable_only_as_sole_remaining_unknown(spark, tables):
    def make_month_rows(month, published, suppressed):
        return [
            figure(month, "A", MONTHLY.metrics[metric], "1") for metric in published
        ] + [
            figure(month, "A", MONTHLY.metrics[metric], None, "x")
            for metric in suppressed
        ]

    rows = make_month_rows(
        "Jan-24", ["total_pax", "domestic_pax", "transborder_pax"], ["intl_pax"]
    )
    rows += make_month_rows(
        "Feb-24", ["total_pax", "domestic_pax"], ["transborder_pax", "intl_pax"]
    )
    suppressed_metrics = ["total_pax", "transborder_pax"]
    rows += make_month_rows(
        "Mar-24",
        ["total_screened", "non_pax", "domestic_pax", "intl_pax"],
        suppressed_metrics,
    )
    assert_same_rows(
        quality.dq_derivable_suppressions(
            spark, tables(stg_monthly=rows, airport_list=AIRPORTS)
        ).collect(),
        [
            (1, 202401, "intl_pax"),
            (1, 202403, "total_pax"),
            (1, 202403, "transborder_pax"),
        ],
    )


def test_partial_totals_forward_fill_missing_unit_values(spark, tables):
    rows = months("A", 202311, 2.25, None, "n/a", None, 0) + months("A", 202311, 2.25)
    rows += months("A", 202310, 9, 9, 9, unit_id=2) + months(
        "A", 202402, 7.9, 7, 7, unit_id=None
    )
    assert_same_rows(
        quality.dq_partial_totals(
            spark, tables(stg_monthly=rows, airport_list=AIRPORTS)
        ).collect(),
        [(1, 202312, 9, 2, 1, Decimal("4.5")), (1, 202402, 7, 1, 1, Decimal("4.5"))],
    )

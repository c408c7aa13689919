"""Check that jobs avoid redundant scans of large tables. All test data is synthetic."""

import re
from datetime import datetime

import pytest

from climbout.operators.constraints import are_unique_and_non_null
from climbout.operators.skew import split_by_bloom_filter
from climbout.plans.staging import repair
from climbout.schemas import DIM_DATE, STAGING, INVALID_PERIODS
from climbout.sources.warehouse import Warehouse
from tests.support import (
    airport,
    make_annual_total,
    assert_matches_reference_sql,
    figure,
    sort_rows,
    make_monthly_total,
    make_release_notice,
    collect_sorted_rows,
)
from tests.test_plans import JOBS, capture_executed_plans


def count_scans(plans, table):
    """Count scans of an input table in the initial plans. AQE final plans omit scans that returned no rows."""

    def count_plan_scans(plan):
        tree, *nodes = re.split(r"\n+(?=\(\d+\) )", plan)
        initial_plan = tree.split("\n+- == Initial Plan ==")[-1]
        scans = [
            node
            for node in nodes
            if "Scan parquet" in node and f"/{table}.parquet" in node
        ]
        return sum(node.split()[0] in initial_plan for node in scans)

    return sum(map(count_plan_scans, plans))


def run_job(spark, name, *dirs):
    """Run the named job and return its result and executed plans."""
    results = []
    plans = capture_executed_plans(
        spark, lambda: results.append(JOBS[name](spark, *dirs))
    )
    return results[0], plans


@pytest.mark.parametrize(
    ("matching", "other"),
    [
        ([None, None, "a", "a"], ["", "b", "b"]),
        ([], [None, "b"]),
        (["a"], []),
        ([], []),
    ],
)
def test_single_pass_bloom_split_handles_null_keys_duplicates_and_empty_splits(
    spark, matching, other
):
    def make_df(keys):
        return spark.createDataFrame([(key,) for key in keys], "geo string")

    splits = split_by_bloom_filter(
        make_df(matching + other), make_df(matching), ["geo"], write_others=True
    )
    assert [collect_sorted_rows(df) for df in splits] == [
        [(key,) for key in keys] for keys in (matching, other)
    ]


@pytest.mark.parametrize(
    ("keys", "required", "expected"),
    [
        ([["id"], ["code"]], ["id", "code"], True),
        ([["id"]], ["city"], False),
        ([["code"]], ["city"], False),
        ([["city", "id"]], [], False),
        ([["id"], ["city"]], ["city"], False),
        ([], ["city"], False),
        ([], [], True),
    ],
)
def test_detects_nulls_in_key_and_required_columns(spark, keys, required, expected):
    df = spark.createDataFrame(
        [(1, "A", "Avon"), (2, "B", None)], "id int, code string, city string"
    )
    assert are_unique_and_non_null(df, keys, required) is expected
    assert are_unique_and_non_null(df.limit(0), keys, required)


def test_null_and_uniqueness_checks_share_one_scan(large, tables):
    airports_df = large.read.parquet(
        f"{tables(airport_list=[airport(1, 'Avon', city=None)])}/airport_list.parquet"
    )
    (plan,) = capture_executed_plans(
        large, lambda: are_unique_and_non_null(airports_df, [["airport_id"]], ["city"])
    )
    assert plan.count("/airport_list.parquet") == 1


def test_maintain_star_scans_staging_for_invalid_periods_once(large, tables, out_dir):
    # These rows have intentionally invalid periods.
    quarantined_rows = [
        make_monthly_total(period, "Béla", "1") for period in (None, "", "bad", "bad")
    ]
    revised, withdrawn = (
        make_monthly_total("13-24", "Corr", "2", unit_id=unit_id)
        for unit_id in (None, 1)
    )
    unmatched_rows = [make_monthly_total("bad", geo, "3") for geo in ("Avon", None)]

    valid_rows = [
        make_monthly_total(month, geo, "4")
        for month in ("Jan-24", "Feb-24")
        for geo in ("Avon", "Corr", None)
    ]
    revision = make_monthly_total("13-24", "Corr", "5", unit_id=None)
    data_dir = tables(
        stg_monthly=[
            *quarantined_rows,
            revised,
            revised,
            withdrawn,
            *unmatched_rows,
            *valid_rows,
            *valid_rows,
        ],
        airport_list=[airport(1, "Avon")],
        airport_edits=[
            (2, datetime(2026, 9, 1), False, *airport(2, "Béla")),
            (3, datetime(2026, 9, 1), False, *airport(1, "Corr")),
        ],
        monthly_releases=[
            make_release_notice(1, "2026-08-01", revision),
            make_release_notice(1, "2026-08-01", revision),
            make_release_notice(2, "2026-08-01", withdrawn, withdrawn=True),
            make_release_notice(
                3, "2026-08-01", make_monthly_total("Feb-24", "Corr", "6")
            ),
            make_release_notice(
                4, "2026-08-01", make_monthly_total("Jan-24", "Béla", "7")
            ),
        ],
    )
    changes_df, plans = run_job(large, "maintain_star", data_dir, out_dir)
    assert_matches_reference_sql(changes_df, "maintain_star", data_dir)
    assert collect_sorted_rows(
        Warehouse(large, out_dir).read(INVALID_PERIODS.name)
    ) == sort_rows([*quarantined_rows, revision])
    # Two scans for the initial build, one for each of the four batches, and two for the reload.
    assert count_scans(plans, "stg_monthly") == 8


def test_repair_scans_each_staging_table_four_times(large, tables, out_dir):
    # These rows intentionally contain misspellings, duplicates and blanks.
    conflicting_rows = [
        figure(None, None, None, value, unit_id=None) for value in ("1", "1", "2", None)
    ]
    data_dir = tables(
        stg_annual=[
            make_annual_total(2024, "AVON", "1,000"),
            make_annual_total(2024, "", ""),
        ],
        stg_monthly=[
            *conflicting_rows,
            make_monthly_total("Jan-24", "Avon", "3"),
            *[make_monthly_total("2024-01", "avon", "3")] * 2,
        ],
        stg_airline=[(None,) * 7] * 2,
        airport_list=[airport(1, "Avon")],
    )
    clean_df, plans = run_job(large, "repair_staging", data_dir, out_dir)
    assert collect_sorted_rows(clean_df.drop("unit_id", "metric")) == [
        ("airline", None, None, None, False, 2, 0),
        ("annual", "2024", "", None, False, 1, 0),
        ("annual", "2024", "Avon", 1000, False, 1, 1),
        ("monthly", None, None, None, True, 4, 0),
        ("monthly", "Jan-24", "Avon", 3, False, 3, 2),
    ]
    quarantine_df = Warehouse(large, out_dir).read(repair.QUARANTINE_TABLE)
    assert collect_sorted_rows(quarantine_df) == sort_rows(
        ("monthly", *row) for row in conflicting_rows
    )
    assert [count_scans(plans, table.name) for table in STAGING.values()] == [4, 4, 4]


@pytest.mark.parametrize("copies", [0, 1, 2])
def test_repair_overwrites_clean_table_for_empty_unique_or_duplicate_input(
    spark, tables, out_dir, copies
):
    Warehouse(spark, out_dir).replace(repair.CLEAN_TABLE, spark.range(1))
    clean_df = JOBS["repair_staging"](
        spark,
        tables(stg_monthly=[make_monthly_total("Jan-24", "Avon", "1")] * copies),
        out_dir,
    )
    assert clean_df.columns == [
        *repair.CLEAN_CELL_KEY,
        "value_num",
        "is_conflict",
        "source_rows",
        "respelt_rows",
    ]
    assert collect_sorted_rows(clean_df, "source_rows") == (
        [(copies,)] if copies else []
    )


def test_first_incremental_load_scans_staging_three_times_and_releases_twice(
    large, tables, out_dir
):
    # Some period and geo values are intentionally invalid or missing.
    quarantined_rows = [
        make_monthly_total(period, "Avon", "1") for period in (None, None, "")
    ]
    staging_rows = [
        make_monthly_total("Feb-19", geo, "2") for geo in ("Avon", "Béla", None)
    ]
    data_dir = tables(
        stg_monthly=[*quarantined_rows, *staging_rows, *staging_rows],
        airport_list=[airport(1, "Avon"), airport(2, "Béla")],
        monthly_releases=[
            make_release_notice(1, "2026-08-01", staging_rows[0], withdrawn=True),
            *[
                make_release_notice(
                    2, "2026-08-01", make_monthly_total("Feb-19", "Béla", "3")
                )
            ]
            * 2,
            make_release_notice(3, "2026-08-01", make_monthly_total(None, None, "4")),
        ],
    )
    changes_df, plans = run_job(large, "incremental_monthly_fact", data_dir, out_dir)
    assert collect_sorted_rows(
        changes_df, "airport_id", "change_kind", "total_pax"
    ) == [(1, "deleted", None), (2, "updated", 3)]
    warehouse = Warehouse(large, out_dir)
    assert collect_sorted_rows(warehouse.read(DIM_DATE.name), "date_key") == [
        (201901,),
        (201902,),
    ]
    assert collect_sorted_rows(warehouse.read(INVALID_PERIODS.name)) == sort_rows(
        quarantined_rows
    )
    assert (
        count_scans(plans, "stg_monthly"),
        count_scans(plans, "monthly_releases"),
    ) == (3, 2)

"""Test Spark's physical plans for tables too large to broadcast."""

import re

import pytest

from climbout.catalog import get_all_jobs
from climbout.model import ANNUAL
from climbout.operators import skew
from climbout.plans.quality.suite import build_quality_report
from climbout.plans.star.model import Star
from climbout.schemas import FACTS
from tests.support import assert_matches_reference_sql, get_physical_plan

JOBS = get_all_jobs()


def find_table_scans(plan, table):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"{table}.parquet" in line
    ]


def get_shuffle_keys(plan):
    """Return the partition keys of each hash shuffle, in reverse execution order."""
    matches = re.findall(r"- Exchange hashpartitioning\((.*?), \d+\), [A-Z]", plan)
    return [re.sub(r"#\d+L?", "", keys) for keys in matches]


def capture_executed_plans(session, action):
    """Run ``action`` and return the final physical plan of each Spark SQL execution it triggers."""
    store = session._jsparkSession.sharedState().statusStore()

    def list_executions():
        session.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return store.executionsList()

    session.range(1).collect()
    first_id = list_executions().last().executionId() + 1
    action()
    executions = (
        store.execution(execution_id)
        for execution_id in range(first_id, list_executions().last().executionId() + 1)
    )
    return [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]


@pytest.mark.parametrize(
    ("name", "table", "passes"),
    [
        ("refresh_star", "stg_monthly", 2),
        ("check_repeated_cells", "stg_monthly", 2),
        ("stage_source_files", "source_files", 1),
        ("dq_source_files", "source_files", 1),
    ],
)
def test_core_jobs_scan_input_expected_number_of_times(
    large, small_dir, name, table, passes
):
    plans = capture_executed_plans(
        large, lambda: JOBS[name](large, small_dir).collect()
    )
    assert sum(f"{table}.parquet" in plan for plan in plans) == passes


def test_quality_report_scans_each_stored_fact_table_once(large, small_dir, out_dir):
    JOBS["refresh_star"](large, small_dir, out_dir)
    plan = get_physical_plan(
        build_quality_report(
            Star(large, out_dir), Star(large, small_dir).staging(ANNUAL)
        )
    )
    for table in FACTS.values():
        assert (
            sum(
                "FileScan" in line and f"/{table.name}/" in line
                for line in plan.splitlines()
            )
            == 1
        )


def test_staging_is_aggregated_before_airport_join(large, small_dir):
    plan = get_physical_plan(Star(large, small_dir).monthly)
    assert get_shuffle_keys(plan) == ["geo", "geo", "geo, date_key"]
    assert plan.index("SortMergeJoin") < plan.index("partial_sum")
    assert plan.count("BroadcastExchange") == plan.count("Range (0, 1200") == 1
    (scan,) = find_table_scans(plan, "stg_monthly")
    assert "struct<ref_date:string,geo:string,metric:string,raw_value:string>" in scan


@pytest.mark.parametrize(
    ("name", "table", "pushed"),
    [
        (
            "recovery_system",
            "stg_annual",
            "In(ref_date, [2019,2020,2021,2022,2023,2024])",
        ),
        ("revenue_recovery", "stg_airline", "EqualTo(geo,Canada)"),
        ("crash_and_comeback", "stg_monthly", "EqualTo(metric,Total passengers)"),
    ],
)
def test_filters_are_pushed_down_to_parquet_scan(large, small_dir, name, table, pushed):
    (scan,) = find_table_scans(get_physical_plan(JOBS[name](large, small_dir)), table)
    assert pushed in scan.split("PushedFilters")[1]


def test_hot_path_codegen_stays_below_jit_method_size_limit(spark, small_dir, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    star = Star(session, small_dir)
    for df in (
        star.delivery_lines(),
        JOBS["star_join_monthly"](session, small_dir),
        star.airline,
    ):
        df.explain("codegen")
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
        assert max(map(int, method_sizes)) < 8_000


def test_key_checks_prune_raw_value_column(large, small_dir):
    plan = get_physical_plan(JOBS["dq_missing_airport_months"](large, small_dir))
    assert "raw_value" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "ytd_recovery",
        "rolling_recovery",
        "crash_and_comeback",
        "recovery_trend",
        "seasonal_profile",
    ],
)
def test_time_series_measures_add_one_shuffle_to_fact_plan(large, small_dir, name):
    keys = get_shuffle_keys(get_physical_plan(JOBS[name](large, small_dir)))
    assert keys == ["airport_id", "geo", "geo", "geo, date_key"]


@pytest.mark.parametrize("name", ["largest_airports", "leaders_and_laggards"])
def test_top_k_applies_partial_limit_before_shuffle(large, small_dir, name):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_physical_plan(JOBS[name](large, small_dir))
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("route_mix", "stg_annual"),
        ("largest_airports", "stg_monthly"),
        ("slice_star", "stg_monthly"),
        ("recovery_by_vintage", "stg_monthly"),
    ],
)
def test_shuffle_joins_match_reference_and_scan_staging_once(
    large, messy_dir, name, table
):
    actual_df = JOBS[name](large, messy_dir)
    assert_matches_reference_sql(actual_df, name, messy_dir)
    assert len(find_table_scans(get_physical_plan(actual_df), table)) == 1


@pytest.mark.parametrize(
    "name",
    [
        "refresh_star",
        "check_repeated_cells",
        "slice_star",
        "merge_monthly_releases",
        "incremental_monthly_fact",
        "recovery_by_vintage",
        "stream_monthly_recovery",
    ],
)
def test_results_match_reference_when_all_duplicate_keys_are_salted(
    large, messy_dir, monkeypatch, name
):
    original_hot_keys = skew._hot_keys
    monkeypatch.setattr(
        skew,
        "_hot_keys",
        lambda df, keys, _: original_hot_keys(df, keys, rows_per_shard=1),
    )
    assert_matches_reference_sql(JOBS[name](large, messy_dir), name, messy_dir)

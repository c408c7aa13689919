"""Check that operations on a few rows do not shuffle or sort large tables. All test data is synthetic."""

from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from climbout.model import ANNUAL, MONTHLY
from climbout.operators import skew
from climbout.operators.constraints import are_unique_and_non_null
from climbout.operators.frames import revise
from climbout.plans.releases import incremental, notices
from climbout.plans.releases.maintenance import summarize_star_changes
from climbout.plans.star import facts
from climbout.schemas import FACTS, MONTHLY_RELEASES
from climbout.sources.tables import Tables
from climbout.sources.warehouse import Warehouse
from tests.support import (
    airport,
    assert_matches_reference_sql,
    make_monthly_total,
    make_release_notice,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.test_plans import JOBS, capture_executed_plans

STAGING_ROWS = [
    make_monthly_total("Jan-24", f"Place {number}", "1") for number in range(2_000)
]
REVISION = make_release_notice(
    1, "2026-08-01", make_monthly_total("Jan-24", "Place 7", "5")
)


def count_shuffled_rows(df):
    """Execute the DataFrame and return the total number of shuffle records written."""

    def count_records(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_records(node.plan())
        records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return records + sum(
            count_records(node.children().apply(index))
            for index in range(node.children().size())
        )

    df.collect()
    return count_records(df._jdf.queryExecution().executedPlan())


def test_bloom_filter_handles_many_keys_per_slot(spark, monkeypatch):
    monkeypatch.setattr(skew, "FILTER_SLOTS", 64)
    keys_df = spark.range(0, 20_000, 20)
    filtered_rows = collect_sorted_rows(
        skew.apply_bloom_filter(spark.range(20_000), keys_df, ["id"])
    )
    assert (
        set(filtered_rows) >= set(collect_sorted_rows(keys_df))
        and len(filtered_rows) < 1_200
    )


def test_revise_with_anti_join_shuffles_only_affected_rows(large):
    changes_df = large.range(3)
    revised_df = revise(
        large.range(2_000),
        changes_df,
        ["id"],
        lambda df: df.join(changes_df, "id", "left_anti"),
        "id",
    )
    assert count_shuffled_rows(revised_df) < 50
    assert collect_sorted_rows(revised_df) == [(number,) for number in range(3, 2_000)]


def test_applying_stored_releases_shuffles_only_revised_rows(large, tables, out_dir):
    inputs = Tables(
        large, tables(stg_monthly=STAGING_ROWS, monthly_releases=[REVISION])
    )
    warehouse = Warehouse(large, out_dir)
    warehouse.publish(
        notices.write_notices(warehouse, inputs.read(MONTHLY_RELEASES), [202401])
    )
    merged_df = notices.with_releases(inputs.staging(MONTHLY), warehouse)
    assert count_shuffled_rows(merged_df) < 50
    assert collect_sorted_rows(merged_df, "raw_value") == [("1",)] * 1_999 + [("5",)]


@pytest.mark.parametrize(
    ("ids", "expected"),
    [
        ([0, 63, 64, -1, -64, -65, 2**63 - 1, -(2**63)], True),
        ([63, 62, 63], False),
        ([-1, -1, -1], False),
        ([1, None], False),
    ],
)
def test_bitmap_uniqueness_check_is_exact(spark, ids, expected):
    df = spark.createDataFrame(
        [(group, value) for group in "ab" for value in ids], "kind string, id bigint"
    )
    assert are_unique_and_non_null(df, [["kind", "id"]]) is expected


@pytest.mark.parametrize("lookup_bytes", [0, facts.LOOKUP_BYTES])
@pytest.mark.parametrize("source", [ANNUAL, MONTHLY], ids=["annual", "monthly"])
def test_fact_is_identical_with_broadcast_or_sort_merge_join(
    large, messy_dir, monkeypatch, source, lookup_bytes
):
    monkeypatch.setattr(facts, "LOOKUP_BYTES", lookup_bytes)
    inputs = Tables(large, messy_dir)
    fact_df = facts.build_fact(source, inputs.staging(source), inputs.airports)
    assert ("SortMergeJoin" in get_physical_plan(fact_df)) == (lookup_bytes == 0)
    assert_matches_reference_sql(fact_df, FACTS[source].name, messy_dir)


def test_duplicate_and_null_ids_do_not_count_as_unique(spark, tables, out_dir):
    staging_rows = [
        make_monthly_total(f"{month}-24", "Avon", "1")
        for month in ("Jan", "Feb", "Mar", "Apr")
    ]
    JOBS["refresh_star"](
        spark,
        tables(stg_monthly=staging_rows, airport_list=[airport(1, "Avon")]),
        out_dir,
    )
    before = Warehouse(spark, out_dir)
    after = Warehouse(spark, out_dir)
    name = FACTS[MONTHLY].name
    after.replace(
        name,
        before.read(name).withColumn("fact_id", F.expr("NULLIF(LEAST(fact_id, 3), 1)")),
    )
    assert collect_sorted_rows(summarize_star_changes(before, after)) == [
        (name, 1, 2024, 0, 0, 0, 4, 1, 4)
    ]


@pytest.fixture
def written(monkeypatch):
    """Return a function that lists the DataFrames written to a table, in write order."""
    writes = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, path, **options):
        writes.append((path, writer._df))
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return lambda table: [df for path, df in writes if f"/{table}/" in path]


def test_initial_merge_writes_and_revises_staging_without_full_shuffle(
    large, tables, written
):
    merged_df = JOBS["merge_monthly_releases"](
        large, tables(stg_monthly=STAGING_ROWS, monthly_releases=[REVISION])
    )
    initial_df, revised_df = written(notices.TARGET_TABLE)
    assert count_shuffled_rows(initial_df) == 0 and count_shuffled_rows(revised_df) < 50
    assert collect_sorted_rows(merged_df, "raw_value") == [("1",)] * 1_999 + [("5",)]


def test_vintages_shuffle_each_geo_and_month_at_most_three_times(large, tables):
    data_dir = tables(
        stg_monthly=STAGING_ROWS,
        monthly_releases=[REVISION],
        airport_list=[airport(1, "Place 7")],
    )
    vintages_df = JOBS["recovery_by_vintage"](large, data_dir)
    assert count_shuffled_rows(vintages_df) < 3 * len(STAGING_ROWS) + 50
    assert collect_sorted_rows(vintages_df) == [(202608, 202401, 5, None, None)]


def test_repair_shuffles_only_rows_with_duplicate_keys(large, tables, written):
    clean_df = JOBS["repair_staging"](
        large,
        tables(
            stg_monthly=[*STAGING_ROWS, make_monthly_total("2024-01", "Place 7", "2")]
        ),
    )
    (written_df,) = written("clean_staging")
    assert count_shuffled_rows(written_df) < 50
    assert collect_sorted_rows(
        clean_df, "is_conflict", "source_rows", "respelt_rows"
    ) == [(False, 1, 0)] * 1_999 + [(True, 2, 1)]


def test_backfill_splits_rows_into_batches_without_sorting(spark, tables):
    session = spark.newSession()
    data_dir = tables(stg_monthly=STAGING_ROWS[:3])
    plans = capture_executed_plans(
        session, lambda: JOBS["stream_monthly_recovery"](session, data_dir)
    )
    (landing_plan,) = [plan for plan in plans if "/landing-" in plan]
    assert "Sort" not in landing_plan


def test_batch_is_compared_only_with_affected_facts(large, tables):
    airports_df = Tables(large, tables(airport_list=[airport(7, "Avon")])).airports
    existing_df = large.range(2_000).selectExpr(
        "id AS airport_id", "202401 AS date_key"
    )
    sums_df = large.range(1).selectExpr(
        "'Avon' AS geo", "202401 AS date_key", "id + 1 AS rows_left"
    )
    changes_df = incremental.compute_fact_changes(
        existing_df.withColumns(dict.fromkeys(MONTHLY.metrics, F.col("airport_id"))),
        sums_df.withColumns(dict.fromkeys(MONTHLY.metrics, F.lit(Decimal("9.5")))),
        airports_df,
    )
    assert count_shuffled_rows(changes_df) < 50
    assert collect_sorted_rows(changes_df) == [(7, 202401, "updated", 7, *[9] * 6)]

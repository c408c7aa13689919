"""Tests for incremental loads and reruns against an existing warehouse."""

from datetime import datetime

import pytest

from climbout.model import MONTHLY
from climbout.plans.quality.jobs import dq_report
from climbout.plans.releases import jobs
from climbout.plans.releases.maintenance import StarMaintainer
from climbout.plans.staging.jobs import stage_source_files
from climbout.plans.star import jobs as star
from climbout.schemas import (
    AIRPORT_EDITS,
    AIRPORT_LIST,
    STAGING_COLUMNS,
    STAR,
    INVALID_PERIODS,
)
from climbout.sources.tables import Tables
from climbout.sources.warehouse import Warehouse
from tests.support import (
    airport,
    assert_matches_reference_sql,
    get_reference_rows,
    make_monthly_total,
    make_release_notice,
    get_physical_plan,
    read_table,
    collect_sorted_rows,
    write_table,
)

FACT_TABLE = "fact_airport_monthly"
AVON = [airport(1, "Avon")]


def make_airport_edit(edit_id, day, row, removed=False):
    return (edit_id, datetime(2026, 9, day), removed, *row)


def stored(spark, out_dir, name, *columns):
    return collect_sorted_rows(Warehouse(spark, out_dir).read(name), *columns)


@pytest.mark.parametrize("units", [(1, 2), (2, 1)])
def test_later_batch_preserves_earlier_revisions(spark, tables, out_dir, units):
    staging_rows = [
        make_monthly_total("Jan-24", "Avon", "10", unit_id=unit) for unit in units
    ]
    for unit in units:
        revision = make_release_notice(
            unit,
            "2026-08-01",
            make_monthly_total("Jan-24", "Avon", f"{unit}00", unit_id=unit),
        )
        data_dir = tables(
            stg_monthly=staging_rows, airport_list=AVON, monthly_releases=[revision]
        )
        jobs.incremental_monthly_fact(spark, data_dir, out_dir)
    assert stored(spark, out_dir, FACT_TABLE, "fact_id", "total_pax") == [(1, 300)]
    assert collect_sorted_rows(
        star.fact_airport_monthly(spark, data_dir, out_dir), "total_pax"
    ) == [(300,)]
    assert collect_sorted_rows(
        jobs.merge_monthly_releases(spark, data_dir, out_dir), "raw_value"
    ) == [("100",), ("200",)]


def test_batch_reads_staging_only_for_affected_months(large, tables, out_dir):
    data_dir = tables(
        stg_monthly=[
            make_monthly_total(month, "Avon", "1")
            for month in ("Jan-24", "Feb-24", "bad")
        ]
    )

    def read_january_staging():
        return StarMaintainer(
            Tables(large, data_dir), Warehouse(large, out_dir)
        ).staging(MONTHLY, [202401])

    assert "EqualTo(ref_date,Jan-24)" in get_physical_plan(read_january_staging())
    jobs.merge_monthly_releases(large, data_dir, out_dir)
    assert {path.split("/")[-2] for path in read_january_staging().inputFiles()} == {
        "part=202401"
    }


def test_date_dimension_shrinks_when_last_month_is_withdrawn(spark, tables, out_dir):
    staging_rows = [
        make_monthly_total(month, "Avon", "1") for month in ("Feb-19", "May-19")
    ]
    releases = [make_release_notice(1, "2026-08-01", staging_rows[1], withdrawn=True)]
    jobs.incremental_monthly_fact(
        spark, tables(stg_monthly=staging_rows, monthly_releases=releases), out_dir
    )
    assert stored(spark, out_dir, "dim_date", "date_key") == [(201901,), (201902,)]


def test_merge_into_staged_files_returns_only_staging_columns(spark, tables, out_dir):
    text = "REF_DATE,GEO,Screened traffic,VALUE,STATUS,SCALAR_FACTOR\nJan-24,Avon,Total passengers,1,,units"
    revised_row = make_monthly_total("Jan-24", "Avon", "2", unit_id=None)
    data_dir = tables(
        source_files=[(1, "monthly", "a.csv", text)],
        monthly_releases=[make_release_notice(5, "2026-08-01", revised_row)],
    )
    stage_source_files(spark, data_dir, out_dir)
    merged_df = jobs.merge_monthly_releases(spark, data_dir, out_dir)
    assert (merged_df.columns, collect_sorted_rows(merged_df)) == (
        [*STAGING_COLUMNS, "notice_id"],
        [(*revised_row, 5)],
    )


@pytest.mark.parametrize("step", [1, -1])
def test_edit_batches_in_any_order_match_single_run(spark, tables, out_dir, step):
    airports = [airport(1, "Avon"), airport(2, "Béla")]
    batches = [
        [
            make_airport_edit(1, 1, airport(1, "Renamed")),
            make_airport_edit(2, 2, airport(2, None), removed=True),
        ],
        [
            make_airport_edit(3, 2, airport(1, "Incomplete", city=None)),
            make_airport_edit(4, 1, airport(2, "Older")),
        ],
    ]
    for batch in batches[::step]:
        merged_df = jobs.merge_airport_edits(
            spark, tables(airport_list=airports, airport_edits=batch), out_dir
        )
    assert collect_sorted_rows(merged_df) == [(*airports[0], None)]
    assert stored(spark, out_dir, "dim_airport") == airports[:1]


def test_starter_list_edits_can_be_reverted(spark, out_dir):
    original_airports = collect_sorted_rows(
        star.dim_airport(spark, out_dir, out_dir, starter_list=True)
    )
    for edit in (
        make_airport_edit(1, 1, airport(1, "Renamed")),
        make_airport_edit(2, 2, airport(1, "Incomplete", city=None)),
    ):
        write_table(f"{out_dir}/airport_edits.parquet", AIRPORT_EDITS, [edit])
        jobs.merge_airport_edits(spark, out_dir, out_dir)
    assert stored(spark, out_dir, "dim_airport") == original_airports


def test_in_place_refresh_reads_updated_airport_list(spark, tables):
    data_dir = tables(airport_list=AVON)
    star.refresh_star(spark, data_dir, data_dir)
    write_table(
        f"{data_dir}/airport_list.parquet", AIRPORT_LIST, [*AVON, airport(2, "Béla")]
    )
    star.refresh_star(spark, data_dir, data_dir)
    assert stored(spark, data_dir, "dim_airport", "airport_id") == [(1,), (2,)]


def test_dimension_edits_propagate_to_facts_unless_reset_by_default_refresh(
    spark, tables, out_dir
):
    staging_rows = [
        make_monthly_total("Jan-24", "Avon", "1"),
        make_monthly_total("Jan-24", "Renamed", "2"),
    ]
    data_dir = tables(
        airport_list=AVON,
        stg_monthly=staging_rows,
        airport_edits=[make_airport_edit(1, 1, airport(1, "Renamed"))],
    )
    jobs.merge_airport_edits(spark, data_dir, out_dir)
    star.refresh_star(spark, data_dir, out_dir, keep_changes=True)
    assert stored(spark, out_dir, FACT_TABLE, "total_pax") == [(2,)]
    dq_report(spark, data_dir, out_dir)
    assert stored(spark, out_dir, FACT_TABLE, "total_pax") == [(2,)]
    star.refresh_star(spark, data_dir, out_dir)
    assert stored(spark, out_dir, FACT_TABLE, "total_pax") == [(1,)]
    jobs.merge_airport_edits(spark, data_dir, out_dir)
    jobs.maintain_star(spark, data_dir, out_dir, batches=1, skip_reload=True)
    assert stored(spark, out_dir, FACT_TABLE, "fact_id", "total_pax") == [(1, 2)]


def test_incremental_star_matches_full_rebuild_before_and_after_fact_reloads(
    spark, tables, messy_dir, tmp_path
):
    incremental_dir = str(tmp_path / "kept")
    rebuilt_dir = str(tmp_path / "rebuilt")
    final_dir = tables(
        **{name: read_table(messy_dir, name) for name in ("stg_annual", "stg_airline")},
        stg_monthly=[
            row[:-1] for row in get_reference_rows("merge_monthly_releases", messy_dir)
        ],
        airport_list=[
            row[:-1] for row in get_reference_rows("merge_airport_edits", messy_dir)
        ],
    )
    star.refresh_star(spark, final_dir, rebuilt_dir)

    def assert_matches_rebuild():
        for table in (*STAR, INVALID_PERIODS):
            actual_df, expected_df = (
                Warehouse(spark, path).read(table.name)
                for path in (incremental_dir, rebuilt_dir)
            )
            assert actual_df.dtypes == expected_df.dtypes
            assert collect_sorted_rows(
                actual_df.drop("fact_id")
            ) == collect_sorted_rows(expected_df.drop("fact_id"))

    changes_df = jobs.maintain_star(
        spark, messy_dir, incremental_dir, batches=3, skip_reload=True
    )
    assert_matches_reference_sql(changes_df, "maintain_star", messy_dir)
    assert_matches_rebuild()
    for job in (
        star.fact_airport_annual,
        star.fact_airport_monthly,
        star.fact_airline_monthly,
    ):
        job(spark, messy_dir, incremental_dir)
    assert_matches_rebuild()


@pytest.mark.parametrize("database", [None, "aviation"])
def test_published_tables_reflect_every_refresh(spark, tables, tmp_path, database):
    writer_session = spark.newSession()
    out_dir = str(tmp_path / "my star")
    reader_session = spark.newSession() if database else writer_session

    def write_inputs(*values):
        rows = [
            make_monthly_total(month, "Avon", pax)
            for month, pax in zip(("Jan-23", "Jan-24"), values)
        ]
        return tables(airport_list=AVON, stg_monthly=rows)

    star.publish_star(writer_session, write_inputs(), out_dir, database, as_stored=True)
    for values in (("1", "2"), ("3",)):
        star.refresh_star(writer_session, write_inputs(*values), out_dir)
        actual_df = reader_session.sql(
            f"SELECT total_pax FROM {database + '.' if database else ''}{FACT_TABLE}"
        )
        assert collect_sorted_rows(actual_df) == [(int(value),) for value in values]

from datetime import datetime

import pytest

from climbout.plans.releases import airport_edits, jobs, notices
from climbout.plans.star.jobs import refresh_star
from climbout.sources.warehouse import Warehouse
from tests.support import (
    airport,
    assert_matches_reference_sql,
    get_reference_rows,
    make_monthly_total,
    make_release_notice,
    read_table,
    collect_sorted_rows,
)


@pytest.fixture
def batch_dirs(tables, messy_dir):
    """Split the messy release notices into two overlapping batches, with the later releases first."""
    releases = sorted(read_table(messy_dir, "monthly_releases"), key=lambda row: row[1])
    shared_tables = {
        name: read_table(messy_dir, name) for name in ("stg_monthly", "airport_list")
    }
    midpoint = len(releases) // 2
    batches = [releases[midpoint - 20 :], releases[:midpoint]]
    return [tables(monthly_releases=batch, **shared_tables) for batch in batches]


@pytest.fixture
def merged_dir(tables, messy_dir):
    """Write the messy tables with all release notices already merged into staging."""
    merged_rows = [
        row[:-1] for row in get_reference_rows("merge_monthly_releases", messy_dir)
    ]
    return tables(
        stg_monthly=merged_rows, airport_list=read_table(messy_dir, "airport_list")
    )


def test_merge_handles_late_and_duplicate_notices(
    spark, messy_dir, batch_dirs, out_dir
):
    for data_dir in [*batch_dirs, batch_dirs[1]]:
        merged_df = jobs.merge_monthly_releases(spark, data_dir, out_dir)
    assert_matches_reference_sql(merged_df, "merge_monthly_releases", messy_dir)


def test_merge_rewrites_only_affected_partitions(spark, tables, out_dir):
    staging_rows = [
        make_monthly_total(month, "Avon", "1")
        for month in ("Feb-20", "Jan-19", "Jan-20", "bad")
    ]
    jobs.merge_monthly_releases(spark, tables(stg_monthly=staging_rows), out_dir)
    folders_before = set(Warehouse(spark, out_dir).live_folders())

    revision = make_release_notice(
        1, "2026-08-01", make_monthly_total("Jan-20", "Avon", "2")
    )
    merged_df = jobs.merge_monthly_releases(
        spark, tables(monthly_releases=[revision]), out_dir
    )
    assert collect_sorted_rows(merged_df, "ref_date", "raw_value") == [
        ("Feb-20", "1"),
        ("Jan-19", "1"),
        ("Jan-20", "2"),
        ("bad", "1"),
    ]
    assert len(folders_before - set(Warehouse(spark, out_dir).live_folders())) == 1


def test_merge_interrupted_before_publish_leaves_target_unchanged(
    spark, messy_dir, out_dir, monkeypatch
):
    original_publish = Warehouse.publish

    def fail_on_merge_publish(warehouse, tables, batches=None):
        if set(tables) == {notices.TARGET_TABLE, notices.LEDGER}:
            raise InterruptedError
        original_publish(warehouse, tables, batches)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "publish", fail_on_merge_publish)
        jobs.merge_monthly_releases(spark, messy_dir, out_dir)
    target_df = Warehouse(spark, out_dir).read(notices.TARGET_TABLE)
    assert collect_sorted_rows(target_df, "notice_id") == [(None,)] * len(
        read_table(messy_dir, "stg_monthly")
    )

    merged_df = jobs.merge_monthly_releases(spark, messy_dir, out_dir)
    assert_matches_reference_sql(merged_df, "merge_monthly_releases", messy_dir)


def assert_matches_full_rebuild(warehouse, merged_dir):
    for name in ("fact_airport_monthly", "dim_date"):
        assert_matches_reference_sql(
            warehouse.read(name).drop("fact_id"), name, merged_dir
        )


def test_incremental_load_matches_full_rebuild_and_is_idempotent(
    spark, messy_dir, merged_dir, out_dir
):
    changes_df = jobs.incremental_monthly_fact(spark, messy_dir, out_dir)
    assert {row.change_kind for row in changes_df.collect()} == {
        "inserted",
        "updated",
        "deleted",
    }
    assert jobs.incremental_monthly_fact(spark, messy_dir, out_dir).collect() == []
    assert_matches_full_rebuild(Warehouse(spark, out_dir), merged_dir)


def test_incremental_batches_preserve_surrogate_keys(
    spark, messy_dir, batch_dirs, merged_dir, out_dir
):
    def get_fact_ids():
        fact_df = Warehouse(spark, out_dir).read("fact_airport_monthly")
        return {
            (row.airport_id, row.date_key): row.fact_id for row in fact_df.collect()
        }

    refresh_star(spark, messy_dir, out_dir)
    ids_before = get_fact_ids()
    jobs.merge_monthly_releases(spark, batch_dirs[0], out_dir)
    jobs.incremental_monthly_fact(spark, batch_dirs[0], out_dir)
    assert all(
        ids_before.get(key, fact_id) == fact_id
        for key, fact_id in get_fact_ids().items()
    )

    jobs.incremental_monthly_fact(spark, batch_dirs[1], out_dir)
    assert_matches_full_rebuild(Warehouse(spark, out_dir), merged_dir)
    ids_after = get_fact_ids()
    assert len(set(ids_after.values()) - {None}) == len(ids_after)


def test_merge_uses_only_latest_edit_and_quarantines_it_if_incomplete(
    spark, tables, out_dir
):
    def make_edit(edit_id, day, row, removed=False):
        return (edit_id, datetime(2026, 9, day), removed, *row)

    def make_tombstone(edit_id, day, airport_id):
        return make_edit(edit_id, day, (airport_id, *[None] * 6), removed=True)

    edits = [
        *(
            make_edit(9, 1, airport(1, "Renamed")),
            make_edit(1, 2, airport(1, "Again", city=None)),
        ),
        *(make_edit(2, 1, airport(2, "Renamed")), make_tombstone(3, 1, 2)),
        *(make_tombstone(5, 1, 3), make_edit(4, 2, airport(3, "Back"))),
        *(make_edit(6, 1, airport(4, "New")), make_tombstone(7, 1, 99)),
    ]
    airports = [airport(airport_id, "Old") for airport_id in (1, 2, 3)]
    data_dir = tables(airport_list=airports, airport_edits=edits)
    expected = [(*airports[0], None), (*airport(3, "Back"), 4), (*airport(4, "New"), 6)]
    for _ in range(2):
        assert (
            collect_sorted_rows(jobs.merge_airport_edits(spark, data_dir, out_dir))
            == expected
        )
        quarantined_df = Warehouse(spark, out_dir).read(airport_edits.QUARANTINE_TABLE)
        assert collect_sorted_rows(quarantined_df, "edit_id", "missing") == [
            (1, "city")
        ]

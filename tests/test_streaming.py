from pathlib import Path

import pytest

from climbout.model import MONTHLY
from climbout.plans.staging.loading import QUARANTINE_TABLE
from climbout.schemas import MONTHLY_RELEASES, SOURCE_FILES, STAGING
from climbout.sources.warehouse import Warehouse
from climbout.streaming import jobs, notices, screening
from tests.support import (
    airport,
    assert_matches_reference_sql,
    make_monthly_total,
    make_release_notice,
    read_table,
    collect_sorted_rows,
    write_table,
)

STREAM_SOURCES = {
    "stream_source_files": SOURCE_FILES,
    "stream_monthly_recovery": STAGING[MONTHLY],
    "stream_current_figures": MONTHLY_RELEASES,
    "stream_release_monitor": MONTHLY_RELEASES,
}


@pytest.mark.parametrize("stop", ["before publishing", "after publishing"])
@pytest.mark.parametrize("name", STREAM_SOURCES)
def test_stream_output_is_exactly_once_after_mid_batch_failure(
    spark, tables, messy_dir, tmp_path, out_dir, monkeypatch, name, stop
):
    job = getattr(jobs, name)
    table = STREAM_SOURCES[name]
    input_dir = str(tmp_path / "inbox")
    rows = read_table(messy_dir, table.name)
    original_publish = Warehouse.publish

    def failing_publish(warehouse, *args):
        if stop == "after publishing":
            original_publish(warehouse, *args)
        raise InterruptedError("made-up failure")

    write_table(Path(input_dir, "0.parquet"), table, rows[0::3])
    first_batch_dir = tables(
        **{table.name: rows[0::3]}, airport_list=read_table(messy_dir, "airport_list")
    )
    assert_matches_reference_sql(
        job(spark, messy_dir, out_dir, input_dir), name, first_batch_dir
    )

    write_table(Path(input_dir, "1.parquet"), table, rows[1::3])
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up failure"
    ):
        patch.setattr(Warehouse, "publish", failing_publish)
        job(spark, messy_dir, out_dir, input_dir)

    write_table(Path(input_dir, "2.parquet"), table, rows[2::3])
    assert_matches_reference_sql(
        job(spark, messy_dir, out_dir, input_dir), name, messy_dir
    )


def test_running_stream_ignores_duplicate_and_stale_notices(spark, tmp_path, out_dir):
    def make_notice(notice_id, day, value, **kwargs):
        return make_release_notice(
            notice_id,
            f"2026-08-0{day}",
            make_monthly_total("May-26", None, value),
            **kwargs,
        )

    steps = [
        (make_notice(2, 2, "20"), [(2, "20", 1)]),
        (make_notice(2, 2, "20"), [(2, "20", 1)]),
        (make_notice(1, 3, None, withdrawn=True), []),
        (make_notice(9, 1, "10"), []),
        (make_notice(4, 3, "40"), [(4, "40", 4)]),
    ]
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    query = notices.CURRENT_FIGURES.start(
        Warehouse(spark, out_dir), str(input_dir), every="0 seconds"
    )
    try:
        for index, (row, expected) in enumerate(steps):
            write_table(tmp_path / "next.parquet", MONTHLY_RELEASES, [row])
            (tmp_path / "next.parquet").rename(input_dir / f"{index}.parquet")
            query.processAllAvailable()
            current_df = Warehouse(spark, out_dir).read(notices.FIGURES_TABLE)
            assert (
                collect_sorted_rows(current_df, "notice_id", "raw_value", "notices")
                == expected
            )
    finally:
        query.stop()


def test_stream_sums_fractions_across_batches_and_applies_late_baselines(
    spark, tables, tmp_path, out_dir
):
    data_dir = tables(airport_list=[airport(1, "Avon")])
    input_dir = tmp_path / "inbox"
    common_rows = [
        make_monthly_total("Jan-24", "Avon", "2.5"),
        make_monthly_total("2024-01", "Avon", "9"),
    ]
    for index, rows in enumerate(
        [common_rows, [*common_rows, make_monthly_total("Jan-19", "Avon", "10")]]
    ):
        write_table(input_dir / f"{index}.parquet", STAGING[MONTHLY], rows)
        recovery_df = jobs.stream_monthly_recovery(
            spark, data_dir, out_dir, str(input_dir)
        )
    assert collect_sorted_rows(recovery_df, "date_key", "recovery_pct") == [
        (201901, 100),
        (202401, 50),
    ]
    assert (
        collect_sorted_rows(Warehouse(spark, out_dir).read(screening.QUARANTINE))
        == [common_rows[1]] * 2
    )


def test_backfill_is_idempotent(spark, messy_dir, out_dir):
    jobs.stream_source_files(spark, messy_dir, out_dir)
    quarantined_rows = collect_sorted_rows(
        Warehouse(spark, out_dir).read(QUARANTINE_TABLE)
    )
    rerun_df = jobs.stream_source_files(spark, messy_dir, out_dir)
    assert_matches_reference_sql(rerun_df, "stream_source_files", messy_dir)
    assert (
        quarantined_rows
        and collect_sorted_rows(Warehouse(spark, out_dir).read(QUARANTINE_TABLE))
        == quarantined_rows
    )


def test_stream_resumes_after_table_compaction(spark, messy_dir, tmp_path, out_dir):
    files = read_table(messy_dir, SOURCE_FILES.name)
    input_dir = tmp_path / "inbox"
    write_table(input_dir / "0.parquet", SOURCE_FILES, files[::2])
    jobs.stream_source_files(spark, messy_dir, out_dir, str(input_dir))
    warehouse = Warehouse(spark, out_dir)
    for name in warehouse.table_names:
        warehouse.replace(name, warehouse.read(name))

    write_table(input_dir / "1.parquet", SOURCE_FILES, files[1::2])
    staged_df = jobs.stream_source_files(spark, messy_dir, out_dir, str(input_dir))
    assert_matches_reference_sql(staged_df, "stream_source_files", messy_dir)


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_current_figures", notices.WINNERS_TABLE),
        ("stream_monthly_recovery", screening.SUMS_TABLE),
    ],
)
def test_single_row_batch_rewrites_one_month_partition(
    spark, empty_dir, tmp_path, out_dir, name, table
):
    rows = [
        make_monthly_total(month, "Avon", "1")
        for month in ("Jan-24", "Feb-24", "Mar-24", "Feb-24")
    ]
    if STREAM_SOURCES[name] is MONTHLY_RELEASES:
        rows = [
            make_release_notice(index, "2026-08-01", row, withdrawn=index == 0)
            for index, row in enumerate(rows)
        ]
    partition_dirs = []
    for index, batch in enumerate([rows[:3], rows[3:]]):
        write_table(
            tmp_path / "inbox" / f"{index}.parquet", STREAM_SOURCES[name], batch
        )
        getattr(jobs, name)(spark, empty_dir, out_dir, str(tmp_path / "inbox"))
        partition_dirs.append(
            {
                Path(path).parent
                for path in Warehouse(spark, out_dir).read(table).inputFiles()
            }
        )
    assert [path.name for path in partition_dirs[0] ^ partition_dirs[1]] == [
        "part=202402"
    ] * 2


def test_stream_uses_rocksdb_state_store_in_default_session(spark, messy_dir, out_dir):
    jobs.stream_release_monitor(spark.newSession(), messy_dir, out_dir)
    assert (
        "RocksDBStateStoreProvider"
        in Path(out_dir, "_streams/release_monitor/checkpoint/offsets/0").read_text()
    )

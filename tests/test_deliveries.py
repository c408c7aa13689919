"""Tests for CSV ingestion. All CSV content is synthetic, and much of it is deliberately malformed."""

import gzip
import random

from pyspark.sql import functions as F

from climbout.plans.staging import jobs
from climbout.plans.staging.loading import QUARANTINE_TABLE
from climbout.sources.deliveries import HEADERS, LINES_PER_CHUNK, read_chunks
from climbout.sources.tables import Tables
from climbout.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_reference_sql,
    sort_rows,
    get_physical_plan,
    read_table,
    collect_sorted_rows,
)

BOM = "\N{BYTE ORDER MARK}"
HEADER = "REF_DATE,GEO,Screened traffic,VALUE,STATUS,SCALAR_FACTOR"


def files(*texts, dataset="monthly"):
    return [
        (file_id, dataset, f"{file_id}.csv", text)
        for file_id, text in enumerate(texts, 1)
    ]


def test_columns_are_resolved_by_name_and_raw_values_are_preserved(spark, tables):
    text = (
        f'{BOM}\r\n"VALUE",NOTE,GEO,REF_DATE,SCALAR_FACTOR,STATUS,Screened traffic\r\n'
        ' 12 ,"a,b","Dune, ""Old""",Apr-19,units,"",#Total\r\n\n'
        ",,,,,,"
    )
    staged_df = jobs.stage_source_files(spark, tables(source_files=files(text)))
    assert collect_sorted_rows(staged_df, *HEADERS) == [
        (None,) * 6,
        ("Apr-19", 'Dune, "Old"', "#Total", " 12 ", None, "units"),
    ]


def test_arbitrary_text_round_trips_through_csv(spark, tables):
    rng = random.Random(1)
    tokens = [
        '"',
        '"',
        ",",
        " ",
        "\\",
        "\r",
        "\t",
        "#",
        "a",
        "é",
        "null",
        BOM,
        chr(0),
        chr(0xFFFF),
    ]
    records = [
        tuple(
            "".join(rng.choices(tokens, k=rng.randint(0, 4))) or None for _ in HEADERS
        )
        for _ in range(5_000)
    ]
    records.append(
        ("Apr-19", 'long "name", ' * 20_000, "m" * 100_000, None, None, None)
    )

    def format_field(value):
        needs_quotes = value and any(character in value for character in '",\r')
        text = value or ""
        return (
            '"' + text.replace('"', '""') + '"'
            if needs_quotes or rng.random() < 0.3
            else text
        )

    text = "\n".join(
        [HEADER, *(",".join(map(format_field, record)) for record in records)]
    )
    staged_df = jobs.stage_source_files(spark, tables(source_files=files(text)))
    assert collect_sorted_rows(staged_df, *HEADERS) == sort_rows(records)


def test_rejected_files_and_lines_are_quarantined_with_reason(spark, tables, out_dir):
    lines = ["a,b,c,d,e,f", "a,b,c,d,e", 'a,b"b,c,d,e,f', 'a,"b"b,c,d,e,f']
    source_files = files(
        "\n".join([HEADER, *lines]),
        None,
        f'"{HEADER}\n1',
        "REF_DATE\n1",
        f"{HEADER},GEO",
        HEADER,
    )
    data_dir = tables(source_files=[*source_files, (7, "weekly", "7.csv", HEADER)])
    assert jobs.stage_source_files(spark, data_dir, out_dir).count() == 1
    assert collect_sorted_rows(
        Warehouse(spark, out_dir).read(QUARANTINE_TABLE), "file_id", "reason", "line"
    ) == [
        (1, "broken_quoting", lines[3]),
        (1, "broken_quoting", lines[2]),
        (1, "wrong_field_count", lines[1]),
        (2, "empty_file", None),
        (3, "broken_header", None),
        (4, "missing_column", None),
        (5, "repeated_column", None),
        (7, "unknown_dataset", None),
    ]


def test_restaging_overwrites_all_three_tables(spark, tables, small_dir, out_dir):
    jobs.stage_source_files(spark, small_dir, out_dir)
    staged_df = jobs.stage_source_files(
        spark, tables(source_files=files(f"{HEADER}\n,,,1,,")), out_dir
    )
    assert collect_sorted_rows(staged_df, "dataset", "raw_value") == [("monthly", "1")]


def test_staging_from_directory_matches_staging_from_table(
    spark, tables, messy_dir, tmp_path
):
    source_files = [
        (file_id, dataset, f"{file_id}.csv", text)
        for file_id, dataset, _, text in read_table(messy_dir, "source_files")
        if text and text != BOM
    ]
    source_files.append(
        (-1, "monthly", "header twice + 100% é.csv", f"{HEADER}\n{HEADER}\n")
    )
    for _, dataset, name, text in source_files:
        (tmp_path / "csv" / dataset).mkdir(parents=True, exist_ok=True)
        (tmp_path / "csv" / dataset / name).write_bytes(text.encode())
    data_dir = tables(source_files=source_files)
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "4000")

    def run_staging(session, name, csv_dir):
        staged_df = jobs.stage_source_files(session, data_dir, tmp_path / name, csv_dir)
        rejected_df = Warehouse(session, tmp_path / name).read(QUARANTINE_TABLE)
        return collect_sorted_rows(staged_df.drop("file_id")), collect_sorted_rows(
            rejected_df.drop("file_id")
        )

    assert run_staging(
        small_split_session, "files", str(tmp_path / "csv")
    ) == run_staging(spark, "texts", None)


def test_every_file_in_directory_is_staged_or_quarantined(spark, tmp_path, out_dir):
    csv_bytes = f"{HEADER}\n,,,1,,".encode()
    contents = {
        "a.csv": csv_bytes,
        "b.CSV": csv_bytes,
        "c.csv.gz": gzip.compress(csv_bytes),
        "d.csv": b"",
        "_e.csv": csv_bytes,
    }
    (tmp_path / "csv" / "monthly").mkdir(parents=True)
    for name, content in {
        **contents,
        "f.xlsx": b"PK\x03\x04\xff",
        "../g.csv": csv_bytes,
    }.items():
        (tmp_path / "csv" / "monthly" / name).write_bytes(content)
    staged_df = jobs.stage_source_files(spark, out_dir, out_dir, str(tmp_path / "csv"))
    assert len(set(collect_sorted_rows(staged_df, "file_id"))) == staged_df.count() == 3
    assert collect_sorted_rows(
        Warehouse(spark, out_dir).read(QUARANTINE_TABLE), "file_name", "reason"
    ) == [
        ("_e.csv", "hidden_file"),
        ("d.csv", "empty_file"),
        ("f.xlsx", "missing_column"),
        ("g.csv", "unknown_dataset"),
    ]


def test_only_overflow_chunks_of_large_files_are_shuffled(large, tables):
    texts = [
        "\n".join([HEADER, *[",,,1,,"] * count, "footer"])
        for count in (5, 12 * LINES_PER_CHUNK)
    ]
    data_dir = tables(source_files=files(*texts, texts[1]))
    lines_df = Tables(large, data_dir).delivery_lines()
    assert "Exchange" not in get_physical_plan(lines_df)
    overflow_partitions = (
        read_chunks(lines_df)
        .select("file_id", F.spark_partition_id())
        .distinct()
        .collect()
    )
    assert {row.file_id for row in overflow_partitions} == {2, 3} and len(
        overflow_partitions
    ) > 4
    for job in (jobs.stage_source_files, jobs.dq_source_files):
        assert_matches_reference_sql(job(large, data_dir), job.__name__, data_dir)

import gzip
import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.errors import PythonException

from climbout.llm.warc import (
    ArchiveLayout,
    read_manifest,
    read_warc,
    resolve_revisits,
    write_warc,
)
from tests.llm.corpora import last_if_null, generate_words, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
SMALL_FILES_LAYOUT = ArchiveLayout(file_bytes=8_000, shard_bytes=60_000)


def generate_pages(count=300):
    rng = random.Random(0)
    bodies = [
        " ".join(generate_words(rng, rng.randrange(150))) for _ in range(count // 2)
    ]
    return [
        (i, f"https://example.com/{rng.randrange(99)}", rng.choice(bodies))
        for i in range(-5, count)
    ]


def expected_records(rows):
    original_ids = {}
    for page_id, _, html in sorted(rows, key=lambda row: last_if_null(row[0])):
        payload = (html or "").encode()
        if len(payload) >= 100 and payload in original_ids:
            yield page_id, payload, "revisit", original_ids[payload]
        else:
            original_ids[payload] = page_id
            yield page_id, payload, "response", None


def assert_round_trip(spark, rows, archive_dir):
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, PAGES_SCHEMA), "key", "payload", "shard"
    )
    write_warc(pages, str(archive_dir), SMALL_FILES_LAYOUT)
    records = resolve_revisits(read_warc(spark, str(archive_dir))).collect()
    actual = [
        (row.page_id, bytes(row.payload), row.record_type, row.refers_to)
        for row in records
    ]
    assert Counter(actual) == Counter(expected_records(rows))
    return records


def read_archives(archive_dir):
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz"))
    }


def test_round_trip(large, tmp_path):
    rows = generate_pages()
    records = assert_round_trip(large, rows, tmp_path / "with space")
    assert {(row.page_id, row.url) for row in records} == {row[:2] for row in rows}


def test_edge_case_rows(large, tmp_path):
    # Synthetic text that mimics a WARC record boundary.
    fake_boundary = "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n"
    texts = [None, "", "x" * 99, "é" * 50, fake_boundary * 4, "\x00", "long " * 900_000]
    rows = [
        (page_id, url, text)
        for text in texts
        for page_id, url in ((None, None), (7, "é" + fake_boundary), (3, ""))
    ]
    records = assert_round_trip(large, rows + rows[6:], tmp_path)
    assert {row.url is None for row in records if row.page_id is None} == {True}


def test_heavily_duplicated_rows_are_distributed_across_shards(large, tmp_path):
    rows = generate_pages()
    body = max((html for *_, html in rows), key=len)
    rows += (
        [(-9, "https://example.com/5", body)] * 700
        + [(900, None, body)] * 500
        + [(None, None, None)] * 800
    )
    records = assert_round_trip(large, rows, tmp_path / "a")
    assert len({row.record_id for row in records}) == len(rows)
    shards = (
        read_manifest(large, str(tmp_path / "a"))
        .groupBy("shard")
        .sum("records")
        .collect()
    )
    assert max(count for _, count in shards) < 250

    write_warc(
        large.createDataFrame(rows[::-1], PAGES_SCHEMA).repartition(3),
        str(tmp_path / "b"),
        SMALL_FILES_LAYOUT,
    )
    assert read_archives(tmp_path / "a") == read_archives(tmp_path / "b")


def test_no_pages(spark, tmp_path):
    assert_round_trip(spark, [], tmp_path)


def test_files_are_deterministic_sorted_size_limited_and_in_manifest(spark, tmp_path):
    rows = generate_pages()
    manifest = write_warc(
        spark.createDataFrame(rows, PAGES_SCHEMA),
        str(tmp_path / "a"),
        SMALL_FILES_LAYOUT,
    ).collect()
    write_warc(
        spark.createDataFrame(rows[::-1], PAGES_SCHEMA).repartition(3),
        str(tmp_path / "b"),
        SMALL_FILES_LAYOUT,
    )
    files = read_archives(tmp_path / "a")
    assert files == read_archives(tmp_path / "b")

    manifest_entries = {row.file: (row.bytes, row.sha256) for row in manifest}
    assert manifest_entries == {
        name: (len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    }
    assert max(map(len, files.values())) <= SMALL_FILES_LAYOUT.file_bytes
    assert (
        max(row.shard for row in manifest) > 1 and max(row.part for row in manifest) > 1
    )
    urls = re.findall(
        rb"WARC-Target-URI: (\S+)", gzip.decompress(b"".join(files.values()))
    )
    assert urls == sorted(url.encode() for _, url, _ in rows)


def test_archive_is_committed_only_when_manifest_exists(spark, tmp_path):
    (tmp_path / "pages-00000-00000-0.warc.gz").write_bytes(b"left by a task that died")
    with pytest.raises(FileNotFoundError):
        read_warc(spark, str(tmp_path))
    assert_round_trip(spark, generate_pages(10), tmp_path)
    with pytest.raises(FileExistsError):
        write_warc(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path))


def test_corrupted_payload_fails_digest_check(spark, tmp_path):
    write_warc(
        spark.createDataFrame([(1, "https://example.com/", "intact")], PAGES_SCHEMA),
        str(tmp_path),
    )
    # Deliberately corrupt the payload.
    ((name, data),) = read_archives(tmp_path).items()
    (tmp_path / name).write_bytes(
        gzip.compress(gzip.decompress(data).replace(b"intact", b"broken"))
    )
    with pytest.raises(PythonException, match="does not match its digest"):
        read_warc(spark, str(tmp_path)).collect()

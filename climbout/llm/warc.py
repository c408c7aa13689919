"""Write web pages to sharded WARC archives that are byte-for-byte reproducible.

Records are range-partitioned and sorted by URL. Spark's own range bounds are non-deterministic, so the
bounds are computed from a hash-based sample of the pages. One task writes each range and rolls over to a
new file whenever the compressed size would exceed a limit. If a row has too many duplicates to fit in one
range, they are split into runs, each of which starts a new range.

Each file is written to a temporary path and renamed once complete. The final name includes the file's
digest, so a retried task can only overwrite it with identical bytes. The manifest is committed last, and
readers see only the files it lists.
"""

from __future__ import annotations

import hashlib
import uuid
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from climbout.llm.rows import NULL_ID_SENTINEL, stored
from climbout.llm.warc_records import (
    BLANK_LINE,
    REVISIT_PROFILE,
    CorruptArchiveError,
    decode_records,
    digest,
    encode_record,
    escape_header_url,
    build_http_header,
)
from climbout.operators.skew import skew_safe_lookup_join, spread
from climbout.sources.files import Folder

MANIFEST = "manifest"
MANIFEST_SCHEMA = (
    "file string, shard long, part long, records long, bytes long, sha256 string"
)
RECORD_SCHEMA = "page_id long, url string, record_type string, record_id string, original_id string, payload binary"

MISSING_URL = "urn:climbout:no-url"
SORTED_URL_BYTES = 256
SAMPLES_PER_SHARD = 16
MAX_SHARDS = 20_000
MIN_SHARD_BYTES = 1 << 18
RECORD_OVERHEAD_BYTES = 600
BATCH_BYTES = 1 << 23


@dataclass(frozen=True)
class ArchiveLayout:
    """Sharding, file size and record settings for an archive.

    One shard is created per ``shard_bytes`` of pages, with at least ``min_shards`` if there is enough
    data. A file exceeds ``file_bytes`` only if it contains a single page. Pages have no capture
    timestamp, so every record uses ``date``.
    """

    file_bytes: int = 10**9
    shard_bytes: int = 4 * 10**9
    min_shards: int = 48
    min_revisit_bytes: int = 100
    date: str = "1970-01-01T00:00:00Z"

    def shards(self, total_bytes: int) -> int:
        required_shards = -(-total_bytes // self.shard_bytes)
        return min(
            max(required_shards, min(self.min_shards, total_bytes // MIN_SHARD_BYTES)),
            MAX_SHARDS,
        )


def write_warc(
    pages: DataFrame, folder: str, layout: ArchiveLayout = ArchiveLayout()
) -> DataFrame:
    """Write rows of ``page_id``, ``url`` and ``html`` to an archive in ``folder`` and return the manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated, including across duplicate rows:
    the page with the smallest id is stored and the rest become revisit records. Null html is written as
    an empty payload. Null ids and URLs round-trip as null. Empty input produces an empty manifest.
    Raises ``FileExistsError`` if the folder already has a manifest.
    """
    target = Folder(pages.sparkSession, folder)
    if target.exists(f"{MANIFEST}/_SUCCESS") or target.children(MANIFEST):
        raise FileExistsError(f"{folder} already holds an archive")
    records = _with_record_keys(pages)
    index = stored(
        records.select(
            "key", "identity", "order", "digest", F.length("payload").alias("bytes")
        )
    )
    total_bytes = index.agg(F.sum(_estimated_record_bytes())).first()[0] or 1
    num_shards = layout.shards(total_bytes)
    runs = stored(_plan_duplicate_runs(index, total_bytes / num_shards))
    run_keys = [bytes(row.run_key) for row in runs.collect()]
    bounds = sorted({*_sample_range_bounds(index, total_bytes, num_shards), *run_keys})

    @F.arrow_udf("int")
    def assign_shard(keys: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_right(bounds, key) for key in keys.to_pylist()], pa.int32()
        )

    # Revisit references sort just before their pages, so payloads are shuffled once and never joined.
    records_with_refs = records.drop("order", "digest").unionByName(
        _build_revisit_references(index, layout), allowMissingColumns=True
    )
    records_with_refs = records_with_refs.withColumns(
        {"first_copy": F.lit(0).cast("long"), "copies": F.lit(1).cast("long")}
    )
    if run_keys:
        records_with_refs = _collapse_duplicate_runs(records_with_refs, runs)
    partitioned = records_with_refs.withColumn(
        "shard", assign_shard("key")
    ).repartitionById(len(bounds) + 1, "shard")
    ordered = partitioned.sortWithinPartitions(
        "shard", "key", F.col("original").asc_nulls_last()
    )
    archive_uri = target.uri

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for offset in range(0, len(batch), 64)
            for row in batch[offset : offset + 64].to_pylist()
        )
        for shard, shard_rows in groupby(rows, itemgetter("shard")):
            yield pa.RecordBatch.from_pylist(
                list(
                    _write_shard(
                        archive_uri,
                        shard,
                        _encode_gzip_members(shard_rows, layout),
                        layout,
                    )
                )
            )

    ordered.mapInArrow(write_partition, MANIFEST_SCHEMA).write.mode("append").json(
        target.path(MANIFEST)
    )
    return read_manifest(pages.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of a committed archive, with one row per file."""
    source = Folder(spark, folder)
    if not source.exists(f"{MANIFEST}/_SUCCESS"):
        raise FileNotFoundError(f"{folder} holds no committed archive")
    return spark.read.schema(MANIFEST_SCHEMA).json(
        source.path(MANIFEST), mode="FAILFAST"
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive's page records. Revisits have a null ``payload`` and reference the original's record id."""
    archive_uri = Folder(spark, folder).uri
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            for row in _read_file(archive_uri, entry):
                rows.append(row)
                buffered_bytes += RECORD_OVERHEAD_BYTES + len(row["payload"] or b"")
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return spread(read_manifest(spark, folder), "file").mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Populate each revisit's ``columns`` from its original and add the original's page id as ``refers_to``."""
    is_revisit = F.col("record_type") == "revisit"
    originals = records.where(~is_revisit)
    lookup = originals.select(
        F.col("record_id").alias("original_id"),
        F.col("page_id").alias("refers_to"),
        *columns,
    )
    revisits = (
        records.where(is_revisit).drop(*columns).join(lookup, "original_id", "left")
    )
    return originals.unionByName(revisits, allowMissingColumns=True)


def _with_record_keys(pages: DataFrame) -> DataFrame:
    """Add an ``identity`` hash of each page's id, URL and payload, and a ``key`` that sorts by URL, then id."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    records = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("digest"),
    )
    sort_id = F.coalesce("page_id", F.lit(NULL_ID_SENTINEL))
    identity = F.unhex(F.md5(F.to_json(F.struct("page_id", "url", "digest"))))
    records = records.withColumns({"order": sort_id, "identity": identity})
    url_prefix = F.substring(
        F.coalesce("url", F.lit("")).cast("binary"), 1, SORTED_URL_BYTES
    )
    return records.withColumn(
        "key",
        F.concat(url_prefix, F.lit(b"\0"), _to_sortable_bytes(sort_id), "identity"),
    )


def _to_sortable_bytes(value: Column) -> Column:
    """Encode a long as eight bytes whose lexicographic order matches its numeric order."""
    return F.unhex(F.lpad(F.hex(value.bitwiseXOR(-NULL_ID_SENTINEL - 1)), 16, "0"))


def _estimated_record_bytes() -> Column:
    return F.col("bytes") + RECORD_OVERHEAD_BYTES


def _sample_range_bounds(
    index: DataFrame, total_bytes: int, num_shards: int
) -> set[bytes]:
    """Return boundary keys for ranges of roughly equal size, using a bounded, hash-based sample."""
    sample_size = SAMPLES_PER_SHARD * num_shards
    priority = (
        F.pmod(F.xxhash64("identity"), F.lit(1 << 53))
        / (1 << 53)
        / _estimated_record_bytes()
    )
    sampled = index.select(priority.alias("priority"), "key").where(
        F.col("priority") < 2 * sample_size / total_bytes
    )
    keys = sorted(
        bytes(row.key)
        for row in sampled.distinct()
        .orderBy("priority", "key")
        .limit(sample_size)
        .collect()
    )
    return {
        keys[len(keys) * shard // num_shards] for shard in range(1, num_shards) if keys
    }


def _plan_duplicate_runs(index: DataFrame, shard_bytes: float) -> DataFrame:
    """Split each group of duplicate rows larger than ``shard_bytes`` into runs.

    Each run has a ``run_key`` and covers ``copies`` duplicates starting at ``first_copy``. All but a
    group's last run fill a shard, so there are at most ``2 * MAX_SHARDS`` runs.
    """
    row_count = F.col("rows")
    first_copy = F.col("first_copy")
    key_counts = index.groupBy("key", "bytes").agg(F.count("*").alias("rows"))
    rows_per_shard = F.ceil(shard_bytes / _estimated_record_bytes())
    run_starts = key_counts.where(row_count > rows_per_shard).withColumn(
        "first_copy", F.explode(F.sequence(F.lit(0), row_count - 1, rows_per_shard))
    )
    run_key = F.concat("key", _to_sortable_bytes(first_copy)).alias("run_key")
    return run_starts.select(
        "key",
        run_key,
        first_copy,
        F.least(rows_per_shard, row_count - first_copy).alias("copies"),
    )


def _collapse_duplicate_runs(
    records_with_refs: DataFrame, runs: DataFrame
) -> DataFrame:
    """For each key in ``runs``, collapse duplicate pages and revisit references to one row each per run."""
    runs = F.broadcast(runs)
    deduplicated = (
        records_with_refs.join(runs, "key", "left_semi")
        .drop("first_copy", "copies")
        .distinct()
    )
    run_rows = (
        deduplicated.join(runs, "key").drop("key").withColumnRenamed("run_key", "key")
    )
    return records_with_refs.join(runs, "key", "left_anti").unionByName(run_rows)


def _build_revisit_references(index: DataFrame, layout: ArchiveLayout) -> DataFrame:
    """Map each page with a duplicate payload to the identity of its ``original``, which may be itself."""
    eligible = index.where(F.col("bytes") >= layout.min_revisit_bytes)
    original = F.min(F.struct("order", "identity"))["identity"]
    groups = eligible.groupBy("digest").agg(
        original.alias("original"), F.count("*").alias("pages")
    )
    return skew_safe_lookup_join(
        eligible, groups.where("pages > 1"), ["digest"]
    ).select("key", "original")


def _encode_gzip_members(
    rows: Iterable[dict], layout: ArchiveLayout
) -> Iterator[bytes]:
    """Yield a compressed record for each page in a sorted stream of pages and revisit references."""
    for _, key_rows in groupby(rows, itemgetter("key")):
        original_identity, num_written = None, 0
        for row in key_rows:
            if row["original"] is not None:
                original_identity = row["original"]
                continue
            for copy_idx in range(num_written, num_written + row["copies"]):
                yield _encode_page_record(
                    row, row["first_copy"] + copy_idx, original_identity, layout
                )
            num_written += row["copies"]


def _encode_page_record(
    page: dict, copy_idx: int, original_identity: bytes | None, layout: ArchiveLayout
) -> bytes:
    is_revisit = original_identity is not None and (original_identity, 0) != (
        page["identity"],
        copy_idx,
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page["identity"].hex(), copy_idx),
        "WARC-Date": layout.date,
        "WARC-Target-URI": (
            MISSING_URL if page["url"] is None else escape_header_url(page["url"])
        ),
        "WARC-Page-ID": page["page_id"],
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _make_record_id(original_identity.hex(), 0) if is_revisit else None
        ),
        "WARC-Payload-Digest": digest(page["payload"]),
        "Content-Type": "application/http;msgtype=response",
    }
    return encode_record(
        headers,
        build_http_header(page["payload"]) + (b"" if is_revisit else page["payload"]),
    )


def _make_record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, '/'.join(map(str, parts))).urn}>"


def _write_shard(
    archive_uri: str, shard: int, members: Iterator[bytes], layout: ArchiveLayout
) -> Iterator[dict]:
    """Write gzip members to files, rolling over at the size limit, and yield a manifest row per file."""
    filesystem, root = fs.FileSystem.from_uri(archive_uri)
    filesystem.create_dir(f"{root}/_drafts")
    member, part = next(members, None), 0
    while member is not None:
        headers = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": _make_record_id(digest(member), shard, part),
            "WARC-Date": layout.date,
            "Content-Type": "application/warc-fields",
        }
        warcinfo = encode_record(
            headers, b"software: climbout\r\nformat: WARC File Format 1.1\r\n"
        )
        temp_path = f"{root}/_drafts/{uuid.uuid4().hex}"
        checksum = hashlib.sha256(warcinfo)
        record_count = 0
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            size = stream.write(warcinfo)
            while member is not None and (
                not record_count or size + len(member) <= layout.file_bytes
            ):
                size += stream.write(member)
                checksum.update(member)
                member, record_count = next(members, None), record_count + 1
        sha256 = checksum.hexdigest()
        filename = f"pages-{shard:05d}-{part:05d}-{sha256[:16]}.warc.gz"
        filesystem.move(temp_path, f"{root}/{filename}")
        yield {
            "file": filename,
            "shard": shard,
            "part": part,
            "records": record_count,
            "bytes": size,
            "sha256": sha256,
        }
        part += 1


def _read_file(archive_uri: str, entry: dict) -> Iterator[dict]:
    filesystem, root = fs.FileSystem.from_uri(archive_uri)
    record_count = 0
    with filesystem.open_input_stream(
        f"{root}/{entry['file']}", compression=None, buffer_size=1 << 20
    ) as stream:
        for headers, block in decode_records(stream):
            if headers["WARC-Type"] == "warcinfo":
                continue
            record_count += 1
            yield {
                "page_id": (
                    int(headers["WARC-Page-ID"]) if "WARC-Page-ID" in headers else None
                ),
                "url": (
                    None
                    if headers["WARC-Target-URI"] == MISSING_URL
                    else headers["WARC-Target-URI"]
                ),
                "record_type": headers["WARC-Type"],
                "record_id": headers["WARC-Record-ID"],
                "original_id": headers.get("WARC-Refers-To"),
                "payload": (
                    block.partition(BLANK_LINE)[2]
                    if headers["WARC-Type"] == "response"
                    else None
                ),
            }
    if record_count != entry["records"]:
        raise CorruptArchiveError(
            f"{entry['file']} has {record_count} records, not {entry['records']}"
        )

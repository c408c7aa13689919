"""Helpers for keying documents, materializing intermediate tables and joining results back to documents."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climbout.operators.skew import skew_safe_lookup_join
from climbout.sources.scratch import new_scratch_dir

ROW_KEY_COLUMNS = ["id", "tag"]
NULL_ID_SENTINEL = (1 << 63) - 1

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_CLEANUP_LOCK = threading.Lock()
_cleanup_users: Counter[SparkSession] = Counter()


def row_key(content_columns: Sequence[str] = ("text",)) -> list[Column]:
    """Build the row key: ``id`` (nulls sort last) and ``tag``, a content hash that disambiguates duplicate ids."""
    hash_inputs = [
        part for name in content_columns for part in (F.isnull(name), F.col(name))
    ]
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_SENTINEL)).alias("id"),
        F.xxhash64(F.isnull("doc_id"), *hash_inputs).alias("tag"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the row key and UTF-8 encoded ``text`` of each document."""
    return docs.select(
        *row_key(), F.coalesce("text", F.lit("")).cast("binary").alias("text")
    )


def select_keyed_rows(
    docs: DataFrame, content_columns: Sequence[str] = ("text",)
) -> DataFrame:
    """Select the row key and the full row, nested in a ``doc`` struct to avoid column name collisions."""
    return docs.select(*row_key(content_columns), F.struct("*").alias("doc"))


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``select_keyed_rows(docs)`` with ``results``, which must have at most one row per key."""
    return skew_safe_lookup_join(
        select_keyed_rows(docs), results, ROW_KEY_COLUMNS, "left"
    )


def unpack_doc(rows: DataFrame, **results: Column) -> DataFrame:
    """Flatten ``doc`` into columns. ``results`` replace columns of the same name or are appended."""
    doc = F.col("doc")
    for name, value in results.items():
        doc = doc.withField(name, value)
    return rows.select(doc.alias("doc")).select("doc.*")


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in shared scratch storage so they are computed once and survive executor loss."""
    scratch_dir = new_scratch_dir(rows.sparkSession)
    with _enable_shuffle_cleanup(rows.sparkSession):
        rows.write.parquet(scratch_dir, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_dir)


def bounded_sample(rows: DataFrame, limit: int) -> DataFrame:
    """Return a deterministic sample of at most ``limit`` distinct rows, selected and ordered by hash."""
    row_hash = F.pmod(F.xxhash64(*rows.columns), F.lit(1 << 53))
    candidates = rows.filter(
        row_hash < (1 << 53) * min(2 * limit / max(rows.count(), 1), 1.0)
    )
    return candidates.distinct().orderBy(row_hash).limit(limit)


def split_by_group_size(
    rows: DataFrame, key: str, max_bytes: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into regular and oversized groups, returning None for the latter if there are none.

    A group is oversized if it has multiple rows and more than ``max_bytes`` of ``text``.
    """
    group_sizes = rows.groupBy(key).agg(
        F.sum(F.octet_length("text")).alias("bytes"), F.count("*").alias("rows")
    )
    oversized_keys = stored(
        group_sizes.filter((F.col("bytes") > max_bytes) & (F.col("rows") > 1)).select(
            key
        )
    )
    if oversized_keys.isEmpty():
        return rows, None
    return skew_safe_lookup_join(
        rows, oversized_keys, [key], "left_anti"
    ), skew_safe_lookup_join(rows, oversized_keys, [key], "left_semi")


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete a query's shuffle files on completion instead of waiting for garbage collection.

    An explicit setting on the session is left unchanged.
    """
    with _CLEANUP_LOCK:
        manages_conf = (
            spark in _cleanup_users
            or spark.conf.get(SHUFFLE_CLEANUP_CONF, None) is None
        )
        if manages_conf:
            _cleanup_users[spark] += 1
            spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if manages_conf:
            with _CLEANUP_LOCK:
                _cleanup_users[spark] -= 1
                if not _cleanup_users[spark]:
                    del _cleanup_users[spark]
                    spark.conf.unset(SHUFFLE_CLEANUP_CONF)

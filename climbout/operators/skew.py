"""Join and repartitioning helpers that mitigate data skew from hot keys and high fan-out rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climbout.sources.scratch import materialize, materialize_with_stats
from climbout.sources.warehouse import Warehouse

MAX_SALTED_KEYS = 10_000
SAMPLED_ROWS_PER_SHARD = 100
SHARDS_PER_PARTITION = 2

# Each key sets one bit per 64-bit word of its Bloom filter slot. False positives are about 1% at 30 million keys.
FILTER_SLOTS = 1 << 20
FILTER_WORDS = 5

# The row count column in a table of per-key counts.
KEY_ROW_COUNT = "_key_rows"

# Target rows of a single key per task, for lookup joins and one-to-many joins respectively.
LOOKUP_ROWS_PER_SHARD = 200_000
FAN_OUT_ROWS_PER_SHARD = 1_000


def skew_safe_lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join distinct rows with possibly skewed keys to a lookup with one row per key. Null-safe.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a
    shuffle. A plain join to an aggregate reuses the aggregate's partitioning, so it is never split.
    The null-safe condition forces a new shuffle of the lookup side, which enables the split.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return rows.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def salted_join(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = True,
    spread_by: str | None = None,
    rows_per_shard: int = LOOKUP_ROWS_PER_SHARD,
    census: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting hot keys in ``skewed_df`` that Spark would miss.

    AQE detects skew by compressed input size, which hides duplicate rows and fan-out. Here each hot
    key is split into shards, by a hash of ``spread_by`` or else by input partition, and its rows in
    ``other_df`` are replicated for every shard. The choice of salted keys never affects the result.
    Salting is skipped if Spark will broadcast a side, since there is no shuffle. Pass per-key counts
    as ``census``, with a ``KEY_ROW_COUNT`` column, to avoid the sampling scan.
    """

    def join(left_df: DataFrame, right_df: DataFrame, on: list[str]) -> DataFrame:
        return (
            skew_safe_lookup_join(left_df, right_df, on, how)
            if null_safe
            else left_df.join(right_df, on, how)
        )

    if (how == "inner" and _will_broadcast(skewed_df)) or _will_broadcast(other_df):
        return join(skewed_df, other_df, list(keys))
    hot_keys_df = materialize(
        _hot_keys(skewed_df if census is None else census, keys, rows_per_shard)
    )
    if hot_keys_df.isEmpty():
        return join(skewed_df, other_df, list(keys))

    def with_shard_count(rows: DataFrame) -> DataFrame:
        return rows.withColumn("_key", F.xxhash64(*keys)).join(
            F.broadcast(hot_keys_df), "_key", "left"
        )

    num_shards = F.coalesce("_shards", F.lit(1))
    salt = F.pmod(
        F.xxhash64(spread_by) if spread_by else F.spark_partition_id(), num_shards
    )
    exploded_salt = F.explode(F.sequence(F.lit(0), num_shards - 1))
    salted_df = with_shard_count(skewed_df).select(
        *skewed_df.columns, salt.alias("_salt")
    )
    replicated_df = with_shard_count(other_df).select(
        *other_df.columns, exploded_salt.alias("_salt")
    )
    return join(salted_df, replicated_df, [*keys, "_salt"]).drop("_salt")


def with_bloom_match_flag(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Flag rows whose keys may be in ``wanted``, with no false negatives and no shuffle of ``rows``.

    Only a Bloom filter is broadcast, with at most ``FILTER_SLOTS`` rows regardless of the key count.
    Matching is null-safe.
    """
    key_hash = F.xxhash64(*keys)
    slot = F.col("_hash").bitwiseAND(FILTER_SLOTS - 1)
    bit_masks = {
        f"_word_{word}": F.expr(
            f"shiftleft(1L, CAST(shiftright(_hash, {58 - 6 * word}) & 63 AS INT))"
        )
        for word in range(FILTER_WORDS)
    }
    word_aggs = [F.bit_or(mask).alias(word) for word, mask in bit_masks.items()]
    bloom_df = (
        wanted.select(key_hash.alias("_hash"))
        .groupBy(slot.alias("_slot"))
        .agg(*word_aggs)
    )
    joined_df = rows.withColumn("_hash", key_hash).join(
        F.broadcast(bloom_df), slot == F.col("_slot"), "left"
    )
    all_bits_set = reduce(
        and_, (F.col(word).bitwiseAND(mask) != 0 for word, mask in bit_masks.items())
    )
    return joined_df.withColumn(name, F.coalesce(all_bits_set, F.lit(False))).drop(
        "_hash", "_slot", *bit_masks
    )


def apply_bloom_filter(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows whose keys are in ``wanted``, plus a few false positives."""
    return (
        with_bloom_match_flag(rows, wanted, keys, "_possible")
        .filter("_possible")
        .drop("_possible")
    )


def split_by_bloom_filter(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str], write_others: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches, as in ``apply_bloom_filter``, and definite non-matches.

    The matches are materialized. Otherwise Spark would push a later semi or anti join below the filter
    and shuffle every row. With ``write_others``, the same pass also writes the non-matches, so that
    rows selected from a large table are not computed twice.
    """
    flagged_df = with_bloom_match_flag(rows, wanted, keys, "_possible")
    if not write_others:
        return materialize_with_stats(
            flagged_df.filter("_possible").drop("_possible")
        ), flagged_df.filter("NOT _possible").drop("_possible")
    scratch = Warehouse(rows.sparkSession)
    files = scratch.write("split", flagged_df, F.col("_possible"), gather=False)
    candidates_df, unmatched_df = (
        scratch.load(files.holding([flag])).drop("_possible")
        for flag in ("true", "false")
    )
    return candidates_df, unmatched_df


def spread(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition across all shuffle partitions, so AQE cannot coalesce small but expensive ones."""
    return rows.repartition(_shuffle_partitions(rows), *partition_cols)


def _shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _will_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def _hot_keys(rows: DataFrame, keys: Sequence[str], rows_per_shard: int) -> DataFrame:
    """Return the hash and shard count of the most frequent keys, from per-key counts or a sample."""
    if KEY_ROW_COUNT not in rows.columns:
        fraction = min(SAMPLED_ROWS_PER_SHARD / rows_per_shard, 1.0)
        rows = (
            rows.select(*keys)
            .sample(fraction, seed=0)
            .withColumn(KEY_ROW_COUNT, F.lit(1 / fraction))
        )
    required_shards = F.ceil(F.sum(KEY_ROW_COUNT) / rows_per_shard)
    max_shards = F.lit(SHARDS_PER_PARTITION * _shuffle_partitions(rows))
    return (
        rows.groupBy(F.xxhash64(*keys).alias("_key"))
        .agg(F.least(required_shards, max_shards).alias("_shards"))
        .filter(F.col("_shards") > 1)
        .orderBy(F.desc("_shards"))
        .limit(MAX_SALTED_KEYS)
    )

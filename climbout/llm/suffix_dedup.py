"""Exact substring deduplication using a depth-limited radix sort of suffixes.

A window is the first ``min_bytes`` of a suffix. Suffixes are sorted with an MSD radix sort that stops
at that depth, so the suffixes still tied at the end are exactly the duplicate windows.

One row per suffix would shuffle hundreds of times the corpus size. Instead, each window is bucketed by
its anchor (minimizer), the substring with the smallest hash. Equal windows share an anchor, and so do
most adjacent windows, which are shuffled together as one piece of text. Single-entry buckets are pruned
before any text is shuffled. Oversized buckets are split recursively using longer anchors, up to the
whole window. Anchors only determine partitioning; equality is checked on the actual bytes.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climbout.llm.arrays import (
    mark_run_starts,
    mix64,
    counts_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
    rolling_hash,
    rolling_min,
)
from climbout.llm.batches import Columns, map_groups, map_texts
from climbout.llm.rows import (
    ROW_KEY_COLUMNS,
    select_keyed_texts,
    split_by_group_size,
    stored,
    unpack_doc,
)
from climbout.llm.spans import slice_between_spans, merge_spans, with_merged_spans
from climbout.llm.texts import Texts
from climbout.operators.skew import skew_safe_lookup_join

DIGIT_BYTES = 8
REFINEMENT_FACTOR = 8
WINDOWS_PER_STEP = 1 << 16
POSITION_MASK = np.uint64((1 << 24) - 1)
BYTE_HASHES = mix64(np.arange(1, 257))


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 400, bucket_bytes: int = 1 << 18
) -> DataFrame:
    """Remove duplicate substrings, adding ``removed_spans`` (UTF-8 byte offsets) and ``kept_bytes``.

    A byte is removed if it is in a substring of ``min_bytes`` that also occurs at another position, in
    the same document or any other. All occurrences are removed, so duplicate rows lose all their text
    unless it is shorter than ``min_bytes``. Null and empty texts produce no bytes and no spans. The
    output is binary because a span boundary may split a character. ``bucket_bytes`` limits the size of
    a group sorted by one task and does not affect the result.
    """
    if not 0 < min_bytes <= POSITION_MASK // 2:
        raise ValueError(f"min_bytes is out of range: {min_bytes}")
    texts = select_keyed_texts(docs).withColumn("copies", F.lit(1).cast("long"))
    spans = _find_repeated_spans(
        texts, min_bytes, min_bytes - min_bytes // 4, bucket_bytes
    )

    def remove_spans(data: Column) -> Column:
        # array_join only accepts strings; the casts do not change the underlying bytes.
        parts = slice_between_spans(
            F.col("spans"),
            F.length(data),
            lambda pos, size: data.substr(pos, size).cast("string"),
        )
        return F.array_join(parts, "").cast("binary")

    kept_bytes = _bind_once(
        F.coalesce("doc.text", F.lit("")).cast("binary"), remove_spans
    )
    return unpack_doc(
        with_merged_spans(docs, spans),
        removed_spans=F.col("spans"),
        kept_bytes=kept_bytes,
    )


def _find_repeated_spans(
    texts: DataFrame, depth: int, choices: int, bucket_bytes: int
) -> DataFrame:
    """Return the spans covered by duplicate windows, counting each text ``copies`` times.

    ``choices`` is the number of candidate anchor positions in a window.
    """
    pieces = stored(
        _find_shared_pieces(texts, depth, choices).withColumn(
            "piece", F.xxhash64("text")
        )
    )
    distinct_pieces = stored(
        pieces.groupBy("bucket", "piece", "text").agg(F.sum("copies").alias("copies"))
    )
    regular, oversized = (
        split_by_group_size(distinct_pieces, "bucket", bucket_bytes)
        if choices > 1
        else (distinct_pieces, None)
    )

    schema = "bucket long, piece long, first int, last int"
    piece_spans = map_groups(
        regular, "bucket", partial(_find_repeats_in_buckets, depth=depth), schema
    )
    if oversized is not None:
        rekeyed = oversized.withColumnsRenamed({"bucket": "id", "piece": "tag"})
        refined_spans = _find_repeated_spans(
            rekeyed, depth, -(-choices // REFINEMENT_FACTOR), bucket_bytes
        )
        piece_spans = piece_spans.union(
            merge_spans(refined_spans).select(*ROW_KEY_COLUMNS, F.inline("spans"))
        )

    joined = pieces.drop("text").join(piece_spans, ["bucket", "piece"])
    start, end = (F.col("start") + F.col(name) for name in ("first", "last"))
    return stored(
        joined.select(*ROW_KEY_COLUMNS, start.alias("start"), end.alias("end"))
    )


def _find_shared_pieces(texts: DataFrame, depth: int, choices: int) -> DataFrame:
    """Return the pieces of text whose anchor was selected at more than one position."""
    schema = "id long, tag long, start int, length int, bucket long, places long"
    runs = stored(
        map_texts(
            texts, partial(_find_anchor_runs, depth=depth, choices=choices), schema
        )
    )
    shared_buckets = (
        runs.groupBy("bucket")
        .agg(F.sum("places").alias("places"))
        .filter("places > 1")
        .select("bucket")
    )
    candidate_runs = stored(
        skew_safe_lookup_join(
            runs.drop("places"), shared_buckets, ["bucket"], "left_semi"
        )
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(F.collect_set(F.struct("start", "length", "bucket")).alias("runs"))
    )

    def extract_pieces(data: Column) -> Column:
        return F.transform(
            "runs",
            lambda run: run.withField(
                "text", data.substr(run["start"] + 1, run["length"])
            ),
        )

    return (
        texts.join(candidate_runs, ROW_KEY_COLUMNS)
        .select(
            *ROW_KEY_COLUMNS,
            "copies",
            F.inline(_bind_once(F.col("text"), extract_pieces)),
        )
        .drop("length")
    )


def _bind_once(data: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``func(data)`` through a lambda variable so Spark does not copy the binary column on every read."""
    return F.get(F.transform(F.array(data), func), 0)


def _find_anchor_runs(batch: pa.RecordBatch, depth: int, choices: int) -> Columns:
    """Return runs of adjacent windows that share an anchor, with the anchor's occurrence count per run."""
    texts = Texts.of(batch["text"])
    change_positions, anchor_hashes = _find_anchor_changes(texts.data, depth, choices)

    # Split runs at the first window and just after the last window of each text.
    window_limits = texts.offsets[1:] - depth + 1
    boundaries = np.unique(
        np.concatenate((change_positions, texts.offsets, np.maximum(window_limits, 0)))
    )
    row = np.searchsorted(texts.offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < window_limits[row]
    start = boundaries[:-1][in_bounds]
    end = boundaries[1:][in_bounds]
    row = row[in_bounds]
    bucket = anchor_hashes[np.searchsorted(change_positions, start, "right") - 1]

    # Merge adjacent runs: in periodic text the anchor moves every period but its value is unchanged.
    run_offsets = find_run_offsets(row, bucket, start // WINDOWS_PER_STEP)
    first_idx = run_offsets[:-1]
    last_idx = run_offsets[1:] - 1
    source = batch.select([*ROW_KEY_COLUMNS, "copies"]).take(row[first_idx])
    return {
        "id": source["id"],
        "tag": source["tag"],
        "start": start[first_idx] - texts.offsets[row[first_idx]],
        "length": end[last_idx] - start[first_idx] + depth - 1,
        "bucket": bucket[first_idx].view(np.int64),
        "places": np.diff(run_offsets) * source["copies"].to_numpy(),
    }


def _find_anchor_changes(
    data: np.ndarray, depth: int, choices: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets at which the anchor position changes, and each new anchor's hash."""
    change_positions = [np.zeros(0, np.int64)]
    anchor_hashes = [np.zeros(0, np.uint64)]
    for offset in range(0, len(data) - depth + 1, WINDOWS_PER_STEP):
        chunk = data[offset : offset + WINDOWS_PER_STEP + depth - 1]
        hashes = rolling_hash(BYTE_HASHES.take(chunk), depth - choices + 1)
        minimizers = rolling_min(
            hashes & ~POSITION_MASK | np.arange(len(hashes), dtype=np.uint64), choices
        )
        run_starts = np.flatnonzero(mark_run_starts(minimizers))
        change_positions.append(offset + run_starts)
        anchor_hashes.append(hashes[minimizers[run_starts] & POSITION_MASK])
    return np.concatenate(change_positions), np.concatenate(anchor_hashes)


def _find_repeats_in_buckets(batch: pa.RecordBatch, depth: int) -> Columns:
    """Return the spans of each piece covered by windows that occur more than once in its bucket."""
    pieces = Texts.of(batch["text"])
    window_counts = np.diff(pieces.offsets) - depth + 1
    suffixes = concat_ranges(pieces.offsets[:-1], window_counts)
    piece_idx = offsets_to_segment_ids(counts_to_offsets(window_counts))

    is_tied = np.zeros(len(pieces.data), bool)
    is_tied[
        find_tied_suffixes(
            pieces,
            suffixes,
            mark_run_starts(batch["bucket"].to_numpy()[piece_idx]),
            depth,
        )
    ] = True
    is_duplicate = is_tied[suffixes] | (batch["copies"].to_numpy() > 1)[piece_idx]

    suffixes = suffixes[is_duplicate]
    piece_idx = piece_idx[is_duplicate]
    run_offsets = find_run_offsets(piece_idx, suffixes - np.arange(len(suffixes)))
    piece_idx = piece_idx[run_offsets[:-1]]
    return {
        "bucket": batch["bucket"].take(piece_idx),
        "piece": batch["piece"].take(piece_idx),
        "first": suffixes[run_offsets[:-1]] - pieces.offsets[piece_idx],
        "last": suffixes[run_offsets[1:] - 1] - pieces.offsets[piece_idx] + depth,
    }


def find_tied_suffixes(
    texts: Texts, suffixes: np.ndarray, is_group_start: np.ndarray, depth: int
) -> np.ndarray:
    """Return, in sorted order, the suffixes whose first ``depth`` bytes match another in their group.

    Each radix pass reads the next digit, sorts only the groups it splits, and drops singleton groups.
    """

    def drop_singletons() -> tuple[np.ndarray, np.ndarray]:
        is_tied = ~(is_group_start & np.roll(is_group_start, -1))
        return suffixes[is_tied], is_group_start[is_tied]

    octets = texts.octets().astype(np.uint64)
    suffixes, is_group_start = drop_singletons()
    for offset in range(0, depth, DIGIT_BYTES):
        digit = octets[offset:][suffixes] >> np.uint64(
            8 * max(offset + DIGIT_BYTES - depth, 0)
        )
        splits = mark_run_starts(digit) & ~is_group_start
        if not splits.any():
            continue
        group_offsets = np.append(np.flatnonzero(is_group_start), len(suffixes))
        groups = np.unique(np.searchsorted(group_offsets, np.flatnonzero(splits)) - 1)
        sizes = group_offsets[groups + 1] - group_offsets[groups]
        indices = concat_ranges(group_offsets[groups], sizes)
        order = indices[np.lexsort((digit[indices], np.repeat(groups, sizes)))]
        suffixes[indices] = suffixes[order]
        is_group_start[indices] |= mark_run_starts(digit[order])
        suffixes, is_group_start = drop_singletons()
    return suffixes

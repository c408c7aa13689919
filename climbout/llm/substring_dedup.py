"""Cross-document substring deduplication using difference-cover anchors.

A difference cover is a set of residues in which every difference modulo a period occurs. So wherever a
passage starts in two documents, there is an offset below the period at which both are at a cover
position. Only the anchors, short word n-grams at cover positions, are hashed and shuffled. When
documents share an anchor, its context is fetched and the match is extended left and right by comparing
every full window that contains the anchor. To mitigate skew, an anchor with an oversized group is first
partially extended, which splits the group across many longer anchors.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climbout.functions.columns import alias_columns
from climbout.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    counts_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
    salt_hashes,
)
from climbout.llm.batches import Columns, map_groups, map_texts
from climbout.llm.rows import (
    ROW_KEY_COLUMNS,
    select_keyed_texts,
    split_by_group_size,
    stored,
    unpack_doc,
)
from climbout.llm.spans import slice_between_spans, with_merged_spans
from climbout.llm.texts import WORD_PATTERN, Texts
from climbout.operators.skew import skew_safe_lookup_join

# Perfect difference sets (the smallest possible covers), keyed by period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

# Number of longer anchors that a skewed anchor is extended into.
FAN_OUT = 6


@dataclass(frozen=True)
class DifferenceCover:
    """Anchor sampling parameters for windows of ``width`` words."""

    width: int

    @property
    def period(self) -> int:
        """The longest period that leaves a third of a window for the anchor, to limit spurious matches."""
        return max(
            period for period in DIFFERENCE_COVERS if period <= 1 + 2 * self.width // 3
        )

    @property
    def reach(self) -> int:
        """The maximum number of words a window can extend beyond its anchor."""
        return self.period - 1

    @property
    def anchor_width(self) -> int:
        return self.width - self.reach


def remove_copied_passages(
    docs: DataFrame, min_words: int = 50, group_bytes: int = 1 << 19
) -> DataFrame:
    """Add ``n_words``, ``removed_spans`` (word offsets) and ``kept_text`` (remaining words, space-separated).

    A word is removed if it lies in a window of ``min_words`` words that also occurs in a document with a
    smaller id. Duplicates within a document or between rows with the same id are retained. Null and empty
    texts have no words. An anchor whose distinct contexts exceed ``group_bytes`` is processed across
    multiple tasks, which does not affect the result.
    """
    if min_words < 1:
        raise ValueError(f"min_words must be positive, not {min_words}")
    cover = DifferenceCover(min_words)
    spans = _find_copied_spans(
        _find_shared_contexts(select_keyed_texts(docs), cover),
        cover.width,
        cover.reach,
        group_bytes,
    )

    rows = with_merged_spans(docs, spans).withColumn(
        "words", _words(F.coalesce("doc.text", F.lit("")))
    )
    retained_slices = slice_between_spans(
        F.col("spans"), F.size("words"), partial(F.slice, "words")
    )
    return unpack_doc(
        rows,
        n_words=F.size("words").cast("long"),
        removed_spans=F.col("spans"),
        kept_text=F.array_join(F.flatten(retained_slices), " "),
    )


def _find_shared_contexts(texts: DataFrame, cover: DifferenceCover) -> DataFrame:
    """Return the context around each occurrence of an anchor shared by multiple document ids."""
    schema = "id long, tag long, position int, anchor long"
    anchors = stored(map_texts(texts, partial(_extract_anchors, cover=cover), schema))

    # Duplicates aligned modulo the period share every anchor, so the one at residue 0 is enough to find them.
    residue = F.col("position") % cover.period
    is_needed = (F.min("id") < F.max("id")) & (
        (F.min(residue) == 0) | (F.min(residue) < F.max(residue))
    )
    shared_anchors = stored(
        anchors.groupBy("anchor")
        .agg(is_needed.alias("needed"))
        .filter("needed")
        .select("anchor")
    )
    occurrences = F.sort_array(F.collect_set(F.struct("position", "anchor"))).alias(
        "at"
    )
    anchors_by_doc = stored(
        anchors.join(shared_anchors, "anchor", "left_semi")
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(occurrences)
    )

    candidates = texts.join(anchors_by_doc, ROW_KEY_COLUMNS).withColumn(
        "words", _words(F.col("text").cast("string"))
    )
    contexts = F.transform(
        "at",
        lambda occurrence: _extract_context(
            occurrence["anchor"], occurrence["position"], cover.width, cover.reach
        ),
    )
    return candidates.select(*ROW_KEY_COLUMNS, F.inline(contexts))


def _extract_context(
    anchor: Column, position: Column, width: int, reach: int
) -> Column:
    """Slice ``words`` to cover all windows containing the anchor at ``position``. ``lead`` is its offset in the slice."""
    start = F.greatest(position - reach, F.lit(0))
    end = F.least(position + width, F.size("words"))
    text = F.array_join(F.slice("words", start + 1, end - start), " ").cast("binary")
    return F.struct(
        *alias_columns(
            {
                "anchor": anchor,
                "start": start,
                "end": end,
                "lead": position - start,
                "text": text,
            }
        )
    )


def _find_copied_spans(
    contexts: DataFrame, width: int, reach: int, group_bytes: int
) -> DataFrame:
    """Find the span around each shared anchor that duplicates text from a smaller document id.

    Identical contexts are deduplicated before comparison, since later occurrences match the first in full.
    """
    contexts = stored(
        contexts.withColumn("context", F.xxhash64("anchor", "lead", "text"))
    )
    distinct = stored(
        contexts.groupBy("anchor", "context", "lead", "text").agg(
            F.min("id").alias("owner")
        )
    )
    regular, oversized = (
        split_by_group_size(distinct, "anchor", group_bytes)
        if reach
        else (distinct, None)
    )

    schema = "owner long, context long, first int, last int"
    matches = map_groups(
        regular, "anchor", partial(_extend_matches, width=width), schema
    )
    if oversized is not None:
        refined_spans = _find_copied_spans(
            _refine_anchors(oversized, width, reach // FAN_OUT),
            width,
            reach // FAN_OUT,
            group_bytes,
        )
        matches = matches.union(
            refined_spans.groupBy(*ROW_KEY_COLUMNS).agg(F.min("start"), F.max("end"))
        )

    context_matches = distinct.select("anchor", "context", "owner").join(
        matches, ["owner", "context"], "left"
    )
    is_duplicate = F.col("id") > F.col("owner")
    start = F.when(is_duplicate, F.col("start")).otherwise(
        F.col("start") + F.col("first")
    )
    end = F.when(is_duplicate, F.col("end")).otherwise(F.col("start") + F.col("last"))
    spans = skew_safe_lookup_join(
        contexts, context_matches, ["anchor", "context"]
    ).select(*ROW_KEY_COLUMNS, start.alias("start"), end.alias("end"))
    return stored(spans.filter(F.col("start").isNotNull()))


def _refine_anchors(contexts: DataFrame, width: int, reach: int) -> DataFrame:
    """Split each context into subcontexts with a shorter ``reach`` that together cover all its windows."""

    def extend_anchor(left_shift: Column) -> Column:
        position = F.col("lead") - left_shift
        anchor = F.xxhash64(
            "anchor", left_shift, F.slice("words", position + 1, width - reach)
        )
        return _extract_context(anchor, position, width, reach)

    subcontexts = F.transform(
        F.sequence(F.lit(0), "lead", F.lit(reach + 1)), extend_anchor
    )
    tokenized = contexts.withColumn("words", _words(F.col("text").cast("string")))
    keyed = tokenized.select(
        F.col("owner").alias("id"), F.col("context").alias("tag"), F.inline(subcontexts)
    )
    return keyed.filter(F.col("end") - F.col("start") >= width)


def _extract_anchors(batch: pa.RecordBatch, cover: DifferenceCover) -> Columns:
    words = Texts.of(batch["text"]).words()
    counts = np.where(
        words.counts >= cover.width, words.counts - cover.anchor_width + 1, 0
    )
    position = concat_ranges(0, counts)
    is_covered = np.isin(np.arange(cover.period), DIFFERENCE_COVERS[cover.period])[
        position % cover.period
    ]
    row_indices = offsets_to_segment_ids(counts_to_offsets(counts))[is_covered]
    position = position[is_covered]

    anchor_starts = words.offsets[row_indices] + position
    anchor = np.zeros(len(anchor_starts), np.uint64)
    for step in range(cover.anchor_width):
        anchor = anchor * GOLDEN_GAMMA + words.hashes[step:][anchor_starts]
    keys = {name: batch[name].take(row_indices) for name in ROW_KEY_COLUMNS}
    return {**keys, "position": position, "anchor": mix64(anchor).view(np.int64)}


def _extend_matches(batch: pa.RecordBatch, width: int) -> Columns:
    """Return the span of each context that matches a smaller document id.

    Every window contains the anchor, so the span is contiguous.
    """
    words = Texts.of(batch["text"]).words()
    row_indices, window_starts, hashes = words.windows(width)
    doc_ids = batch["owner"].to_numpy()[row_indices]
    window_keys = salt_hashes(hashes, batch["anchor"].to_numpy()[row_indices])
    order = np.argsort(window_keys)
    group_offsets = find_run_offsets(window_keys[order])
    min_doc_ids = np.empty_like(doc_ids)
    min_doc_ids[order] = np.repeat(
        np.minimum.reduceat(doc_ids[order], group_offsets[:-1]), np.diff(group_offsets)
    )

    row_indices, match_starts = (
        row_indices[doc_ids > min_doc_ids],
        (window_starts - words.offsets[row_indices])[doc_ids > min_doc_ids],
    )
    run_offsets = find_run_offsets(row_indices)
    keys = {
        name: batch[name].take(row_indices[run_offsets[:-1]])
        for name in ("owner", "context")
    }
    return {
        **keys,
        "first": match_starts[run_offsets[:-1]],
        "last": match_starts[run_offsets[1:] - 1] + width,
    }


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)

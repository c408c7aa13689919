"""Near-duplicate detection using locality-sensitive hashing (LSH) over banded SetSketch registers.

1. Documents with identical shingle sets are deduplicated into one node.
2. Nodes whose registers match across a whole band share a bucket, whose pivot is its highest node ID.
   Buckets with the same pivot mostly overlap, so they are processed as one candidate group.
3. Each candidate group is compared with its pivot. This connects most duplicate clusters in linear
   time, regardless of their size.
4. A group with many nodes outside its largest component, such as pages sharing a template, is split
   using an exact similarity bound, and each subgroup is compared with its own pivot.
5. If a group still spans several components, nodes outside the largest are compared with same-bucket
   nodes in other components. No candidate is dropped, and already connected pairs are skipped.

Comparisons run in tiles of bounded size. Each tile first estimates similarities from the sketches. Text
is fetched only for pairs that pass this filter, to verify each match on the full shingle sets.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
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
)
from climbout.llm.batches import Columns, map_groups, map_texts
from climbout.llm.crowds import split_oversized_group
from climbout.llm.rows import (
    ROW_KEY_COLUMNS,
    NULL_ID_SENTINEL,
    select_keyed_rows,
    select_keyed_texts,
    stored,
    unpack_doc,
    join_results,
)
from climbout.llm.setsketch import NUM_REGISTERS, estimate_jaccard, build_sketches
from climbout.llm.texts import Texts
from climbout.operators.components import connected_components
from climbout.operators.skew import skew_safe_lookup_join

# The maximum probability that a pair exactly at the threshold shares no band, and the error margin
# allowed for its similarity estimate.
MAX_FALSE_NEGATIVE_RATE = 1e-5
MARGIN_STDDEVS = 5

PAIRS_PER_STEP = 1 << 13
LARGEST_COMPONENT = -1
ALL_BANDS = -1
MERGE_OVERLAP_THRESHOLD = 0.25


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching near-duplicate documents.

    ``tile_shingles`` bounds the work per task. A candidate group is split when the nodes outside its
    largest component fill more than ``crowd_tiles`` tiles. Neither setting can cause a missed match.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    tile_shingles: int = 100_000
    crowd_tiles: int = 10

    def __post_init__(self) -> None:
        if not 0.05 <= self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must be from 0.05 to 1, and a shingle needs at least one word"
            )

    @property
    def band_width(self) -> int:
        """The maximum number of registers per band that satisfies ``MAX_FALSE_NEGATIVE_RATE``."""
        widths = range(1, NUM_REGISTERS + 1)
        return max(
            width
            for width in widths
            if (1 - self.threshold**width) ** (NUM_REGISTERS // width)
            <= MAX_FALSE_NEGATIVE_RATE
        )

    @property
    def bands(self) -> int:
        return NUM_REGISTERS // self.band_width

    @property
    def least_estimate(self) -> float:
        variance = max(self.threshold * (1 - self.threshold), 0.1) / NUM_REGISTERS
        return self.threshold - MARGIN_STDDEVS * math.sqrt(variance)

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), so matching can use exact integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest ID in the document's connected component.

    Documents are compared on their distinct shingles after ASCII lowercasing. Text shorter than a shingle
    counts as one shingle. Null text or text with no words has no shingles and no matches. Duplicate rows
    get the same result. ``component_id`` is null only if every ID in the component is null.
    """
    joined = join_results(docs, _find_group_representatives(docs, similarity))
    return unpack_doc(
        joined,
        n_shingles=F.col("size"),
        component_id=F.nullif(F.col("first.id"), F.lit(NULL_ID_SENTINEL)),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unchanged row per component, the one with the smallest ID, even with duplicate IDs or rows."""
    representatives = _find_group_representatives(docs, similarity).filter(
        F.col("first") == F.struct(*ROW_KEY_COLUMNS)
    )
    return unpack_doc(
        select_keyed_rows(docs)
        .dropDuplicates(ROW_KEY_COLUMNS)
        .join(representatives, ROW_KEY_COLUMNS, "left_semi")
    )


def _find_group_representatives(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each row key with its shingle count (``size``) and its component's smallest key (``first``)."""
    texts = select_keyed_texts(docs)
    schema = "id long, tag long, size long, fingerprint binary, registers binary"
    sketches = stored(
        map_texts(texts, partial(_compute_sketches, similarity=similarity), schema)
    )
    nodes = stored(
        sketches.filter("size > 0")
        .groupBy("fingerprint", "size")
        .agg(
            F.min(F.struct(*ROW_KEY_COLUMNS)).alias("first"),
            F.first("registers").alias("registers"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    node_components = _with_component(
        nodes.select("node", "fingerprint", "first"),
        _find_duplicate_components(nodes, texts, similarity),
    )
    representatives = node_components.groupBy("component").agg(
        F.min("first").alias("first")
    )
    fingerprint_lookup = skew_safe_lookup_join(
        node_components.drop("first"), representatives, ["component"]
    )
    joined = (
        sketches.select(*ROW_KEY_COLUMNS, "size", "fingerprint")
        .distinct()
        .join(fingerprint_lookup, "fingerprint", "left")
    )
    return stored(
        joined.select(
            *ROW_KEY_COLUMNS,
            "size",
            F.coalesce("first", F.struct(*ROW_KEY_COLUMNS)).alias("first"),
        )
    )


def _find_duplicate_components(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``node`` and its component ``root`` for every node connected to one with a smaller ID."""
    groups = stored(_build_candidate_groups(nodes, similarity))
    candidates = groups.select(
        F.explode(F.array("pivot", "node")).alias("node")
    ).distinct()
    candidate_keys = nodes.join(candidates, "node", "left_semi").select(
        "node", "first.*"
    )
    node_texts = stored(
        texts.dropDuplicates(ROW_KEY_COLUMNS)
        .join(candidate_keys, ROW_KEY_COLUMNS)
        .select("node", "text")
    )

    def find_edges(tiles: DataFrame) -> DataFrame:
        with_sketches = tiles.join(nodes.select("node", "size", "registers"), "node")
        assignments = with_sketches.select("*", F.inline("seats")).drop("seats")
        schema = "tile long, node long, component long, partners array<long>"
        screened = map_groups(
            assignments,
            "tile",
            partial(_screen_candidate_pairs, similarity=similarity),
            schema,
            "registers",
        )
        verify = partial(_verify_candidate_pairs, similarity=similarity)
        return stored(
            map_groups(
                screened.join(node_texts, "node"),
                "tile",
                verify,
                "left long, right long",
            )
        )

    roots = stored(
        connected_components(find_edges(_assign_pivot_tiles(groups, similarity)))
    )
    unresolved = _get_unresolved_groups(groups.filter("bands != 0"), roots)

    is_oversized = F.col("outside") > similarity.crowd_tiles * similarity.tile_shingles
    oversized = stored(
        _summarize_candidate_groups(unresolved).filter(is_oversized).select("pivot")
    )
    if not oversized.isEmpty():
        subgroups = stored(
            _refine_candidate_groups(
                unresolved.join(oversized, "pivot", "left_semi"), node_texts, similarity
            )
        )
        roots = stored(
            _merge_components(
                roots,
                find_edges(
                    _with_component(_assign_pivot_tiles(subgroups, similarity), roots)
                ),
            )
        )
        unsplit_groups = unresolved.join(oversized, "pivot", "left_anti").drop(
            "component"
        )
        unresolved = _get_unresolved_groups(
            unsplit_groups.unionByName(subgroups), roots
        )
    return _merge_components(
        roots, find_edges(_assign_remaining_tiles(unresolved, similarity))
    )


def _get_unresolved_groups(groups: DataFrame, roots: DataFrame) -> DataFrame:
    return stored(_merge_overlapping_groups(stored(_with_component(groups, roots))))


def _merge_components(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by ``edges`` and return the updated node-to-root mapping."""
    if edges.isEmpty():
        return roots
    merged = stored(connected_components(edges))
    remapped = _with_component(roots.toDF("member", "node"), merged)
    return merged.union(remapped.select("member", "component"))


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    return (
        df.join(roots, "node", "left")
        .withColumn("component", F.coalesce("root", "node"))
        .drop("root")
    )


def _build_candidate_groups(
    nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each ``pivot`` with the other nodes in its LSH buckets.

    ``bands`` is a bitmask of the bands, modulo 64, in which the shared bucket also contains a third node.
    """
    band_bytes = 2 * similarity.band_width
    starts = range(1, similarity.bands * band_bytes, band_bytes)
    buckets = [
        F.xxhash64(F.substring("registers", start, band_bytes)) for start in starts
    ]
    banded = nodes.select(
        "node", _node_load(), F.posexplode(F.array(*buckets)).alias("band", "bucket")
    )
    bucket_stats = banded.groupBy("band", "bucket").agg(
        F.count("*").alias("population"), F.max("node").alias("pivot")
    )
    band_bit = F.when(
        F.col("population") > 2, F.expr("shiftleft(1L, band % 64)")
    ).otherwise(0)
    return (
        banded.join(stored(bucket_stats.filter("population > 1")), ["band", "bucket"])
        .filter("node != pivot")
        .groupBy("pivot", "node", "load")
        .agg(F.bit_or(band_bit).alias("bands"))
    )


def _refine_candidate_groups(
    oversized_groups: DataFrame, node_texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Split oversized groups into subgroups that cover every pair that could connect two components."""
    members = (
        oversized_groups.select("node", "component").distinct().join(node_texts, "node")
    )
    schema = "node long, component long, size long, element long"
    shingles = stored(
        map_texts(members, partial(_explode_shingles, similarity=similarity), schema)
    )
    all_bands = F.lit(ALL_BANDS).cast("long").alias("bands")
    return split_oversized_group(shingles, similarity.ratio).select(
        "pivot", "node", _node_load(), all_bands
    )


def _node_load() -> Column:
    return (F.col("size") + NUM_REGISTERS).alias("load")


def _assign_pivot_tiles(groups: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return tile assignments (``seats``) that compare each pivot with every block of its candidate group."""
    pivots = groups.groupBy("pivot").agg(
        _block_count(F.sum("load"), similarity).alias("blocks")
    )
    probes = pivots.select(
        "pivot",
        F.col("pivot").alias("node"),
        F.explode(_all_block_ids("blocks")).alias("block"),
    )
    targets = skew_safe_lookup_join(groups, pivots, ["pivot"]).select(
        "pivot", "node", _node_block_id("blocks").alias("block")
    )
    is_pivot = F.col("node") == F.col("pivot")
    return probes.union(targets).select(
        "node",
        F.col("node").alias("component"),
        is_pivot.cast("long").alias("order"),
        F.lit(ALL_BANDS).cast("long").alias("bands"),
        F.array(_seat(is_pivot, F.col("block"))).alias("seats"),
    )


def _summarize_candidate_groups(groups: DataFrame) -> DataFrame:
    """Return each candidate group's ``largest`` component and the total load ``inside`` and ``outside`` it."""
    component_loads = groups.groupBy("pivot", "component").agg(
        F.sum("load").alias("load")
    )
    return component_loads.groupBy("pivot").agg(
        F.max(F.struct("load", "component"))["component"].alias("largest"),
        F.max("load").alias("inside"),
        (F.sum("load") - F.max("load")).alias("outside"),
    )


def _merge_overlapping_groups(groups: DataFrame) -> DataFrame:
    """Keep groups that span multiple components, merging those that cover much of the same largest component."""
    unresolved = _summarize_candidate_groups(groups).filter("outside > 0")
    members = groups.select(
        F.col("component").alias("largest"), "node", "load"
    ).distinct()
    overlap_stats = skew_safe_lookup_join(
        unresolved,
        members.groupBy("largest").agg(F.sum("load").alias("whole")),
        ["largest"],
    )
    merged_pivot = F.when(
        F.col("inside") >= MERGE_OVERLAP_THRESHOLD * F.col("whole"),
        -1 - F.col("largest"),
    ).otherwise(F.col("pivot"))
    remapped = groups.join(
        stored(overlap_stats.select("pivot", merged_pivot.alias("merged"))), "pivot"
    )
    grouping_columns = (F.col("merged").alias("pivot"), "node", "component", "load")
    return remapped.groupBy(*grouping_columns).agg(F.bit_or("bands").alias("bands"))


def _assign_remaining_tiles(
    groups: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return tile assignments (``seats``) that compare nodes outside the largest component with their whole group."""
    pivots = _summarize_candidate_groups(groups).select(
        "pivot",
        "largest",
        _block_count(F.col("outside"), similarity).alias("probes"),
        _block_count(F.col("outside") + F.col("inside"), similarity).alias("targets"),
    )
    is_outside = F.col("component") != F.col("largest")
    target_tiles = F.transform(
        _all_block_ids("probes"),
        lambda block_id: _seat(F.lit(False), block_id, _node_block_id("targets")),
    )
    probe_tiles = F.transform(
        _all_block_ids("targets"),
        lambda block_id: _seat(F.lit(True), _node_block_id("probes"), block_id),
    )
    return skew_safe_lookup_join(groups, pivots, ["pivot"]).select(
        "node",
        "component",
        F.when(is_outside, F.col("component"))
        .otherwise(LARGEST_COMPONENT)
        .alias("order"),
        "bands",
        F.when(is_outside, F.concat(target_tiles, probe_tiles))
        .otherwise(target_tiles)
        .alias("seats"),
    )


def _seat(is_probe: Column, *block_ids: Column) -> Column:
    return F.struct(
        F.xxhash64("pivot", *block_ids).alias("tile"), is_probe.alias("is_probe")
    )


def _block_count(load: Column, similarity: SimilarityConfig) -> Column:
    return F.ceil(load / similarity.tile_shingles)


def _node_block_id(block_count_column: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(block_count_column))


def _all_block_ids(block_count_column: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(block_count_column) - 1)


def compute_shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as one flat array, with row offsets."""
    words = Texts.of(column).lower_ascii().words()
    counts = np.where(
        words.counts >= width, words.counts - width + 1, np.minimum(words.counts, 1)
    )
    offsets = counts_to_offsets(counts)
    padded = np.append(words.hashes, np.zeros(width - 1, np.uint64))
    shingles = rolling_hash(padded, width)[concat_ranges(words.offsets[:-1], counts)]
    for row, word_count in enumerate(words.counts.tolist()):
        row_shingles = shingles[offsets[row] : offsets[row + 1]]
        if 0 < word_count < width:
            row_shingles[:] = rolling_hash(
                words.hashes[words.offsets[row] :][:word_count], word_count
            )
        row_shingles.sort()
    row_indices = offsets_to_segment_ids(offsets)
    is_first_occurrence = mark_run_starts(row_indices, shingles)
    return shingles[is_first_occurrence], counts_to_offsets(
        np.bincount(row_indices[is_first_occurrence], minlength=len(counts))
    )


def _compute_sketches(batch: pa.RecordBatch, similarity: SimilarityConfig) -> Columns:
    shingles, offsets = compute_shingle_sets(batch["text"], similarity.shingle_words)
    prefix_sums = np.zeros((len(shingles) + 1, 2), np.uint64)
    prefix_sums[1:, 0], prefix_sums[1:, 1] = shingles.cumsum(), mix64(shingles).cumsum()
    return {
        "id": batch["id"],
        "tag": batch["tag"],
        "size": np.diff(offsets),
        "fingerprint": [row.tobytes() for row in np.diff(prefix_sums[offsets], axis=0)],
        "registers": [row.tobytes() for row in build_sketches(shingles, offsets)],
    }


def _explode_shingles(batch: pa.RecordBatch, similarity: SimilarityConfig) -> Columns:
    shingles, offsets = compute_shingle_sets(batch["text"], similarity.shingle_words)
    row_indices = offsets_to_segment_ids(offsets)
    columns = {name: batch[name].take(row_indices) for name in ("node", "component")}
    return {
        **columns,
        "size": np.diff(offsets)[row_indices],
        "element": shingles.view(np.int64),
    }


def _screen_candidate_pairs(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> Columns:
    """Filter each tile's pairs by estimated similarity and return their nodes, with ``partners`` for each probe.

    A pair is evaluated only from the node with the higher ``order``, and only in the candidate group of
    its first shared bucket.
    """
    batch = batch.sort_by([("tile", "ascending"), ("is_probe", "ascending")])
    tile, node, component = (
        batch[name].to_numpy() for name in ("tile", "node", "component")
    )
    order, size, bands = (batch[name].to_numpy() for name in ("order", "size", "bands"))
    registers = Texts.of(batch["registers"]).data.view("<u2").reshape(-1, NUM_REGISTERS)
    is_probe = batch["is_probe"].to_numpy(zero_copy_only=False)

    tile_offsets = find_run_offsets(tile)
    probes = np.flatnonzero(is_probe)
    probe_tiles = offsets_to_segment_ids(tile_offsets)[probes]
    target_counts = np.add.reduceat(~is_probe, tile_offsets[:-1])[probe_tiles]
    left, right = np.repeat(probes, target_counts), concat_ranges(
        tile_offsets[probe_tiles], target_counts
    )
    numerator, denominator = similarity.ratio
    passes_size_filter = denominator * np.minimum(
        size[left], size[right]
    ) >= numerator * np.maximum(size[left], size[right])
    needs_comparison = (order[left] > order[right]) & (
        component[left] != component[right]
    )
    candidate_pairs = np.flatnonzero(
        passes_size_filter & needs_comparison & (bands[left] & bands[right] != 0)
    )

    def filter_by_sketch(pairs: np.ndarray) -> np.ndarray:
        register_matches = (registers[left[pairs]] == registers[right[pairs]])[
            :, : similarity.bands * similarity.band_width
        ]
        band_matches = np.logical_and.reduce(
            [
                register_matches[:, i :: similarity.band_width]
                for i in range(similarity.band_width)
            ]
        )
        first_band_in_group = (
            bands[left[pairs]] & bands[right[pairs]]
        ) >> band_matches.argmax(axis=1) % 64 & 1
        pairs = pairs[first_band_in_group == 1]
        left_rows, right_rows = left[pairs], right[pairs]
        estimate = estimate_jaccard(
            registers[left_rows],
            registers[right_rows],
            size[left_rows],
            size[right_rows],
        )
        return pairs[estimate >= similarity.least_estimate]

    chunks = np.array_split(candidate_pairs, len(candidate_pairs) // PAIRS_PER_STEP + 1)
    screened_pairs = np.concatenate([filter_by_sketch(pairs) for pairs in chunks])
    left, right = left[screened_pairs], right[screened_pairs]
    paired_rows = np.union1d(left, right)
    offsets = np.append(np.searchsorted(left, paired_rows), len(left)).astype(np.int32)
    columns = {
        name: batch[name].take(paired_rows) for name in ("tile", "node", "component")
    }
    return {**columns, "partners": pa.ListArray.from_arrays(offsets, node[right])}


def _verify_candidate_pairs(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> Columns:
    """Return edges between components, verified by exact Jaccard similarity. Skip already connected pairs."""
    shingles, offsets = compute_shingle_sets(batch["text"], similarity.shingle_words)
    nodes = batch["node"].to_pylist()
    shingle_sets = dict(zip(nodes, np.split(shingles, offsets[1:-1])))
    component = dict(zip(nodes, batch["component"].to_pylist()))
    numerator, denominator = similarity.ratio
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        root = component[node]
        while root in parent:
            root = parent[root]
        component[node] = root
        return root

    for node, partners in zip(nodes, batch["partners"].to_pylist()):
        for partner in partners:
            low, high = sorted((find_root(node), find_root(partner)))
            if low == high:
                continue
            combined = np.concatenate((shingle_sets[node], shingle_sets[partner]))
            combined.sort(kind="stable")
            intersection_size = np.count_nonzero(combined[1:] == combined[:-1])
            if denominator * intersection_size >= numerator * (
                len(combined) - intersection_size
            ):
                parent[high] = low
    return {"left": list(parent), "right": list(parent.values())}

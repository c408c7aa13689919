"""Pack document pieces into training sequences using best-two-fit bin packing.

Each sequence is filled greedily with the longest pieces that fit. If capacity remains, its shortest piece
is swapped for the two unpacked pieces that best fill the resulting space (Friesen and Langston,
"Analysis of a compound bin packing algorithm", 1991). Pieces are hash-partitioned into shards that are
packed independently. Each shard follows the corpus's length distribution, so sharding wastes about one
sequence per shard.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climbout.llm.rows import stored, unpack_doc
from climbout.operators.skew import spread


def pack_pieces(
    pieces: DataFrame, max_tokens: int = 2048, pieces_per_shard: int = 20_000
) -> DataFrame:
    """Pack rows contiguously by ``length``, adding ``sequence_id`` and the ``offset`` within that sequence.

    Every row is assigned exactly once, including duplicates. Raises ``ValueError`` if any length is not
    between 1 and ``max_tokens``.
    """
    row_id = F.monotonically_increasing_id().alias("row")
    indexed = stored(
        pieces.select(
            row_id,
            F.col("length").cast("long").alias("length"),
            F.struct("*").alias("doc"),
        )
    )
    total_count, valid_count = indexed.agg(
        F.count("*"), F.count_if(F.col("length").between(1, max_tokens))
    ).first()
    if valid_count < total_count:
        raise ValueError(
            f"{total_count - valid_count} pieces do not have 1 to {max_tokens} tokens"
        )
    num_shards = max(-(-total_count // pieces_per_shard), 1)

    def pack_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by("row")
        bin_ids, offsets = best_two_fit(table["length"].to_pylist(), max_tokens)
        sequence_ids = bin_ids * num_shards + table["shard"].to_numpy()
        return pa.table(
            {"row": table["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    # Shuffle only row IDs and lengths, so shards stay small regardless of the other columns.
    sharded = spread(
        indexed.select(
            "row", "length", F.pmod(F.xxhash64("row"), F.lit(num_shards)).alias("shard")
        ),
        "shard",
    )
    assignments = sharded.groupBy("shard").applyInArrow(
        pack_shard, "row long, sequence_id long, offset long"
    )
    return unpack_doc(
        indexed.join(assignments, "row"),
        sequence_id=F.col("sequence_id"),
        offset=F.col("offset"),
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated token ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed_pieces.groupBy("sequence_id").agg(
        F.aggregate(
            pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )


def best_two_fit(
    lengths: Sequence[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items into bins and return each item's bin ID and offset within that bin."""
    remaining = _RemainingItems(lengths)
    bin_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    bin_id = 0
    while remaining.sizes:
        items, free_space = [], capacity
        while size := remaining.largest_within(free_space):
            items.append(remaining.take(size))
            free_space -= size
        # Never swap out a bin's only item: it would fit no better in a later bin.
        while free_space and len(items) > 1:
            smallest = min(items, key=lengths.__getitem__)
            pair = remaining.best_pair_within(free_space + lengths[smallest])
            if sum(pair) <= lengths[smallest]:
                break
            items.remove(smallest)
            items.extend(map(remaining.take, pair))
            remaining.put(smallest, lengths[smallest])
            free_space -= sum(pair) - lengths[smallest]

        offset = 0
        for item in items:
            bin_ids[item], offsets[item] = bin_id, offset
            offset += lengths[item]
        bin_id += 1
    return bin_ids, offsets


class _RemainingItems:
    """Items that have not been packed yet, indexed by size."""

    def __init__(self, lengths: Sequence[int]) -> None:
        self.sizes: list[int] = []
        self._items: dict[int, list[int]] = defaultdict(list)
        for item, size in enumerate(lengths):
            self.put(item, size)

    def put(self, item: int, size: int) -> None:
        if not self._items[size]:
            insort(self.sizes, size)
        self._items[size].append(item)

    def take(self, size: int) -> int:
        if len(self._items[size]) == 1:
            del self.sizes[bisect_left(self.sizes, size)]
        return self._items[size].pop()

    def largest_within(self, capacity: int) -> int:
        """Return the largest remaining size within ``capacity``, or 0 if nothing fits."""
        index = bisect_right(self.sizes, capacity)
        return self.sizes[index - 1] if index else 0

    def best_pair_within(self, capacity: int) -> tuple[int, ...]:
        """Return the two sizes with the largest sum within ``capacity``, or an empty tuple if no pair fits."""
        best: tuple[int, ...] = ()
        for small in self.sizes:
            if 2 * small > capacity or sum(best) == capacity:
                break
            large = self.largest_within(capacity - small)
            if small + large > sum(best) and (
                large != small or len(self._items[small]) > 1
            ):
                best = (large, small)
        return best

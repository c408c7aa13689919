"""Batches of text stored as contiguous UTF-8 byte arrays, with word splitting and hashing."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from climbout.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    counts_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    rolling_hash,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


@dataclass(frozen=True)
class Texts:
    """A batch of texts in one byte buffer, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Build a batch from an Arrow string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lower_ascii(self) -> Texts:
        is_upper = (self.data >= ord("A")) & (self.data <= ord("Z"))
        return Texts(self.data + is_upper * np.uint8(ord("a") - ord("A")), self.offsets)

    def octets(self) -> np.ndarray:
        """Return the eight bytes starting at each position as a big-endian uint64, zero-padded at the end."""
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        return np.ndarray(len(self.data), ">u8", padded, strides=(1,))

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each byte span. Spans must be non-empty."""
        counts = (end - start + 7) >> 3
        positions = np.repeat(start, counts) + 8 * concat_ranges(0, counts)
        remaining = (np.repeat(end, counts) - positions).astype(np.uint64)
        excess_bits = np.uint64(64) - np.uint64(8) * np.minimum(remaining, np.uint64(8))
        block_hashes = mix64(
            (self.octets()[positions] >> excess_bits) + remaining * GOLDEN_GAMMA
        )
        return np.diff(
            np.cumsum(block_hashes)[counts_to_offsets(counts)[1:] - 1],
            prepend=np.uint64(0),
        )

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each maximal run of True in ``mask``, split at text boundaries."""
        padded_mask = np.concatenate(([False], mask, [False]))
        is_boundary = padded_mask[1:] != padded_mask[:-1]
        is_boundary[self.offsets] = True
        return np.flatnonzero(is_boundary & padded_mask[1:]), np.flatnonzero(
            is_boundary & padded_mask[:-1]
        )

    def words(self) -> Words:
        start, end = self.runs(~is_space(self.data))
        return Words(
            start, end, self.hashes(start, end), np.searchsorted(start, self.offsets)
        )


@dataclass(frozen=True)
class Words:
    """Byte spans and hashes of words; ``offsets`` delimits the words of each text."""

    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first word index and hash of each ``width``-word n-gram within a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        first_word_idx = concat_ranges(self.offsets[:-1], counts)
        return (
            offsets_to_segment_ids(counts_to_offsets(counts)),
            first_word_idx,
            rolling_hash(self.hashes, width)[first_word_idx],
        )

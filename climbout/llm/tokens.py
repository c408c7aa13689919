"""Tokenize documents with a given tokenizer and split them into pieces of bounded length."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from climbout.llm.arrays import counts_to_offsets, offsets_to_segment_ids, concat_ranges
from climbout.llm.batches import slices
from climbout.llm.texts import Texts

TOKENIZED_BYTES = 1 << 21
TEXTS_PER_CALL = 32
WORDS_PER_TEXT = 256
CACHED_WORDS = 500_000

# Lookup table of bytes that cannot start a special token or a UTF-8 whitespace character.
STARTS_WORD = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), (ord("<"), 0xC2, 0xE1, 0xE2, 0xE3)
)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_tokens: int = 2048, eos_token_id: int = 0
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``max_tokens`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (packed little-endian uint32).
    ``eos_token_id`` is appended to every document, so a null or empty text yields one single-token piece.
    When a document is split, the first piece holds the remainder and the rest are full length. Every
    row is processed, including those with null or duplicate ids. ``tokenizer_file`` is only read on
    the driver.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    token_bytes = (
        _token_bytes(Tokenizer.from_str(tokenizer_json))
        if _splits_at_words(json.loads(tokenizer_json))
        else None
    )

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Each task has one core, and every extra thread would hold a cache that outlives the task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encode = (
            partial(_encode, tokenizer)
            if token_bytes is None
            else _WordCache(tokenizer, token_bytes).encode
        )
        for batch in batches:
            for start, end in slices(batch["text"], max_bytes=TOKENIZED_BYTES):
                ids, offsets = encode(batch["text"][start:end])
                ids_with_eos = np.insert(ids, offsets[1:], eos_token_id)
                yield _build_pieces_batch(
                    batch["doc_id"][start:end],
                    ids_with_eos,
                    np.diff(offsets) + 1,
                    max_tokens,
                )
            pa.default_memory_pool().release_unused()

    text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")
    )
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _splits_at_words(config: dict) -> bool:
    """Check for a plain byte-level BPE tokenizer, whose tokens never cross ``_find_chunk_starts`` boundaries."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and config["model"].get("type") == "BPE"
        and not any(
            map(
                config["model"].get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and set(ByteLevel.alphabet()) <= config["model"]["vocab"].keys()
        and all(
            re.fullmatch(r"<[\w|/]+>", token["content"], re.ASCII)
            and not (token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
    )


def _encode(tokenizer: Tokenizer, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the per-text offsets."""
    ids, counts = array("I"), []
    for start in range(0, len(column), TEXTS_PER_CALL):
        texts = column[start : start + TEXTS_PER_CALL].to_pylist()
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            ids.fromlist(encoding.ids)
            counts.append(len(encoding))
    return np.array(ids, np.uint32), counts_to_offsets(counts)


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's byte length, indexed by id. A byte-level vocabulary uses one character per byte."""
    vocabulary = tokenizer.get_vocab()
    return np.bincount(list(vocabulary.values()), list(map(len, vocabulary))).astype(
        np.int32
    )


class _WordCache:
    """Encoder that tokenizes only uncached words, producing the same ids as ``_encode`` several times faster."""

    def __init__(self, tokenizer: Tokenizer, token_bytes: np.ndarray) -> None:
        tokenizer.model._resize_cache(0)
        self._tokenizer = tokenizer
        self._token_bytes = token_bytes
        self._words = pa.array([], pa.large_string())
        self._ids = np.zeros(0, np.uint32)
        self._offsets = np.zeros(1, np.int64)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._words) > CACHED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached first.
            self._words, self._offsets = (
                self._words[: CACHED_WORDS // 2],
                self._offsets[: CACHED_WORDS // 2 + 1],
            )
        texts = Texts.of(column)
        num_cached = len(self._words)
        chunk_starts = _find_chunk_starts(texts)
        dict_encoded = pa.concat_arrays(
            [self._words, _to_string_array(texts.data, chunk_starts)]
        ).dictionary_encode()
        self._words, word_indices = (
            dict_encoded.dictionary,
            dict_encoded.indices.to_numpy()[num_cached:],
        )
        self._tokenize(Texts.of(self._words[num_cached:]))

        starts = self._offsets[word_indices]
        counts = self._offsets[word_indices + 1] - starts
        return (
            self._ids[concat_ranges(starts, counts)],
            counts_to_offsets(counts)[np.searchsorted(chunk_starts, texts.offsets)],
        )

    def _tokenize(self, words: Texts) -> None:
        """Tokenize and cache new words, concatenating space-prefixed ones to avoid a call per word."""
        is_joined = _mark_leading_spaces(words.data)[words.offsets] & (
            np.diff(words.offsets, append=0) > 1
        )
        is_joined[::WORDS_PER_TEXT] = False
        ids, _ = _encode(
            self._tokenizer, _to_string_array(words.data, words.offsets[~is_joined])
        )
        ends = np.searchsorted(
            counts_to_offsets(self._token_bytes[ids]), words.offsets[1:]
        )
        self._ids = np.concatenate((self._ids[: self._offsets[-1]], ids))
        self._offsets = np.concatenate((self._offsets, self._offsets[-1] + ends))


def _find_chunk_starts(texts: Texts) -> np.ndarray:
    """Return the offsets at which to split texts into cacheable words.

    Splits occur at text boundaries, before a word's leading space, and between a lowercase ASCII letter
    and a period, comma or newline.
    """
    prev_byte = texts.data[:-1]
    next_byte = texts.data[1:]
    is_boundary = _mark_leading_spaces(texts.data)
    is_boundary[texts.offsets - 1] = False
    is_delimiter = (
        (next_byte == ord(".")) | (next_byte == ord(",")) | (next_byte == ord("\n"))
    )
    is_boundary[1:-1] |= (
        is_delimiter & (prev_byte >= ord("a")) & (prev_byte <= ord("z"))
    )
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


def _mark_leading_spaces(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces that precede a word, with one extra entry for the end offset."""
    is_leading_space = np.zeros(len(data) + 1, bool)
    is_leading_space[:-2] = (data[:-1] == ord(" ")) & STARTS_WORD[data[1:]]
    return is_leading_space


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_string(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _build_pieces_batch(
    doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    piece_counts = -(-lengths // max_tokens)
    row = offsets_to_segment_ids(counts_to_offsets(piece_counts))
    piece = concat_ranges(0, piece_counts)
    end = lengths[row] - (piece_counts[row] - 1 - piece) * max_tokens
    start = np.maximum(end - max_tokens, 0)
    buffers = [
        None,
        pa.py_buffer(4 * counts_to_offsets(end - start)),
        pa.py_buffer(ids.astype("<u4")),
    ]
    packed_ids = pa.Array.from_buffers(pa.large_binary(), len(row), buffers).cast(
        pa.binary()
    )
    columns = [
        doc_ids.take(row),
        piece.astype(np.int32),
        start,
        end - start,
        packed_ids,
    ]
    return pa.record_batch(columns, names=["doc_id", "piece", "start", "length", "ids"])

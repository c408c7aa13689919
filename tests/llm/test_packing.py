import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from climbout.llm import tokens
from climbout.llm.packing import assemble_sequences, best_two_fit, pack_pieces
from climbout.llm.tokens import tokenize_into_pieces
from tests.llm.corpora import (
    DOCS_SCHEMA,
    assert_columns_preserved,
    generate_overlapping_corpus,
    with_conflicting_columns,
)


def tokenizer_file(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_pieces(rows, path, max_tokens):
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, end in enumerate(sorted(range(len(ids), 0, -max_tokens))):
            start = max(end - max_tokens, 0)
            yield doc_id, piece, start, end - start, ids[start:end].tobytes()


def assert_contiguous(placements, max_tokens):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= max_tokens
    return len(sequence_lengths)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(spark, name):
    rng = random.Random(0)
    parts = [
        *"  \n\t.,'az9Zé😀\x00\x1c\x85\xa0 　",
        "'s",
        "'ll",
        "...",
        "<|endoftext|>",
        "the",
    ]
    fuzz_rows = [(i, "".join(rng.choices(parts, k=40))) for i in range(1_500)]
    rows = [
        *generate_overlapping_corpus(0, documents=20),
        *fuzz_rows,
        (9, "long text. " * 70_000),
        (10, "a" + " a" * 126),
    ]
    pieces = tokenize_into_pieces(
        spark.createDataFrame(rows, DOCS_SCHEMA), tokenizer_file(name), 64
    ).collect()
    actual = [(*row[:4], bytes(row.ids)) for row in pieces]
    assert Counter(actual) == Counter(expected_pieces(rows, tokenizer_file(name), 64))


def test_best_two_fit_swaps_smallest_piece_for_two_to_fill_gap():
    lengths = [5, 4, 4, 3, 2, 2]
    bins, offsets = best_two_fit(lengths, 10)
    assert assert_contiguous(zip(bins, offsets, lengths), 10) == 2
    assert sorted(np.array(lengths)[bins == 0]) == [2, 3, 5]


@pytest.mark.parametrize("seed", range(20))
def test_random_lengths_are_packed_without_gap_or_overflow(seed):
    rng = random.Random(seed)
    lengths = rng.choices(range(rng.randint(1, 20), rng.randint(21, 65)), k=200)
    assert_contiguous(zip(*best_two_fit(lengths, 64), lengths), 64)


def test_shards_waste_at_most_one_sequence_each(large):
    rng = random.Random(1)
    lengths = [min(int(rng.lognormvariate(6, 1)) + 1, 2048) for _ in range(6_000)]
    pieces = large.createDataFrame([(length,) for length in lengths], "length long")
    placements = (
        pack_pieces(pieces, pieces_per_shard=2_000)
        .select("sequence_id", "offset", "length")
        .collect()
    )
    assert sorted(row.length for row in placements) == sorted(lengths)
    assert assert_contiguous(placements, 2048) <= sum(lengths) / 2048 + 3


def test_sequences_contain_pieces_at_assigned_offsets(spark):
    docs = with_conflicting_columns(
        spark.createDataFrame(generate_overlapping_corpus(1, 10), DOCS_SCHEMA),
        "piece",
        "length",
    )
    packed = pack_pieces(tokenize_into_pieces(docs, tokenizer_file(), 128), 128)
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    for piece in packed.collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :][: 4 * piece.length] == piece.ids
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


def test_empty_table_extra_columns_and_oversized_pieces(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(
                spark.createDataFrame([], DOCS_SCHEMA), tokenizer_file()
            )
        ).collect()
        == []
    )
    pieces = with_conflicting_columns(
        spark.createDataFrame([(3,), (3,)], "length long"), "shard", "offset"
    )
    assert_columns_preserved(pack_pieces(pieces), pieces, "offset")
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(pieces, max_tokens=2)


def test_word_cache_eviction_preserves_token_ids(spark, monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 100)
    monkeypatch.setattr(tokens, "TOKENIZED_BYTES", 1_000)
    rows = generate_overlapping_corpus(2)
    pieces = tokenize_into_pieces(
        spark.createDataFrame(rows, DOCS_SCHEMA).coalesce(1), tokenizer_file()
    ).collect()
    actual = [(*row[:4], bytes(row.ids)) for row in pieces]
    assert Counter(actual) == Counter(expected_pieces(rows, tokenizer_file(), 2048))

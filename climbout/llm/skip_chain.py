"""A skip-chain conditional random field (CRF) for document-level token labelling.

In addition to the linear chain of adjacent tokens, skip edges connect distant mentions of the same word,
ignoring case (Sutton and McCallum, "Collective Segmentation and Labeling of Distant Entities", 2004).
These edges create cycles, so inference uses loopy belief propagation.

Connecting all pairs of mentions would be quadratic. Instead, each mention (a leaf) is connected to the
one with the highest entity probability under the linear chain (the hub), so evidence reaches any number
of mentions in one step. A word with no likely entity mention has no evidence to propagate and gets no edges.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from climbout.llm.arrays import (
    GOLDEN_GAMMA,
    mark_run_starts,
    mix64,
    counts_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
    salt_hashes,
)

# (label, start, end), with offsets in code points. Label 0 marks tokens outside any entity.
Span = tuple[int, int, int]

SPACE, LETTER, DIGIT, MARK = range(4)
KIND_BY_UNICODE_CATEGORY = {"L": LETTER, "M": LETTER, "N": DIGIT}

CHAIN_SWEEPS = 6
LOOPY_SWEEPS = 6
MAX_EDGE_WEIGHT = 12
INITIAL_AGREEMENT_WEIGHT = 7
LEARNING_RATE = 0.3
SLOT_BITS = 21
MIN_FEATURE_COUNT = 3
MIN_LINKED_DIGITS = 4

# Shape bucket by digit count. Phone number lengths share one bucket, and all longer numbers share another.
DIGIT_SHAPES = np.array([0, 1, 2, 3, 4, 5, 5, 7, 7, 7, 7, 7, 12])

# Each feature combines the words and shapes at these (word offsets, shape offsets) relative to a token.
FEATURE_TEMPLATES = (
    ((0,), ()),
    ((), (0,)),
    ((-1,), ()),
    ((-1,), (0,)),
    ((-2,), (0,)),
    ((1,), (0,)),
    ((-2, -1), (0,)),
    ((1, 2), (0,)),
    ((-2,), (-1, 0)),
    ((-3, -2), (-1, 0)),
    ((-3, -1), (0,)),
    ((-1, 1), (0,)),
    ((1, 3), (0,)),
    ((), (-2, -1, 0)),
    ((), (0, 1, 2)),
    ((), (-4, -3, -2, -1, 0)),
    ((), (-2, -1, 0, 1, 2)),
    ((), (0, 1, 2, 3, 4)),
)
CONTEXT_RADIUS = 4


@dataclass(frozen=True)
class Tokens:
    """Texts tokenized into runs of letters, digits or symbols. Positions are relative to the whole batch."""

    start: np.ndarray
    end: np.ndarray
    word: np.ndarray
    shape: np.ndarray
    is_mention: np.ndarray
    offsets: np.ndarray
    text_offsets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> Tokens:
        code_points = np.frombuffer(
            "\n".join(["", *texts, ""]).encode("utf-32-le"), "<u4"
        ).astype(np.intp)
        kinds, is_upper, lowercase_hashes = _build_character_tables(code_points)
        kind = kinds.take(code_points)
        run_offsets = find_run_offsets(kind)
        runs = np.flatnonzero(kind[run_offsets[:-1]] != SPACE)
        start = run_offsets[runs]
        end = run_offsets[runs + 1]
        kind, length = kind[start], end - start

        # Hash character bigrams so that the sum is order-sensitive.
        char_hashes = lowercase_hashes.take(code_points)
        prefix_sums = np.cumsum(char_hashes[:-1] * (char_hashes[1:] >> np.uint64(7)))
        word = mix64(prefix_sums[end - 2] - prefix_sums[start - 1] + char_hashes[start])

        case = is_upper[code_points[start]] * (
            1 + (is_upper[code_points[end - 1]] & (length > 1))
        )
        subtype = np.where(
            kind == DIGIT, DIGIT_SHAPES.take(length, mode="clip"), case
        ).astype(np.uint64)
        base_shape = np.where(kind == MARK, word, subtype * np.uint64(4) + kind)
        shape = mix64(
            base_shape * np.uint64(2) + (kinds[code_points[start - 1]] == SPACE)
        )
        is_mention = np.where(
            kind == DIGIT, length >= MIN_LINKED_DIGITS, (case > 0) & (length > 1)
        )
        text_offsets = 1 + counts_to_offsets([len(text) + 1 for text in texts])
        return cls(
            start,
            end,
            word,
            shape,
            is_mention,
            np.searchsorted(start, text_offsets),
            text_offsets,
        )

    def labels(self, spans: Sequence[Sequence[Span]]) -> np.ndarray:
        """Convert each text's spans to per-token labels."""
        labels = np.zeros(len(self.start), np.int64)
        for text_start, text_spans in zip(self.text_offsets, spans):
            for label, *bounds in text_spans:
                first, last = np.searchsorted(self.start, text_start + np.array(bounds))
                labels[first:last] = label
        return labels

    def spans(self, labels: np.ndarray) -> list[list[Span]]:
        """Merge consecutive tokens with the same nonzero label into spans for each text."""
        text_ids = offsets_to_segment_ids(self.offsets)
        run_offsets = find_run_offsets(text_ids, labels)
        spans_by_text: list[list[Span]] = [[] for _ in self.offsets[1:]]
        for run in np.flatnonzero(labels[run_offsets[:-1]]):
            first = run_offsets[run]
            last = run_offsets[run + 1] - 1
            text_id = text_ids[first]
            text_start = self.text_offsets[text_id]
            spans_by_text[text_id].append(
                (
                    int(labels[first]),
                    int(self.start[first] - text_start),
                    int(self.end[last] - text_start),
                )
            )
        return spans_by_text

    def features(self, hints: Sequence[Sequence[Span]]) -> Iterator[np.ndarray]:
        """Yield two rows of feature hashes for the pattern matches in ``hints``, then one per template."""
        padded_indices = np.arange(
            len(self.word)
        ) + CONTEXT_RADIUS * offsets_to_segment_ids(self.offsets)
        width = len(self.word) + CONTEXT_RADIUS * len(self.offsets)
        words, shapes = np.zeros((2, width + 2 * CONTEXT_RADIUS), np.uint64)
        (
            words[padded_indices + CONTEXT_RADIUS],
            shapes[padded_indices + CONTEXT_RADIUS],
        ) = (self.word, self.shape)

        hint_hashes = mix64(self.labels(hints) + 1)
        yield from (hint_hashes, (hint_hashes + self.shape) * GOLDEN_GAMMA)
        for seed, template in zip(
            mix64(-1 - np.arange(len(FEATURE_TEMPLATES))), FEATURE_TEMPLATES
        ):
            hashes = np.full(width, seed)
            for values, relative_offsets in zip((words, shapes), template):
                for offset in relative_offsets:
                    hashes += values[CONTEXT_RADIUS + offset :][:width]
                    hashes *= GOLDEN_GAMMA
            yield hashes[padded_indices]


def _build_character_tables(
    code_points: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build lookup tables of character kind, uppercase flag and case-insensitive hash for the given code points."""
    counts = np.bincount(code_points)
    kinds, is_upper, lowercase_hashes = (
        np.zeros(len(counts), dtype) for dtype in (np.uint8, bool, np.uint64)
    )
    present = np.flatnonzero(counts)
    characters = list(map(chr, present))
    kinds[present] = [
        (
            SPACE
            if char.isspace()
            else KIND_BY_UNICODE_CATEGORY.get(unicodedata.category(char)[0], MARK)
        )
        for char in characters
    ]
    is_upper[present] = [char.isupper() for char in characters]
    lowercase_hashes[present] = mix64(
        np.array([ord(char.lower()[0]) + 1 for char in characters])
    )
    return kinds, is_upper, lowercase_hashes


@dataclass(frozen=True)
class SkipChainModel:
    """Log-potentials for each (feature, label) pair, and for label pairs on chain and skip edges.

    Feature 0 is reserved for unknown features and has zero weight. ``slots`` is a hash table of the known ones.
    """

    features: np.ndarray
    slots: np.ndarray
    weights: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        feature_ids = self.slots.take(
            (hashes >> np.uint64(64 - SLOT_BITS)).view(np.int64)
        )
        return feature_ids * (self.features.take(feature_ids) == hashes)

    def tag(
        self, texts: Sequence[str], hints: Sequence[Sequence[Span]]
    ) -> list[list[Span]]:
        """Predict each text's entity spans: runs of tokens whose most probable label is nonzero."""
        tokens = Tokens.of(texts)
        graph = _FactorGraph(
            self,
            self.potentials(map(self.lookup, tokens.features(hints))),
            tokens.offsets,
        )
        beliefs = graph.pass_messages(CHAIN_SWEEPS)
        hubs, leaves = _build_skip_edges(tokens, beliefs)

        # Texts without skip edges have no cycles, so their beliefs are final.
        loopy_text_ids = np.unique(np.searchsorted(tokens.offsets, hubs, "right") - 1)
        counts = np.diff(tokens.offsets)[loopy_text_ids]
        token_indices = concat_ranges(tokens.offsets[loopy_text_ids], counts)
        if len(token_indices):
            graph = graph.part(token_indices, counts_to_offsets(counts))
            graph.link(
                np.searchsorted(token_indices, hubs),
                np.searchsorted(token_indices, leaves),
            )
            beliefs[:, token_indices] = graph.pass_messages(LOOPY_SWEEPS)
        return tokens.spans(beliefs.argmax(axis=0))

    def potentials(self, feature_ids: Iterable[np.ndarray]) -> np.ndarray:
        """Compute unary potentials, with one row per label and one column per token."""
        scores = np.ascontiguousarray(
            sum(self.weights.take(row, axis=0) for row in feature_ids).T
        )
        return _bounded_exp(scores)


class _FactorGraph:
    """Sum-product message passing on a batch of texts. Every sweep updates all messages at once."""

    def __init__(
        self, model: SkipChainModel, potentials: np.ndarray, offsets: np.ndarray
    ) -> None:
        self._model = model
        self._chain, self._skip = np.exp(
            np.clip([model.chain, model.skip], -MAX_EDGE_WEIGHT, MAX_EDGE_WEIGHT)
        )
        self._potentials = potentials
        self._firsts = np.unique(offsets[offsets < offsets[-1]])
        self._from_left, self._from_right = np.ones((2, *potentials.shape), np.float32)
        self.link(np.zeros(0, np.int64), np.zeros(0, np.int64))

    def part(self, token_indices: np.ndarray, offsets: np.ndarray) -> _FactorGraph:
        """Return the subgraph for a subset of complete texts, preserving their current chain messages."""
        subgraph = _FactorGraph(
            self._model, self._potentials.take(token_indices, axis=1), offsets
        )
        subgraph._from_left, subgraph._from_right = self._from_left.take(
            token_indices, axis=1
        ), self._from_right.take(token_indices, axis=1)
        return subgraph

    def link(self, hubs: np.ndarray, leaves: np.ndarray) -> None:
        """Set the skip edges. Each hub's edges must be contiguous, and each leaf must have exactly one.

        Later mentions are expected to lack context cues, so each edge's potential is rescaled per hub
        label to keep the leaf's current belief from penalizing the hub.
        """
        self._hubs, self._leaves = hubs, leaves
        self._to_hub, self._to_leaf = np.ones(
            (2, len(self._skip), len(hubs)), np.float32
        )
        self._local = self._potentials
        self._scale = self._skip @ self._beliefs(leaves)

    def pass_messages(self, num_sweeps: int) -> np.ndarray:
        """Run ``num_sweeps`` more message-passing sweeps and return the beliefs."""
        for _ in range(num_sweeps):
            if len(self._hubs):
                self._sweep_skips()
            left_beliefs, right_beliefs = self._chain_ends()
            self._from_left[:, 1:] = _normalize_columns(self._chain.T @ left_beliefs)
            self._from_right[:, :-1] = _normalize_columns(self._chain @ right_beliefs)
            self._from_left[:, self._firsts] = self._from_right[:, self._firsts - 1] = 1
        return self._beliefs(slice(None))

    def chain_gradient(self, labels: np.ndarray) -> np.ndarray:
        edges = np.setdiff1d(np.arange(len(labels) - 1), self._firsts - 1)
        left_beliefs, right_beliefs = (
            beliefs[:, edges] for beliefs in self._chain_ends()
        )
        return _compute_edge_gradient(
            self._chain, left_beliefs, right_beliefs, (labels[edges], labels[edges + 1])
        )

    def skip_gradient(self, labels: np.ndarray) -> np.ndarray:
        hub_one_hot = np.eye(len(self._skip), dtype=np.float32)[:, labels[self._hubs]]
        return _compute_edge_gradient(
            self._skip,
            hub_one_hot,
            self._skip_ends()[1],
            (labels[self._hubs], labels[self._leaves]),
        )

    def _beliefs(self, token_indices: np.ndarray | slice) -> np.ndarray:
        return _normalize_columns(
            self._local[:, token_indices]
            * self._from_left[:, token_indices]
            * self._from_right[:, token_indices]
        )

    def _chain_ends(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the beliefs at both endpoints of each chain edge, excluding that edge's messages."""
        return (self._local * self._from_left)[:, :-1], (
            self._local * self._from_right
        )[:, 1:]

    def _skip_ends(self) -> tuple[np.ndarray, np.ndarray]:
        return (
            self._beliefs(self._hubs) / self._to_hub,
            self._beliefs(self._leaves) / self._to_leaf,
        )

    def _sweep_skips(self) -> None:
        hub_beliefs, leaf_beliefs = self._skip_ends()
        self._to_leaf = _normalize_columns(self._skip.T @ (hub_beliefs / self._scale))
        self._to_hub = _normalize_columns(self._skip @ leaf_beliefs / self._scale)
        hub_starts = np.flatnonzero(mark_run_starts(self._hubs))
        self._local = self._potentials.copy()
        self._local[:, self._leaves] *= self._to_leaf
        self._local[:, self._hubs[hub_starts]] *= _bounded_exp(
            np.add.reduceat(np.log(self._to_hub), hub_starts, axis=1)
        )


def _build_skip_edges(
    tokens: Tokens, beliefs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hub and leaf token indices of each skip edge, given the linear-chain beliefs."""
    mentions = np.flatnonzero(tokens.is_mention)
    words = salt_hashes(
        tokens.word[mentions], np.searchsorted(tokens.offsets, mentions, "right")
    )
    is_entity_word = np.isin(words, words[beliefs[0, mentions] < 0.5])
    mentions = mentions[is_entity_word]
    words = words[is_entity_word]
    order = np.lexsort((beliefs[0, mentions], words))
    mentions = mentions[order]
    group_offsets = find_run_offsets(words[order])
    hubs = np.repeat(mentions[group_offsets[:-1]], np.diff(group_offsets))
    return hubs[hubs != mentions], mentions[hubs != mentions]


def _compute_edge_gradient(
    potential: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    true_labels: tuple[np.ndarray, np.ndarray],
) -> np.ndarray:
    """Return observed minus expected label-pair counts, given endpoint beliefs that exclude the edge."""
    left = _normalize_columns(left)
    right = _normalize_columns(right)
    gradient = -potential * (
        (left / (left * (potential @ right)).sum(axis=0)) @ right.T
    )
    np.add.at(gradient, true_labels, 1)
    return gradient


def _normalize_columns(columns: np.ndarray) -> np.ndarray:
    return columns / columns.sum(axis=0)


def _bounded_exp(scores: np.ndarray) -> np.ndarray:
    """Exponentiate scores, scaled to a maximum of 1 per column and clipped so products do not underflow."""
    return np.exp(np.maximum(scores - scores.max(axis=0), -25))


@dataclass(frozen=True)
class Example:
    """A training example: a text, its pattern matches and its ground-truth spans."""

    text: str
    hints: Sequence[Span]
    spans: Sequence[Span]


def fit_skip_chain(
    examples: Sequence[Example],
    num_labels: int,
    epochs: int = 5,
    batch_size: int = 32,
    weight_decay: float = 1e-3,
) -> SkipChainModel:
    """Maximize the conditional likelihood with AdaGrad, using beliefs to approximate the marginals."""
    batches = []
    for start in range(0, len(examples), batch_size):
        texts, hints, spans = zip(
            *(
                (example.text, example.hints, example.spans)
                for example in examples[start : start + batch_size]
            )
        )
        tokens = Tokens.of(texts)
        batches.append(
            (tokens, np.stack(list(tokens.features(hints))), tokens.labels(spans))
        )
    model = _initialize_model(
        np.concatenate([hashes.ravel() for _, hashes, _ in batches]), num_labels
    )
    indexed_batches = []
    for tokens, hashes, true_labels in batches:
        indexed_batches.append(
            (tokens, *np.unique(model.lookup(hashes), return_inverse=True), true_labels)
        )

    parameters = (model.weights, model.chain, model.skip)
    accumulators = [np.full_like(parameter, 0.1) for parameter in parameters]
    for tokens, feature_ids, inverse, true_labels in indexed_batches * epochs:
        gradients = _compute_gradients(model, tokens, feature_ids, inverse, true_labels)
        gradients[0] -= weight_decay * model.weights[feature_ids]
        for parameter, accumulator, gradient, rows in zip(
            parameters, accumulators, gradients, (feature_ids, ..., ...)
        ):
            accumulator[rows] += gradient**2
            parameter[rows] += LEARNING_RATE * gradient / np.sqrt(accumulator[rows])
    return model


def _initialize_model(hashes: np.ndarray, num_labels: int) -> SkipChainModel:
    """Initialize a model with the features seen at least ``MIN_FEATURE_COUNT`` times.

    Skip edges initially favour matching labels. On a slot collision, the more frequent feature is kept.
    """
    unique_hashes, counts = np.unique(hashes, return_counts=True)
    order = np.argsort(counts, kind="stable")
    features = np.append(
        np.uint64(0), unique_hashes[order[counts[order] >= MIN_FEATURE_COUNT]]
    )
    slots = np.zeros(1 << SLOT_BITS, np.int32)
    np.maximum.at(
        slots,
        features >> np.uint64(64 - SLOT_BITS),
        np.arange(len(features), dtype=np.int32),
    )
    chain = np.zeros((num_labels, num_labels), np.float32)
    skip = INITIAL_AGREEMENT_WEIGHT * (2 * np.eye(num_labels, dtype=np.float32) - 1)
    return SkipChainModel(
        features, slots, np.zeros((len(features), num_labels), np.float32), chain, skip
    )


def _compute_gradients(
    model: SkipChainModel,
    tokens: Tokens,
    feature_ids: np.ndarray,
    inverse: np.ndarray,
    true_labels: np.ndarray,
) -> list[np.ndarray]:
    """Compute gradients for the batch's feature, chain and skip weights. Token features are ``feature_ids[inverse]``."""
    graph = _FactorGraph(model, model.potentials(feature_ids[inverse]), tokens.offsets)
    chain_beliefs = graph.pass_messages(CHAIN_SWEEPS)
    hubs, leaves = _build_skip_edges(tokens, chain_beliefs)
    graph.link(hubs, leaves)
    errors = -graph.pass_messages(LOOPY_SWEEPS)
    # Hubs are selected from the linear-chain beliefs alone, so they must not learn to depend on their leaves.
    errors[:, hubs] = -chain_beliefs[:, hubs]
    errors[true_labels, np.arange(len(true_labels))] += 1
    feature_gradient = np.column_stack(
        [np.bincount(inverse.ravel(), np.tile(error, len(inverse))) for error in errors]
    )
    feature_gradient[feature_ids == 0] = 0
    return [
        feature_gradient,
        graph.chain_gradient(true_labels),
        graph.skip_gradient(true_labels),
    ]

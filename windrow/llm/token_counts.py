"""Token counting with a unigram model, using a trie to score each shared prefix once.

A *pre-token* is a run of spaces plus the following characters up to the next space; SentencePiece
pieces never cross pre-token boundaries. Each task builds a trie, level by level, from the distinct
pre-tokens in a few megabytes of text. Each node stores the forward score and token count of the
best segmentation of its prefix, so a pre-token's count is read from its terminal node. Tries are
task-local because shuffling every word would cost more than it saves. The few unusually deep
branches are processed individually, resuming from the scores of their current node.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.llm.batches import (
    lengths_to_offsets,
    texts_to_bytes,
    iter_text_slices,
    bytes_to_texts,
)

_SPACE_MARK = "▁"
_CHAR_BITS = 21
_TRIE_BATCH_BYTES = 1 << 21
# Past this depth, vectorising so few branches is not worthwhile. Neither value affects the counts.
_DEEP, _FEW_BRANCHES = 64, 32
# SentencePiece scores an unknown character as the lowest piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0
# The first code points that take two, three and four bytes in UTF-8.
_UTF8_LENGTH_THRESHOLDS = (0x80, 0x800, 0x10000)


class Vocabulary:
    """Scored pieces stored as an automaton with one state per prefix; -1 is the dead state.

    An unknown character counts as one token, or as one token per byte with ``byte_fallback``.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool = False):
        states, edges = {"": 0}, [-1]
        for piece in scores:
            for length, char in enumerate(piece):
                if piece[: length + 1] not in states:
                    states[piece[: length + 1]] = len(edges)
                    edges.append(states[piece[:length]] << _CHAR_BITS | ord(char))
        self._edges = pd.Index(edges)
        self._targets = {edge: state for state, edge in enumerate(edges)}
        self.scores = np.array(
            [*(scores.get(prefix, -np.inf) for prefix in states), -np.inf]
        )
        self.unknown_score = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self.byte_fallback = byte_fallback

    @classmethod
    def from_sentencepiece(cls, model_file: str) -> "Vocabulary":
        """Load the vocabulary from a SentencePiece model file on the submitting machine."""
        return cls(*read_pieces(model_file))

    def step(self, states: np.ndarray, chars: np.ndarray) -> np.ndarray:
        """Advance each row of states by its character."""
        is_active = states >= 0
        next_states = np.full(states.shape, -1)
        next_states[is_active] = self._edges.get_indexer(
            (states << _CHAR_BITS | chars[:, None])[is_active]
        )
        return next_states

    def unknown_tokens(self, chars: np.ndarray) -> np.ndarray:
        """Return the token count to use for each character if it is out of vocabulary."""
        return 1 + self.byte_fallback * np.searchsorted(
            _UTF8_LENGTH_THRESHOLDS, chars, "right"
        )

    def follow(
        self, candidates: Iterable[tuple[int, float, int]], chars: np.ndarray
    ) -> int:
        """Resume the Viterbi search from a trie node over ``chars`` and return the token count.

        ``candidates`` holds the state, forward score and token count of each partially matched
        piece at that node, shortest first.
        """
        get_piece_score, count = self.scores.item, 0
        for char, unknown_count in zip(
            chars.tolist(), self.unknown_tokens(chars).tolist()
        ):
            best_score, next_candidates = None, []
            for state, score, prefix_count in candidates:
                if (state := self._targets.get(state << _CHAR_BITS | char, -1)) >= 0:
                    next_candidates.append((state, score, prefix_count))
                total_score = score + get_piece_score(state)
                if best_score is None and total_score == -math.inf:
                    best_score = score + self.unknown_score
                    count = prefix_count + unknown_count
                elif best_score is None or total_score > best_score:
                    best_score, count = total_score, prefix_count + 1
            candidates = [(0, best_score, count), *next_candidates]
        return count


def read_pieces(model_file: str) -> tuple[dict[str, float], bool]:
    """Return a SentencePiece model's piece log-probabilities and whether it uses byte fallback.

    BPE models store merge ranks instead, which are converted to probabilities using Zipf's law.
    Token counts then reflect a unigram model over the same pieces, not the BPE merges.
    """
    model = sentencepiece.SentencePieceProcessor(
        model_proto=Path(model_file).read_bytes()
    )
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    scores = {
        model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): model.get_score(piece_id)
        for piece_id in range(len(model))
        if not any(is_special(piece_id) for is_special in special_checks)
    }
    if all(score.is_integer() for score in scores.values()):
        ranked_pieces = sorted(scores, key=scores.get, reverse=True)
        harmonic_sum = sum(1 / rank for rank in range(1, len(ranked_pieces) + 1))
        scores = {
            piece: -math.log(rank * harmonic_sum)
            for rank, piece in enumerate(ranked_pieces, 1)
        }
    return scores, any(map(model.is_byte, range(len(model))))


def count_tokens_per_pretoken(
    pretokens: pa.Array, vocabulary: Vocabulary
) -> np.ndarray:
    """Count the tokens in each pre-token's best segmentation. Ties go to the shorter last piece."""
    chars = np.frombuffer(
        texts_to_bytes(pretokens)[0].tobytes().decode().encode("utf-32-le"), "<i4"
    )
    offsets = lengths_to_offsets(pc.utf8_length(pretokens).to_numpy())
    counts = np.zeros(len(pretokens), np.int64)

    # One row per node at the current depth. Column j tracks the piece that started j characters
    # earlier: its state, plus the forward score and token count of the ancestor where it started.
    states, scores, prefix_counts = (
        np.zeros((1, 1), dtype) for dtype in (np.int64, np.float64, np.int32)
    )
    active_ids = np.arange(len(pretokens))
    positions = offsets[:-1]
    node_ids = np.zeros_like(counts)
    depth = 0
    while len(active_ids) > (_FEW_BRANCHES if depth >= _DEEP else 0):
        depth += 1
        node_ids, edges = pd.factorize(node_ids << _CHAR_BITS | chars[positions])
        parent_ids, edge_chars = np.divmod(edges, 1 << _CHAR_BITS)
        states = vocabulary.step(states[parent_ids], edge_chars)
        scores = scores[parent_ids]
        prefix_counts = prefix_counts[parent_ids]

        piece_scores = vocabulary.scores[states]
        is_unknown = piece_scores[:, 0] == -np.inf
        piece_scores[is_unknown, 0] = vocabulary.unknown_score
        total_scores = scores + piece_scores
        best_idx = np.arange(len(edges)), total_scores.argmax(axis=1)
        last_piece_counts = np.where(
            is_unknown & (best_idx[1] == 0), vocabulary.unknown_tokens(edge_chars), 1
        )
        node_counts = prefix_counts[best_idx] + last_piece_counts.astype(np.int32)

        num_candidates = np.flatnonzero((states >= 0).any(axis=0)).max(initial=-1) + 1
        states = np.column_stack([np.zeros_like(edges), states[:, :num_candidates]])
        scores = np.column_stack([total_scores[best_idx], scores[:, :num_candidates]])
        prefix_counts = np.column_stack(
            [node_counts, prefix_counts[:, :num_candidates]]
        )

        is_done = positions + 1 == offsets[active_ids + 1]
        counts[active_ids[is_done]] = node_counts[node_ids[is_done]]
        active_ids = active_ids[~is_done]
        positions = positions[~is_done] + 1
        node_ids = node_ids[~is_done]

    for pretoken_id, start, node_id in zip(active_ids, positions, node_ids):
        candidates = zip(
            states[node_id].tolist(),
            scores[node_id].tolist(),
            prefix_counts[node_id].tolist(),
        )
        counts[pretoken_id] = vocabulary.follow(
            candidates, chars[start : offsets[pretoken_id + 1]]
        )
    return counts


def count_tokens(texts: pa.Array, vocabulary: Vocabulary) -> np.ndarray:
    """Count the tokens in each text, using a single trie of the distinct pre-tokens."""
    data, text_offsets = texts_to_bytes(texts)
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[text_offsets] = True
    pretoken_offsets = np.flatnonzero(is_boundary)
    pretokens = bytes_to_texts(data, pretoken_offsets).dictionary_encode()
    counts = count_tokens_per_pretoken(pretokens.dictionary, vocabulary)[
        pretokens.indices.to_numpy()
    ]
    return np.diff(
        lengths_to_offsets(counts)[np.searchsorted(pretoken_offsets, text_offsets)]
    )


def with_token_counts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add an ``n_tokens`` column without a shuffle. Rows are counted independently of their ids.

    As in SentencePiece, each text is prefixed with a space; null and empty texts have no tokens.
    No other normalisation is applied, and no special tokens are added.
    """

    @F.arrow_udf("long")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            counts = np.zeros(len(texts), np.int64)
            for row_slice in iter_text_slices(texts, _TRIE_BATCH_BYTES):
                counts[row_slice] = count_tokens(texts[row_slice], vocabulary)
            yield pa.array(counts)

    text = F.replace(F.make_valid_utf8("text"), F.lit(_SPACE_MARK), F.lit(" "))
    prefixed_text = F.when(F.col("text") != "", F.concat(F.lit(" "), text)).otherwise(
        ""
    )
    return docs.withColumn("n_tokens", n_tokens(prefixed_text))

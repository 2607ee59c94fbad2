"""Sum over all subword segmentations of words using the forward-backward algorithm.

A state is a byte boundary in a word, and an edge is a vocabulary piece that connects one state to
a later one. Computation is vectorized across words and advances one byte position at a time.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

import numpy as np
import sentencepiece

_BYTE_VALUES = 256


@dataclass(frozen=True)
class Vocabulary:
    """A trie of subword pieces, with byte fallback so that any word can be segmented.

    ``steps`` holds the transitions, encoded as parent * 256 + byte. Node ids follow its order from 1.
    """

    pieces: list[bytes]
    steps: np.ndarray
    piece_of_step: np.ndarray

    @classmethod
    def of(cls, pieces: Iterable[bytes]) -> Self:
        """Build a trie from the given pieces and all single bytes."""
        sorted_pieces = sorted(
            {*pieces, *(bytes([value]) for value in range(_BYTE_VALUES))}
        )
        prefixes = {
            piece[:end] for piece in sorted_pieces for end in range(len(piece) + 1)
        }
        root, *descendants = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        node_ids = {prefix: index for index, prefix in enumerate([root, *descendants])}
        piece_ids = {piece: index for index, piece in enumerate(sorted_pieces)}
        transitions = [
            node_ids[prefix[:-1]] * _BYTE_VALUES + prefix[-1] for prefix in descendants
        ]
        terminal_piece_ids = [piece_ids.get(prefix, -1) for prefix in descendants]
        return cls(sorted_pieces, np.array(transitions), np.array(terminal_piece_ids))

    @classmethod
    def from_sentencepiece(cls, path: str) -> Self:
        """Load the lowercase pieces of a SentencePiece model. A space marks the start of a word."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = (
            piece.replace("▁", " ")
            for piece in model.id_to_piece(list(range(len(model))))
        )
        return cls.of(piece.encode() for piece in pieces if piece == piece.lower())


class Lattice:
    """A segmentation lattice for a batch of words, given as concatenated bytes and word lengths."""

    def __init__(
        self, vocabulary: Vocabulary, word_bytes: np.ndarray, lengths: np.ndarray
    ) -> None:
        word_ids = np.repeat(np.arange(len(lengths)), lengths)
        byte_offsets = (
            np.arange(len(word_bytes)) - (np.cumsum(lengths) - lengths)[word_ids]
        )
        bytes_remaining = lengths[word_ids] - byte_offsets
        starts = np.arange(len(word_bytes))
        nodes = np.zeros(len(word_bytes), np.int64)
        edges = [np.zeros((3, 0), np.int64)]
        prefix_length = 0
        while len(starts):
            lookup_keys = nodes * _BYTE_VALUES + word_bytes[starts + prefix_length]
            prefix_length += 1
            transition_ids = np.minimum(
                vocabulary.steps.searchsorted(lookup_keys), len(vocabulary.steps) - 1
            )
            is_prefix = vocabulary.steps[transition_ids] == lookup_keys
            piece_ids = vocabulary.piece_of_step[transition_ids]
            matches = np.flatnonzero(is_prefix & (piece_ids >= 0))
            edges.append(
                np.stack(
                    [
                        starts[matches],
                        np.full(len(matches), prefix_length),
                        piece_ids[matches],
                    ]
                )
            )
            can_extend = is_prefix & (bytes_remaining[starts] > prefix_length)
            starts = starts[can_extend]
            nodes = transition_ids[can_extend] + 1

        starts, piece_lengths, self.pieces = np.hstack(edges)
        self.words = word_ids[starts]
        self._sources = starts + self.words
        self._targets = self._sources + piece_lengths
        self._from_start = byte_offsets[starts] + piece_lengths
        self._from_end = bytes_remaining[starts]
        self._final = np.cumsum(lengths + 1) - 1
        self._states = len(word_bytes) + len(lengths)

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the log-likelihood per word and model, marginalized over all segmentations.

        ``log_probabilities`` has one row per piece and one column per model.
        """
        return self._forward(log_probabilities[self.pieces])[self._final]

    def posteriors(self, edge_log_probabilities: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each edge is used in its word's segmentation."""
        weights = edge_log_probabilities
        forward = self._forward(weights)
        backward = self._sweep(self._targets, self._sources, self._from_end, weights)
        log_normalizer = forward[self._final[self.words]]
        return np.exp(
            forward[self._sources] + weights + backward[self._targets] - log_normalizer
        )

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        return self._sweep(self._sources, self._targets, self._from_start, weights)

    def _sweep(
        self,
        sources: np.ndarray,
        targets: np.ndarray,
        depths: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Compute the log-sum-exp over all paths into each state, visiting targets in depth order."""
        order = np.argsort(depths * self._states + targets)
        state_scores = np.zeros((self._states, *weights.shape[1:]))
        for level_edges in np.split(
            order, np.flatnonzero(np.diff(depths[order], prepend=0))
        )[1:]:
            level_targets = targets[level_edges]
            group_starts = np.flatnonzero(np.diff(level_targets, prepend=-1))
            path_scores = state_scores[sources[level_edges]] + weights[level_edges]
            state_scores[level_targets[group_starts]] = np.logaddexp.reduceat(
                path_scores, group_starts
            )
        return state_scores

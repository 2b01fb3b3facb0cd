"""Word likelihoods under a unigram subword model, summed over all segmentations."""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from hotzones.llm import ragged
from hotzones.llm.words import utf8_buffers

_WORD_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


class Pieces:
    """A fixed vocabulary of distinct byte strings, with a probability for each.

    Pieces are stored in an array-backed trie, so lookups are vectorized over all batch positions.
    """

    def __init__(self, pieces: Sequence[bytes], weights: Sequence[float]):
        self.spellings = list(pieces)
        self.probabilities = np.array(weights, float) / np.sum(weights)
        transitions, terminal_nodes = {}, []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = transitions.setdefault(node << 8 | byte, len(transitions) + 1)
            terminal_nodes.append(node)
        self._steps, self._targets = np.array(sorted(transitions.items())).T.copy()
        self._piece_at = np.full(len(transitions) + 1, -1)
        self._piece_at[terminal_nodes] = np.arange(len(terminal_nodes))

    @classmethod
    def from_file(cls, path: str | Path) -> Pieces:
        """Load a SentencePiece model, adding missing bytes as fallbacks with the lowest weight.

        Unigram scores are log probabilities and are used directly. BPE scores are only merge
        ranks, so they are converted to probabilities using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        special_token_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        piece_ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_token_checks)
        ]
        scores = np.array([model.get_score(i) for i in piece_ids])
        if np.array_equal(scores, scores.round()):
            weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
        else:
            weights = np.exp(scores)
        pieces = [
            model.id_to_piece(i).replace(_WORD_MARK, " ").encode() for i in piece_ids
        ]
        piece_weights = {bytes([byte]): weights.min() for byte in range(256)}
        piece_weights.update(zip(pieces, weights, strict=True))
        return cls(list(piece_weights), list(piece_weights.values()))

    def matches(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Return the starts, ends and piece ids of all matches in a batch of byte strings."""
        string_ends = np.repeat(offsets[1:], np.diff(offsets))
        starts = ends = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        results = [(starts[:0],) * 3]
        while len(starts):
            transition_keys = nodes << 8 | data[ends]
            indices = np.searchsorted(self._steps[:-1], transition_keys)
            in_trie = self._steps[indices] == transition_keys
            starts = starts[in_trie]
            ends = ends[in_trie] + 1
            nodes = self._targets[indices[in_trie]]
            is_terminal = (piece_ids := self._piece_at[nodes]) >= 0
            results.append(
                (starts[is_terminal], ends[is_terminal], piece_ids[is_terminal])
            )
            has_next = ends < string_ends[starts]
            starts = starts[has_next]
            ends = ends[has_next]
            nodes = nodes[has_next]
        return [np.concatenate(column) for column in zip(*results, strict=True)]


class Lattice(NamedTuple):
    """Segmentation lattices for a batch of space-prefixed words, with nodes at byte boundaries."""

    first_nodes: np.ndarray
    last_nodes: np.ndarray
    words: np.ndarray
    tails: np.ndarray
    heads: np.ndarray
    pieces: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, vocabulary: Pieces) -> Lattice:
        """Build the lattices for a batch of words."""
        data, offsets = utf8_buffers(
            pc.binary_join_element_wise("", words.cast(pa.string()), " ")
        )
        starts, ends, piece_ids = vocabulary.matches(data, offsets)
        word_ids = ragged.offsets_to_segment_ids(offsets)[starts]
        node_offsets = offsets + np.arange(len(offsets))
        return cls(
            node_offsets[:-1],
            node_offsets[1:] - 1,
            word_ids,
            starts + word_ids,
            ends + word_ids,
            piece_ids,
        )

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the natural logarithm of each word's probability."""
        return self._forward(log_probabilities[self.pieces])[self.last_nodes]

    def expected_uses(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts with forward-backward, weighted by `word_counts`."""
        weights = log_probabilities[self.pieces]
        log_alpha = self._forward(weights)
        log_beta = self._sweep(self.last_nodes, self.heads, self.tails, weights)
        log_normalizers = log_alpha[self.last_nodes][self.words]
        posteriors = np.exp(
            log_alpha[self.tails] + weights + log_beta[self.heads] - log_normalizers
        )
        return np.bincount(
            self.pieces, posteriors * word_counts[self.words], len(log_probabilities)
        )

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        return self._sweep(self.first_nodes, self.tails, self.heads, weights)

    def _sweep(
        self,
        origins: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Log-sum-exp all paths from a word's origin to each node, byte by byte across all words."""
        depths = np.abs(targets - origins[self.words])
        order = np.argsort(depths << 32 | targets)
        depths, sources, targets, weights = (
            x[order] for x in (depths, sources, targets, weights)
        )
        log_mass = np.full(self.last_nodes.max(initial=0) + 1, -np.inf)
        log_mass[origins] = 0.0
        edge_offsets = ragged.run_offsets(targets)
        level_offsets = ragged.run_offsets(depths[edge_offsets[:-1]])
        for start, stop in zip(
            level_offsets[:-1].tolist(), level_offsets[1:].tolist(), strict=True
        ):
            edge_starts = edge_offsets[start:stop]
            edges = slice(edge_starts[0], edge_offsets[stop])
            incoming_scores = log_mass[sources[edges]] + weights[edges]
            log_mass[targets[edge_starts]] = np.logaddexp.reduceat(
                incoming_scores, edge_starts - edge_starts[0]
            )
        return log_mass

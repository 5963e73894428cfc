"""Subword lattices for summing over all segmentations of a word without enumerating them."""

from __future__ import annotations

import base64
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pandas as pd

from crosstab_metrics.llm.arrays import RaggedArray, run_start_mask


@dataclass(frozen=True)
class Lattice:
    """Segmentation lattice with a node at each byte boundary and an arc for each matching piece.

    Each path from a word's ``first`` node to its ``last`` is one segmentation. Arcs are sorted by
    start offset within their word, and grouped into ``steps`` in which no two arcs share a node.
    """

    first: np.ndarray
    last: np.ndarray
    source: np.ndarray
    target: np.ndarray
    piece: np.ndarray
    word: np.ndarray
    steps: list[slice]

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalized over all its segmentations."""
        return self._forward(log_probs[self.piece])[self.last]

    def arc_shares(self, log_weights: np.ndarray) -> np.ndarray:
        """Compute each arc's posterior probability with the forward-backward algorithm."""
        forward = self._forward(log_weights)
        backward = self._sweep(
            log_weights, self.last, self.target, self.source, self.steps[::-1]
        )
        arc_scores = forward[self.source] + log_weights + backward[self.target]
        return np.exp(arc_scores - forward[self.last][self.word])

    def _forward(self, log_weights: np.ndarray) -> np.ndarray:
        return self._sweep(
            log_weights, self.first, self.source, self.target, self.steps
        )

    def _sweep(
        self,
        log_weights: np.ndarray,
        start_nodes: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        steps: Sequence[slice],
    ) -> np.ndarray:
        node_scores = np.full(self.last.max(initial=0) + 1, -np.inf)
        node_scores[start_nodes] = 0.0
        for arcs in steps:
            incoming_scores = node_scores[sources[arcs]] + log_weights[arcs]
            node_scores[targets[arcs]] = np.logaddexp(
                node_scores[targets[arcs]], incoming_scores
            )
        return node_scores


class PieceVocabulary:
    """Trie of UTF-8 subword pieces. All single bytes are included, so any word can be segmented."""

    def __init__(self, pieces: Sequence[bytes]):
        single_bytes = (bytes([byte]) for byte in range(256))
        self.pieces = list(dict.fromkeys([*filter(None, pieces), *single_bytes]))
        children: dict[int, int] = {}
        terminal_nodes = []
        for piece in self.pieces:
            node = 0
            for byte in piece:
                node = children.setdefault(node << 8 | byte, len(children) + 1)
            terminal_nodes.append(node)
        self._branches = pd.Index(list(children))
        self._piece_at = np.full(len(children) + 1, -1, np.int32)
        self._piece_at[terminal_nodes] = np.arange(len(terminal_nodes))

    @classmethod
    def from_rank_file(cls, path: str) -> PieceVocabulary:
        """Load a tiktoken file, in which each line holds a Base64-encoded piece and its rank."""
        lines = Path(path).read_bytes().splitlines()
        return cls([base64.b64decode(line.split()[0]) for line in lines if line])

    def __len__(self) -> int:
        return len(self.pieces)

    def lattice(self, words: RaggedArray) -> Lattice:
        """Build the lattice for byte-encoded words, traversing the trie from all offsets at once."""
        byte_to_word = words.row_numbers()
        starts = np.arange(len(words.values))
        remaining_bytes = words.offsets[1:][byte_to_word] - starts
        nodes = np.zeros_like(starts)
        arcs = []
        for length in count(1):
            nodes = (
                self._branches.get_indexer(
                    nodes << 8 | words.values[starts + length - 1]
                )
                + 1
            )
            piece_ids = self._piece_at[nodes]
            matches = np.flatnonzero(piece_ids >= 0)
            arcs.append(
                (starts[matches], np.full(len(matches), length), piece_ids[matches])
            )
            active = np.flatnonzero((nodes > 0) & (remaining_bytes[starts] > length))
            if not len(active):
                break
            starts, nodes = starts[active], nodes[active]

        starts, lengths, piece_ids = map(np.concatenate, zip(*arcs))
        step_keys = (
            (starts - words.offsets[byte_to_word[starts]]) * length + lengths - 1
        )
        order = np.argsort(
            step_keys.astype(np.min_scalar_type(step_keys.max(initial=0))),
            kind="stable",
        )
        starts = starts[order]
        word_indices = byte_to_word[starts]
        step_offsets = [
            *np.flatnonzero(run_start_mask(step_keys[order])).tolist(),
            len(order),
        ]
        return Lattice(
            first=words.offsets[:-1] + np.arange(len(words)),
            last=words.offsets[1:] + np.arange(len(words)),
            source=starts + word_indices,
            target=starts + word_indices + lengths[order],
            piece=piece_ids[order],
            word=word_indices,
            steps=[slice(*bounds) for bounds in pairwise(step_offsets)],
        )

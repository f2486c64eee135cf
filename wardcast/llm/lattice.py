"""Word segmentation lattices over a fixed subword vocabulary, scored with the forward-backward algorithm."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
from sentencepiece import SentencePieceProcessor

from wardcast.llm.arrays import Ragged, runs

WORD_START = b" "


def read_pieces(model_path: str) -> tuple[bytes, ...]:
    """Read a SentencePiece model's lowercase pieces, prepending all single bytes so that any word can be segmented."""
    model = SentencePieceProcessor(model_file=model_path)
    special_checks = (model.is_control, model.is_unknown, model.is_byte)
    texts = (
        model.id_to_piece(i)
        for i in range(len(model))
        if not any(check(i) for check in special_checks)
    )
    encoded = (
        text.encode().replace("▁".encode(), WORD_START)
        for text in texts
        if text == text.lower()
    )
    multibyte_pieces = (
        piece for piece in encoded if len(piece) > 1 and WORD_START not in piece[1:]
    )
    return (*(bytes([code]) for code in range(256)), *multibyte_pieces)


class PieceTrie:
    """A vocabulary trie stored as a transition table. State 0 is the dead state and state 1 is the root."""

    def __init__(self, pieces: Sequence[bytes]):
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        )
        state_ids = {prefix: state_id for state_id, prefix in enumerate(prefixes, 1)}
        self.transitions = np.zeros(
            (len(state_ids) + 1, 256), np.min_scalar_type(len(state_ids))
        )
        parents, last_bytes = zip(
            *((state_ids[prefix[:-1]], prefix[-1]) for prefix in prefixes[1:]),
            strict=True
        )
        self.transitions[parents, last_bytes] = np.arange(2, len(state_ids) + 1)
        self.piece_at = np.full(len(state_ids) + 1, -1)
        self.piece_at[[state_ids[piece] for piece in pieces]] = np.arange(len(pieces))


class Lattice:
    """A segmentation lattice with a node at each byte boundary of each word and an edge for each matching piece.

    Edges with the same length and start offset within their words end at different nodes, so each such group is
    processed in one vectorized step. Weights are log probabilities, with one row per piece and one column per language.
    """

    def __init__(self, trie: PieceTrie, words: Ragged):
        self._firsts = words.offsets[:-1] + np.arange(len(words))
        self._lasts = self._firsts + words.lengths
        edges = [(np.empty(0, np.int64),) * 3]
        starts = np.arange(len(words.values))
        states = np.ones(len(words.values), np.int64)
        max_lengths = words.offsets[1:][words.rows] - starts
        length = 0
        while len(starts):
            states = trie.transitions[states, words.values[starts + length]]
            pieces, length = trie.piece_at[states], length + 1
            matches = np.flatnonzero(pieces >= 0)
            edges.append(
                (starts[matches], np.full(len(matches), length), pieces[matches])
            )
            active = np.flatnonzero((states > 0) & (max_lengths > length))
            starts = starts[active]
            states = states[active]
            max_lengths = max_lengths[active]
        starts, lengths, pieces = map(np.concatenate, zip(*edges, strict=True))
        step_keys = (starts - words.offsets[words.rows[starts]]) * length + lengths
        order = np.argsort(
            step_keys.astype(np.min_scalar_type(step_keys.max(initial=0))),
            kind="stable",
        )
        self._words = words.rows[starts[order]]
        self._pieces = pieces[order]
        self._sources = starts[order] + self._words
        self._targets = self._sources + lengths[order]
        self._steps = [
            slice(*bounds) for bounds in pairwise(runs(step_keys[order]).offsets)
        ]
        self._nodes = len(words.values) + len(words)

    def log_likelihoods(self, weights: np.ndarray) -> np.ndarray:
        """Return each word's log probability in each language, marginalised over all segmentations."""
        return self._sums(
            weights, self._firsts, self._sources, self._targets, iter(self._steps)
        )[self._lasts]

    def expected_counts(
        self, weights: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece per language, given the per-language word counts."""
        forward = self._sums(
            weights, self._firsts, self._sources, self._targets, iter(self._steps)
        )
        backward = self._sums(
            weights, self._lasts, self._targets, self._sources, reversed(self._steps)
        )
        edge_log_probs = (
            forward[self._sources] + weights[self._pieces] + backward[self._targets]
        )
        edge_counts = (
            np.exp(edge_log_probs - forward[self._lasts][self._words])
            * word_counts[self._words]
        )
        return np.stack(
            [
                np.bincount(self._pieces, column, len(weights))
                for column in edge_counts.T
            ],
            axis=1,
        )

    def _sums(
        self,
        weights: np.ndarray,
        origins: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        steps: Iterator[slice],
    ) -> np.ndarray:
        log_sums = np.full((self._nodes, weights.shape[1]), -np.inf)
        log_sums[origins] = 0
        for step in steps:
            incoming = log_sums.take(sources[step], axis=0) + weights.take(
                self._pieces[step], axis=0
            )
            log_sums[targets[step]] = np.logaddexp(
                log_sums.take(targets[step], axis=0), incoming
            )
        return log_sums

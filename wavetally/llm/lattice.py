"""A unigram subword model that marginalizes over all segmentations of a text (Kudo, 2018)."""

from collections.abc import Mapping
from copy import copy
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from wavetally.llm.arrays import buffers, parent_indices, find_runs
from wavetally.llm.vocabulary import PieceTrie

_WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"


def _log_sum_paths(
    sources: np.ndarray,
    targets: np.ndarray,
    depths: np.ndarray,
    weights: np.ndarray,
    num_nodes: int,
) -> np.ndarray:
    """Compute the log-sum-exp of the path weights into each node, vectorized per depth level."""
    order = np.argsort(depths * num_nodes + targets)
    sources = sources[order]
    targets = targets[order]
    weights = weights[order]
    arc_starts, _ = find_runs(targets)
    nodes = targets[arc_starts]
    arc_offsets = np.append(arc_starts, len(targets))
    log_sums = np.zeros(num_nodes)
    for start, width in zip(*find_runs(depths[order[arc_starts]])):
        level = slice(start, start + width)
        arcs = slice(arc_offsets[start], arc_offsets[start + width])
        path_scores = log_sums[sources[arcs]] + weights[arcs]
        log_sums[nodes[level]] = np.logaddexp.reduceat(
            path_scores, arc_starts[level] - arcs.start
        )
    return log_sums


class SubwordModel:
    """Unigram model that samples pieces independently until the end-of-text token.

    ``scores`` maps each piece to the natural log of its weight. The end-of-text token and any
    single bytes missing from the vocabulary get the minimum score, so every text can be
    segmented. The weights are then normalized to sum to one.

    A ``refitted`` model also has an unknown-word token that matches any out-of-vocabulary word.
    """

    def __init__(self, scores: Mapping[bytes, float]):
        min_score = min(scores.values(), default=0.0)
        scores = {bytes([byte]): min_score for byte in range(256)} | dict(scores)
        self._pieces = pa.array(list(scores), pa.binary())
        self._trie = PieceTrie(list(scores))
        self._set_weights(np.array([*scores.values(), min_score, -np.inf]))

    def _set_weights(self, weights: np.ndarray) -> None:
        weights = weights - np.logaddexp.reduce(weights)
        self._log_probs = weights[:-2]
        self.end_log_prob, self.unknown_log_prob = weights[-2:].tolist()

    @classmethod
    def from_sentencepiece(cls, path: str | Path) -> "SubwordModel":
        """Load pieces and scores from a SentencePiece model, mapping word-start markers to spaces.

        Unigram models store log-probabilities, which are used as is. BPE models store negative
        integer ranks, which are converted to probabilities using Zipf's law.
        """
        processor = SentencePieceProcessor(model_file=str(path))
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        ids = [
            i
            for i in range(processor.vocab_size())
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array(processor.get_score(ids))
        if (scores == np.rint(scores)).all():
            scores = -np.log1p(np.minimum(-scores, len(ids)))
        pieces = (
            piece.replace(_WORD_START, " ").encode()
            for piece in processor.id_to_piece(ids)
        )
        return cls(dict(zip(pieces, scores)))

    def extended(self, counts: Mapping[bytes, int], prior_count: int) -> "SubwordModel":
        """Return a model with ``counts`` added, giving existing pieces total weight ``prior_count``."""
        scores = dict(
            zip(self._pieces.to_pylist(), self._log_probs + np.log(prior_count))
        )
        for piece, count in counts.items():
            scores[piece] = np.logaddexp(scores.get(piece, -np.inf), np.log(count))
        return SubwordModel(scores)

    def refitted(self, expected_counts: np.ndarray, num_texts: int) -> "SubwordModel":
        """Return a model re-estimated from ``expected_uses``, with one end-of-text token per text.

        To avoid zero probabilities, one pseudo-count goes to the unknown-word token and another
        is distributed according to the current probabilities.
        """
        with np.errstate(divide="ignore"):
            log_counts = np.log(np.append(expected_counts, num_texts))
        smoothed = np.logaddexp(
            log_counts, np.append(self._log_probs, self.end_log_prob)
        )
        model = copy(self)
        model._set_weights(np.append(smoothed, 0.0))
        return model

    @property
    def size(self) -> int:
        """The number of pieces in the vocabulary."""
        return len(self._pieces)

    def _arcs(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each arc's source, target, text index and piece. An n-byte text has n + 1 nodes."""
        starts, ends, pieces = self._trie.occurrences(data, offsets)
        rows = parent_indices(np.diff(offsets))[starts]
        return starts + rows, ends + rows, rows, pieces

    def log_marginals(self, texts: pa.Array) -> np.ndarray:
        """Return each text's log-probability over all segmentations, excluding end-of-text."""
        data, offsets = buffers(texts)
        sources, targets, rows, pieces = self._arcs(data, offsets)
        start_nodes = offsets + np.arange(len(offsets))
        weights = self._log_probs[pieces]
        forward = _log_sum_paths(
            sources, targets, targets - start_nodes[rows], weights, start_nodes[-1]
        )
        return forward[start_nodes[1:] - 1]

    def word_log_probs(self, words: pa.Array) -> np.ndarray:
        """Return each word's ``log_marginals``, adding the unknown-word path if out of vocabulary."""
        in_vocabulary = pc.is_in(words, self._pieces).to_numpy(zero_copy_only=False)
        unknown_log_probs = np.where(in_vocabulary, -np.inf, self.unknown_log_prob)
        return np.logaddexp(self.log_marginals(words), unknown_log_probs)

    def expected_uses(self, texts: pa.Array, counts: np.ndarray) -> np.ndarray:
        """Compute expected piece counts with forward-backward, weighting texts by ``counts``."""
        data, offsets = buffers(texts)
        sources, targets, rows, pieces = self._arcs(data, offsets)
        start_nodes = offsets + np.arange(len(offsets))
        weights = self._log_probs[pieces]
        end_nodes = start_nodes[rows + 1] - 1
        forward = _log_sum_paths(
            sources, targets, targets - start_nodes[rows], weights, start_nodes[-1]
        )
        backward = _log_sum_paths(
            targets, sources, end_nodes - sources, weights, start_nodes[-1]
        )
        posteriors = np.exp(
            forward[sources] + weights + backward[targets] - forward[end_nodes]
        )
        return np.bincount(pieces, posteriors * counts[rows], self.size)

"""A run-length Burrows-Wheeler transform (BWT) index for streaming matching statistics.

The BWT is run-length encoded, and the suffix array is sampled only at run boundaries (Gagie,
Navarro and Prezza, 2018). Patterns are scanned backwards. While the BWT symbol matches, the
last-to-first (LF) mapping extends the match. On a mismatch, the longest match continues at the
boundary of the nearest run of that symbol above or below, chosen using the suffix array samples
(Boucher et al., 2021).

One index holds many independent *collections* of texts, and patterns are processed in lockstep,
so every operation is a single vectorized NumPy call.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from wavetally.llm.arrays import buffers, run_start_mask, lengths_to_offsets, find_runs

# Bytes are encoded as value + 1, between these two sentinels. Every symbol fits in nine bits.
_END_OF_TEXT, _END_OF_PATTERN = 0, 257
_SYMBOL_BITS = 9


def _concat_with_terminators(
    texts: pa.Array, terminator: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``terminator`` to each text, and return the concatenated symbols and new lengths."""
    data, offsets = buffers(texts)
    return (
        np.insert(data.astype(np.uint16) + 1, offsets[1:], terminator),
        np.diff(offsets) + 1,
    )


def suffix_array(
    symbols: np.ndarray, lengths: np.ndarray, collections: np.ndarray
) -> np.ndarray:
    """Sort the suffixes of multiple texts by collection and content, using prefix doubling.

    ``collections`` holds each symbol's collection id. Only suffixes that are still tied are
    re-sorted, and the order of suffixes that are equal up to their terminators is unspecified.
    """
    size = len(symbols)
    prefix_length = (63 - int(collections.max()).bit_length()) // _SYMBOL_BITS
    keys = collections.astype(np.int64)
    for shift in range(prefix_length):
        keys <<= _SYMBOL_BITS
        keys[: max(size - shift, 0)] |= symbols[shift:]

    suffix_lengths = np.repeat(np.cumsum(lengths), lengths) - np.arange(size)
    order = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    rows = suffixes = np.arange(size)
    while len(rows):
        key_order = np.argsort(keys)
        suffixes = suffixes[key_order]
        starts, tie_counts = find_runs(keys[key_order])
        order[rows], ranks[suffixes] = suffixes, np.repeat(rows[starts], tie_counts)
        tied = np.repeat(tie_counts > 1, tie_counts) & (
            suffix_lengths[suffixes] > prefix_length
        )
        rows, suffixes = rows[tied], suffixes[tied]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_length]
        prefix_length *= 2
    return order


class RunLengthIndex:
    """An index of one or more texts. ``collections`` maps each text to a small non-negative id."""

    def __init__(self, texts: pa.Array, collections: np.ndarray):
        self._text, lengths = _concat_with_terminators(texts, _END_OF_TEXT)
        collections = np.repeat(collections, lengths)
        order = suffix_array(self._text, lengths, collections)
        bwt = collections[order] << _SYMBOL_BITS | self._text[order - 1]

        run_heads = run_start_mask(bwt)
        self._head_bits = np.packbits(
            np.pad(run_heads, (0, -len(run_heads) % 64)), bitorder="little"
        )
        self._head_bits = self._head_bits.view("<u8")
        self._heads_before = lengths_to_offsets(
            np.bitwise_count(self._head_bits).astype(np.int64)
        )
        self._starts = np.flatnonzero(run_heads)
        self._ends = np.append(self._starts[1:], len(order)) - 1
        self._letters = bwt[self._starts]
        self._first_samples, self._last_samples = order[self._starts], order[self._ends]

        # Sort the runs in first-column order and compute each run's LF-mapping offset.
        self._by_letter = np.sort(self._letters * self.n_runs + np.arange(self.n_runs))
        run_order = self._by_letter % self.n_runs
        self._shifts = -self._starts
        self._shifts[run_order] += lengths_to_offsets(
            (self._ends - self._starts + 1)[run_order]
        )[:-1]

    @property
    def n_runs(self) -> int:
        """The number of BWT runs, which grows with distinct content rather than duplicates."""
        return len(self._starts)

    def matching_statistics(
        self, patterns: pa.Array, collections: np.ndarray, max_length: int
    ) -> np.ndarray:
        """Return the longest match length starting at each pattern byte, up to ``max_length``.

        Each pattern is matched against the texts in its own collection. Matches never span texts.
        """
        symbols, lengths = _concat_with_terminators(patterns, _END_OF_PATTERN)
        pattern_windows = sliding_window_view(
            np.pad(symbols, (0, max_length)), max_length
        )
        text_windows = sliding_window_view(
            np.pad(self._text, (0, max_length)), max_length
        )

        longest_first = np.argsort(-lengths)
        positions = np.cumsum(lengths)[longest_first] - 1
        collection_bits = collections[longest_first] << _SYMBOL_BITS
        rows, match_lengths = np.zeros((2, len(lengths)), np.int64)
        statistics = np.zeros(len(symbols), np.int64)
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[1:-1]
        for n_active in active_counts.tolist():
            positions = positions[:n_active] - 1
            rows = rows[:n_active]
            match_lengths = match_lengths[:n_active]
            letters = collection_bits[:n_active] | symbols[positions]
            runs = self._run_of(rows)
            mismatches = np.flatnonzero(self._letters[runs] != letters)
            if len(mismatches):
                runs[mismatches], rows[mismatches], match_lengths[mismatches] = (
                    self._jump(
                        letters[mismatches],
                        runs[mismatches],
                        pattern_windows[positions[mismatches] + 1],
                        text_windows,
                    )
                )
            rows += self._shifts[runs]
            match_lengths += 1
            statistics[positions] = match_lengths
        return np.minimum(statistics[symbols != _END_OF_PATTERN], max_length)

    def _run_of(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's run index, using a rank query on the run-head bit vector."""
        word_indices = rows >> 6
        prefix_bits = self._head_bits[word_indices] << (~rows & 63).view(np.uint64)
        return self._heads_before[word_indices] + np.bitwise_count(prefix_bits) - 1

    def _jump(
        self,
        letters: np.ndarray,
        runs: np.ndarray,
        pattern_windows: np.ndarray,
        text_windows: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Jump to each letter's nearest run above or below, whichever preserves the longer match.

        Returns the run, the row and the longest common prefix (LCP) length, which is -1 if the
        letter does not occur.
        """
        insert_at = self._by_letter.searchsorted(letters * self.n_runs + runs)
        above = self._by_letter.take(insert_at - 1, mode="clip") % self.n_runs
        below = self._by_letter.take(insert_at, mode="clip") % self.n_runs

        def compute_lcp(run: np.ndarray, samples: np.ndarray) -> np.ndarray:
            is_mismatch = text_windows[samples[run]] != pattern_windows
            is_mismatch[:, -1] = True
            return np.where(
                self._letters[run] == letters, is_mismatch.argmax(axis=1), -1
            )

        lcp_above = compute_lcp(above, self._last_samples)
        lcp_below = compute_lcp(below, self._first_samples)
        use_above = lcp_above >= lcp_below
        rows = np.where(use_above, self._ends[above], self._starts[below])
        return np.where(use_above, above, below), rows, np.maximum(lcp_above, lcp_below)

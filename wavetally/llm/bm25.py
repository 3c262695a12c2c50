"""A BM25 inverted index with block-max WAND search (Ding and Suel, 2011).

A query keeps a cursor in the posting list of each of its terms. Each step uses the lists' maximum
impacts to select the *pivot*, the first document that could reach the threshold. The maximum
impacts of the blocks around the pivot then determine whether to score it or skip to the end of
those blocks. Steps are vectorized across thousands of queries, so each takes a few NumPy calls.

All posting lists use the same document IDs as block boundaries (Dimopoulos et al., 2013). A query
can therefore sum its block maxima up front and start at the first block that could contain a match.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from wavetally.llm.arrays import (
    batch_slices,
    run_start_mask,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
)

K1 = 1.2
B = 0.75
BLOCK_ENTRIES = 4

_ROUNDING_TOLERANCE = 1e-7
_BATCH_BLOCKS = 200_000


@dataclass(frozen=True)
class Statistics:
    """Document count (``entries``), word count and per-term document frequency (``holders``)."""

    entries: int
    words: int
    holders: pd.Series

    @classmethod
    def count(cls, hashes: np.ndarray, lengths: np.ndarray) -> "Statistics":
        """Compute collection statistics from flattened term hashes and document lengths."""
        postings = pd.DataFrame(
            {"term": hashes, "entry": parent_indices(lengths)}
        ).drop_duplicates()
        return cls(len(lengths), len(hashes), postings["term"].value_counts())


class Bm25Index:
    """An inverted index built from flattened term hashes and document lengths.

    Scores are normalized by each document's score against itself, so they lie between 0 and 1 and
    one threshold applies to all documents. ``statistics`` may come from a larger collection.
    """

    def __init__(self, hashes: np.ndarray, lengths: np.ndarray, statistics: Statistics):
        self._size = num_docs = len(lengths)
        vocabulary, terms = np.unique(hashes, return_inverse=True)
        keys, term_freqs = np.unique(
            terms * (num_docs + 1) + parent_indices(lengths), return_counts=True
        )
        terms, doc_ids = np.divmod(keys, num_docs + 1)
        doc_freqs = np.bincount(terms)
        global_doc_freqs = statistics.holders.loc[vocabulary].to_numpy()
        idf = np.log1p(
            (statistics.entries - global_doc_freqs + 0.5) / (global_doc_freqs + 0.5)
        )
        length_norms = K1 * (
            1 - B + B * lengths * statistics.entries / max(statistics.words, 1)
        )
        scores = (
            idf[terms] * term_freqs * (K1 + 1) / (term_freqs + length_norms[doc_ids])
        )
        impacts = scores / np.bincount(doc_ids, scores)[doc_ids]

        # Terminate each posting list with a sentinel past the last document.
        ends = np.cumsum(doc_freqs)
        sentinels = np.arange(len(doc_freqs)) * (num_docs + 1) + num_docs
        self._keys = np.insert(keys, ends, sentinels)
        self._impacts = np.insert(impacts, ends, 0)
        terms, self._entries = np.divmod(self._keys, num_docs + 1)
        self._vocabulary = pd.Index(vocabulary)
        self._heads = lengths_to_offsets(doc_freqs + 1)[:-1]
        self._list_max = np.maximum.reduceat(self._impacts, self._heads)[terms]
        block_starts, block_sizes = find_runs(terms, self._entries // BLOCK_ENTRIES)
        self._block_of = parent_indices(block_sizes)
        self._block_max = np.maximum.reduceat(self._impacts, block_starts)
        self._block_number = self._entries[block_starts] // BLOCK_ENTRIES
        self._list_blocks = np.bincount(terms[block_starts[self._block_max > 0]])[terms]
        self._by_entry = np.argsort(self._entries)
        self._entry_ranks = np.argsort(self._by_entry)

    def search(
        self,
        hashes: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        threshold: float,
    ) -> list[tuple[int, int, float]]:
        """Return (query, document, score) for every match scoring at least ``threshold``.

        Query i is the set of terms in ``hashes[starts[i] : starts[i] + lengths[i]]``.
        """
        terms = self._vocabulary.get_indexer(hashes)[concat_ranges(starts, lengths)]
        in_vocab = terms >= 0
        queries, cursors = self._sort(
            parent_indices(lengths)[in_vocab], self._heads[terms[in_vocab]]
        )
        distinct = run_start_mask(queries, cursors)
        min_score = threshold - _ROUNDING_TOLERANCE
        queries, cursors = self._start(queries[distinct], cursors[distinct], min_score)
        matches: list[tuple[int, int, float]] = []
        while len(cursors):
            queries, cursors = self._step(
                *self._sort(queries, cursors), min_score, matches
            )
        return matches

    def _start(
        self, queries: np.ndarray, cursors: np.ndarray, min_score: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each query's cursors to the first block whose upper bound meets ``min_score``."""
        starts, sizes = find_runs(queries)
        block_counts = self._list_blocks[cursors]
        num_blocks = self._size // BLOCK_ENTRIES + 1
        targets = np.empty(len(starts), np.int64)
        for batch in batch_slices(
            np.add.reduceat(block_counts, starts) + num_blocks, _BATCH_BLOCKS
        ):
            cursor_idx = concat_ranges(starts[batch], sizes[batch])
            blocks = concat_ranges(
                self._block_of[cursors[cursor_idx]], block_counts[cursor_idx]
            )
            flat_idx = np.repeat(
                parent_indices(sizes[batch]) * num_blocks, block_counts[cursor_idx]
            )
            flat_idx += self._block_number[blocks]
            upper_bounds = np.bincount(
                flat_idx, self._block_max[blocks], len(sizes[batch]) * num_blocks
            )
            is_candidate = upper_bounds.reshape(-1, num_blocks) >= min_score
            targets[batch] = np.where(
                is_candidate.any(1), is_candidate.argmax(1) * BLOCK_ENTRIES, self._size
            )
        targets = np.repeat(targets, sizes)
        is_active = targets < self._size
        queries = queries[is_active]
        cursors = self._seek(cursors[is_active], targets[is_active])
        is_active = self._entries[cursors] < self._size
        return queries[is_active], cursors[is_active]

    def _sort(
        self, queries: np.ndarray, cursors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort each query's cursors by their current document ID."""
        packed = np.sort(queries << 32 | self._entry_ranks[cursors])
        return packed >> 32, self._by_entry[packed & 0xFFFFFFFF]

    def _seek(self, cursors: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Advance each cursor to the first posting at or after its target document ID."""
        distances = targets - self._entries[cursors]
        to_advance = np.flatnonzero(distances > 0)
        cursors[to_advance] = self._keys.searchsorted(
            self._keys[cursors[to_advance]] + distances[to_advance]
        )
        return cursors

    def _step(
        self, queries: np.ndarray, cursors: np.ndarray, min_score: float, matches: list
    ) -> tuple[np.ndarray, np.ndarray]:
        """Process one pivot per query, append hits to ``matches`` and return the active cursors."""
        starts, sizes = find_runs(queries)
        doc_ids = np.append(self._entries[cursors], self._size)
        upper_bounds = np.cumulative_sum(self._list_max[cursors], include_initial=True)
        pivot_idx = upper_bounds.searchsorted(upper_bounds[starts] + min_score) - 1
        has_pivot = pivot_idx < starts + sizes
        cursor_pivots = np.repeat(np.where(has_pivot, doc_ids[pivot_idx], -1), sizes)

        prefix_idx = np.flatnonzero(doc_ids[:-1] <= cursor_pivots)
        prefix_starts, prefix_sizes = find_runs(queries[prefix_idx])
        starts, sizes, pivots = (
            starts[has_pivot],
            sizes[has_pivot],
            doc_ids[pivot_idx[has_pivot]],
        )
        advanced = self._seek(cursors[prefix_idx], cursor_pivots[prefix_idx])
        is_candidate = (
            np.add.reduceat(self._block_max[self._block_of[advanced]], prefix_starts)
            >= min_score
        )

        to_score = concat_ranges(
            prefix_starts[is_candidate], prefix_sizes[is_candidate]
        )
        to_score = to_score[
            self._entries[advanced[to_score]] == cursor_pivots[prefix_idx[to_score]]
        ]
        query_idx = prefix_starts.searchsorted(to_score, "right") - 1
        scores = np.bincount(
            query_idx, self._impacts[advanced[to_score]], len(prefix_starts)
        )
        hits = scores >= min_score
        matches.extend(
            zip(*(v[hits].tolist() for v in (queries[starts], pivots, scores)))
        )

        next_cursor_doc = np.where(
            prefix_sizes < sizes, doc_ids[starts + prefix_sizes], self._size
        )
        next_block_doc = np.minimum(
            (pivots // BLOCK_ENTRIES + 1) * BLOCK_ENTRIES, self._size
        )
        targets = np.where(
            is_candidate, pivots + 1, np.minimum(next_block_doc, next_cursor_doc)
        )
        cursors[prefix_idx] = self._seek(advanced, np.repeat(targets, prefix_sizes))
        is_active = (cursor_pivots >= 0) & (self._entries[cursors] < self._size)
        return queries[is_active], cursors[is_active]

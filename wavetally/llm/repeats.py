"""Deduplicate long passages across documents using run-length indexes.

A *window* is ``min_length`` consecutive bytes. An index of the whole corpus would not fit on one
machine, so identical windows are first shuffled to the same partition:

1. A window's *anchor* is its minimizer: the minimum hash of its half-length substrings. Identical
   windows therefore have the same anchor. A global count (``Census``) finds the anchors shared by
   multiple documents and assigns each a bucket (the ``home`` column) based on one occurrence.
2. Adjacent windows in the same bucket are merged and shuffled as one passage.
3. Within a bucket, passages from earlier documents are indexed and passages from later ones are
   matched against the index. A matching statistic of ``min_length`` marks a window as a duplicate.
   Hashes are only used for partitioning, so the result is exact.

Anchors in more than ``GROUP_DOCUMENTS`` documents are salted to limit skew. Each salted bucket
marks its own duplicates and emits its first copy of each window. Those copies go through the same
steps, with the whole window as the anchor, until no salting is needed.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavetally.folders import scratch_folder
from wavetally.functions.sql import let
from wavetally.llm.arrays import (
    GOLDEN_RATIO_64,
    batch_slices,
    buffers,
    run_start_mask,
    extract_byte_ranges,
    mix64,
    uint64_windows,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    chunk_slices,
    find_true_runs,
)
from wavetally.llm.census import Census, GlobalKeyTotals
from wavetally.llm.corpus import (
    join_findings,
    document_key,
    hash_partition_id,
    with_join_hint,
    checkpoint_table,
    text_bytes,
)
from wavetally.llm.run_length_index import RunLengthIndex
from wavetally.operators.frames import project, summarize, union_all

BLOCK_ANCHORS = 1_200_000
HOME_BYTES = 4096
GROUP_DOCUMENTS = 256
INDEX_BYTES = 512 * 1024

# Split passages into pieces of this many windows, so each vectorized step advances many pieces.
_WINDOWS_PER_PIECE = 256
_PASSAGES_SCHEMA = (
    "doc_id long, version long, start long, home long, salted boolean, data binary"
)
_FINDINGS_SCHEMA = "doc_id long, version long, start long, length long, data binary"


def _substring_hashes(data: np.ndarray, length: int, padding: int) -> np.ndarray:
    """Hash the ``length`` bytes at every position, including ``padding`` positions past the end."""
    size = len(data) + padding
    chunks = mix64(uint64_windows(data, padding + length) << 8 * max(8 - length, 0))
    hashes = np.zeros(size, np.uint64)
    for shift in (*range(0, length - 8, 8), max(length - 8, 0)):
        hashes *= GOLDEN_RATIO_64
        hashes += chunks[shift : shift + size]
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _coverage_mask(size: int, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    mask = np.zeros(size, bool)
    mask[concat_ranges(starts, lengths)] = True
    return mask


def _to_document_positions(
    rows: pa.Table, offsets: np.ndarray, positions: np.ndarray
) -> dict[str, np.ndarray]:
    """Map positions in the rows' concatenated bytes to document keys and document offsets."""
    row_ids = np.searchsorted(offsets, positions, "right") - 1
    columns = {
        name: rows[name].to_numpy()[row_ids] for name in ("doc_id", "version", "start")
    }
    return columns | {"start": columns["start"] + positions - offsets[row_ids]}


@dataclass(frozen=True)
class _RepeatSearchWorker:
    """Executor-side search logic for windows of ``length`` bytes and anchors of ``seed`` bytes."""

    length: int
    seed: int
    block_anchors: int

    @property
    def block_bytes(self) -> int:
        return self.block_anchors * min(self.length - self.seed + 2, 32) // 2

    def _anchors(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start, size and anchor of each run of windows that share an anchor."""
        width = self.length - self.seed + 1
        anchors = _sliding_minimum(_substring_hashes(data, self.seed, width), width)
        limits = np.maximum(offsets[1:] - self.length + 1, offsets[:-1])
        boundaries = run_start_mask(anchors)
        boundaries[offsets] = boundaries[limits] = True
        boundaries = np.flatnonzero(boundaries)
        starts = boundaries[:-1]
        sizes = np.diff(boundaries)
        in_bounds = starts < limits[np.searchsorted(offsets, starts, "right") - 1]
        return starts[in_bounds], sizes[in_bounds], mix64(anchors[starts[in_bounds]])

    def list_anchors(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return each document's distinct anchors, with bucket ids hashed from their locations."""
        results = []
        for chunk in chunk_slices(block["data"]):
            data, offsets = buffers(block["data"][chunk])
            starts, _, anchors = self._anchors(data, offsets)
            locations = _to_document_positions(block[chunk], offsets, starts)
            doc_hashes = mix64(locations["doc_id"])
            buckets = mix64(
                doc_hashes
                + GOLDEN_RATIO_64
                + (locations["start"] // HOME_BYTES).astype(np.uint64)
            )
            results.append((anchors + doc_hashes, anchors, buckets.astype(np.uint32)))
        dedup_keys, anchors, buckets = map(np.concatenate, zip(*results))
        order = np.argsort(dedup_keys)
        group_starts, _ = find_runs(dedup_keys[order], anchors[order])
        return anchors[order[group_starts]], np.minimum.reduceat(
            buckets[order], group_starts
        )

    def cut_passages(self, rows: pa.Table, totals: GlobalKeyTotals) -> pa.Table:
        """Extract windows whose anchor occurs in multiple documents, and assign them to buckets."""
        data, offsets = buffers(rows["data"])
        starts, sizes, anchors = self._anchors(data, offsets)
        doc_counts, buckets = totals.of(anchors)
        shared = doc_counts > 1
        starts, sizes, doc_counts, buckets = (
            v[shared] for v in (starts, sizes, doc_counts, buckets)
        )

        # Round up to a power of two, so adjacent anchors with similar counts stay in one bucket.
        num_salts = 2 ** np.ceil(
            np.log2(np.maximum(doc_counts / GROUP_DOCUMENTS, 1))
        ).astype(np.uint64)
        salt = (
            mix64(_to_document_positions(rows, offsets, starts)["doc_id"]) % num_salts
        )
        buckets = (num_salts + salt) << 32 | buckets

        gaps = starts - lengths_to_offsets(sizes)[:-1]
        group_starts, _ = find_runs(buckets, gaps)
        lengths = np.add.reduceat(sizes, group_starts) + self.length - 1
        columns = {
            "home": buckets[group_starts].view(np.int64),
            "salted": num_salts[group_starts] > 1,
            "data": extract_byte_ranges(data, starts[group_starts], lengths),
        }
        return pa.table(
            _to_document_positions(rows, offsets, starts[group_starts]) | columns
        )

    def mark(self, passages: pa.Table) -> pa.Table:
        """Find the duplicate windows within each bucket.

        A bucket's documents are ranked by id. Step k indexes the first half of every 2^(k+1)
        documents and matches the second half against it. A window's first copy is never marked, so
        it is compared with all later copies. Each step can therefore skip windows that are already
        marked or whose anchor is missing from the other half.
        """
        passages = passages.sort_by([("home", "ascending"), ("doc_id", "ascending")])
        data, offsets = buffers(passages["data"])
        buckets = passages["home"].to_numpy()
        group_starts, group_sizes = find_runs(buckets)
        ranks = np.cumsum(run_start_mask(buckets, passages["doc_id"].to_numpy()))
        ranks -= np.repeat(ranks[group_starts], group_sizes)

        starts, sizes, anchors = self._anchors(data, offsets)
        row_ids = np.searchsorted(offsets, starts, "right") - 1
        window_mask = _coverage_mask(len(data), starts, sizes)
        unmarked = window_mask.copy()
        active_runs = np.argsort(anchors, kind="stable")
        for step in range(int(ranks.max()).bit_length()):
            collections = np.cumsum(run_start_mask(buckets, ranks >> (step + 1)))
            is_query = (ranks >> step & 1) == 1
            active_rows = row_ids[active_runs]
            group_starts, group_sizes = find_runs(
                anchors[active_runs], collections[active_rows]
            )
            in_both_halves = (
                ~is_query[active_rows[group_starts]]
                & is_query[active_rows[group_starts + group_sizes - 1]]
            )
            candidates = active_runs[np.repeat(in_both_halves, group_sizes)]
            candidate_mask = unmarked & _coverage_mask(
                len(data), starts[candidates], sizes[candidates]
            )
            for duplicates in self._stream(
                data, offsets, candidate_mask, collections, is_query
            ):
                unmarked[duplicates] = False
            active_runs = active_runs[
                np.logical_or.reduceat(unmarked, starts)[active_runs]
            ]

        def build_spans(mask: np.ndarray, with_data: bool) -> pa.Table:
            starts, sizes = find_true_runs(mask)
            lengths = sizes + self.length - 1
            text = (
                extract_byte_ranges(data, starts, lengths)
                if with_data
                else pa.nulls(len(sizes), "binary")
            )
            return pa.table(
                _to_document_positions(passages, offsets, starts)
                | {"length": lengths, "data": text}
            )

        salted = np.repeat(passages["salted"].to_numpy(), np.diff(offsets))
        return pa.concat_tables(
            [
                build_spans(window_mask & ~unmarked, False),
                build_spans(unmarked & salted, True),
            ]
        )

    def _stream(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        window_mask: np.ndarray,
        collections: np.ndarray,
        is_query: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Yield the positions of query windows that occur in their collection's earlier passages."""
        starts, sizes = find_true_runs(window_mask)
        piece_counts = -(-sizes // _WINDOWS_PER_PIECE)
        piece_offsets = concat_ranges(0, piece_counts) * _WINDOWS_PER_PIECE
        starts = np.repeat(starts, piece_counts) + piece_offsets
        lengths = (
            np.minimum(
                np.repeat(sizes, piece_counts) - piece_offsets, _WINDOWS_PER_PIECE
            )
            + self.length
            - 1
        )
        row_ids = np.searchsorted(offsets, starts, "right") - 1
        collections = collections[row_ids]
        is_query = is_query[row_ids]

        group_starts, group_sizes = find_runs(collections)
        for batch in batch_slices(
            np.add.reduceat(lengths, group_starts), 2 * INDEX_BYTES
        ):
            piece_ids = concat_ranges(group_starts[batch], group_sizes[batch])
            indexed_ids, query_ids = (
                piece_ids[~is_query[piece_ids]],
                piece_ids[is_query[piece_ids]],
            )
            base = collections[piece_ids[0]]
            texts, patterns = (
                extract_byte_ranges(data, starts[ids], lengths[ids])
                for ids in (indexed_ids, query_ids)
            )
            index = RunLengthIndex(texts, collections[indexed_ids] - base)
            match_lengths = index.matching_statistics(
                patterns, collections[query_ids] - base, self.length
            )
            yield concat_ranges(starts[query_ids], lengths[query_ids])[
                match_lengths == self.length
            ]


def _run_search_pass(texts: DataFrame, worker: _RepeatSearchWorker) -> DataFrame:
    """Return duplicate spans (with null ``data``) and the passages that need another pass."""
    census = Census.over(texts, worker.block_bytes)
    passages = census.run(worker.list_anchors, worker.cut_passages, _PASSAGES_SCHEMA)
    shards = census.by_part(
        passages.withColumn("part", hash_partition_id("home", census.parts))
    )
    return shards.applyInArrow(lambda shard: worker.mark(shard), _FINDINGS_SCHEMA)


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans into one sorted array per document."""
    window_prefix = (
        "PARTITION BY key ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    spans = project(spans, "start", key="struct(doc_id, version)", end="start + length")
    spans = project(
        spans, "*", opens=f"start > max(end) OVER ({window_prefix} 1 PRECEDING)"
    )
    spans = project(
        spans, "*", run="count_if(opens) OVER (PARTITION BY key ORDER BY start, end)"
    )
    merged = summarize(spans, ["key", "run"], start="min(start)", end="max(end)")
    return summarize(
        merged, ["key"], repeats="sort_array(collect_list(struct(start, end)))"
    )


def _find_repeats(docs: DataFrame, min_length: int, block_anchors: int) -> DataFrame:
    keyed_docs = docs.select(document_key().alias("key"), text_bytes().alias("data"))
    pending = project(keyed_docs, "key.*", "data", start="0L").where(
        "doc_id IS NOT NULL"
    )
    worker = _RepeatSearchWorker(min_length, (min_length + 1) // 2, block_anchors)
    duplicate_spans = []
    with scratch_folder(docs.sparkSession, "repeats") as scratch_dir:
        for step in count():
            findings = checkpoint_table(
                _run_search_pass(pending, worker), scratch_dir, f"findings-{step}"
            )
            duplicate_spans.append(findings.where("data IS NULL"))
            pending = findings.where("data IS NOT NULL").drop("length")
            if pending.isEmpty():
                break
            worker = replace(worker, seed=min_length)
        return checkpoint_table(_merge_spans(union_all(duplicate_spans)))


def remove_repeats(
    docs: DataFrame, min_length: int = 50, block_anchors: int = BLOCK_ANCHORS
) -> DataFrame:
    """Remove every ``min_length``-byte window that also occurs in a document with a smaller id.

    Texts are compared as UTF-8 bytes before any removal, so the first copy of a passage is
    always kept. Adds two columns: ``repeats``, the maximal removed spans as byte offsets
    (``start`` inclusive, ``end`` exclusive), and ``kept``, the remaining bytes. ``kept`` is
    binary because a span boundary may split a multi-byte character.

    Each task processes a block of about ``block_anchors`` anchors. Larger blocks produce the same
    result with fewer tasks and messages, but need more memory in the Python workers.

    Nothing is removed from null, empty or short texts. Rows with a null id are excluded from
    matching. Repeats within one text, or between rows that share an id, do not count as
    duplicates. An empty corpus returns no rows.
    """
    if min_length < 2:
        raise ValueError("min_length must be at least 2")
    repeats = _find_repeats(docs, min_length, block_anchors)
    repeats = with_join_hint(repeats, "80 + 32 * size(repeats)")
    docs = join_findings(docs, repeats, "repeats").withColumn("kept", text_bytes())
    segments_sql = (
        "zip_with(concat(array(0L), repeats.end), concat(repeats.start, array(length(data))), "
        "(first, stop) -> string(substring(data, int(first) + 1, int(stop - first))))"
    )
    # Bind the bytes once to avoid copying the whole text for every span.
    deduplicated_sql = let("data", "kept", f"binary(array_join({segments_sql}, ''))")
    return docs.withColumn("kept", F.expr(deduplicated_sql))

"""Jaccard self-join on word shingles, with adaptive prefix filtering (Wang et al., 2012).

Each set of n shingles is sorted by ascending corpus frequency. Its prefix for m matches is its
first ``n - ceil(threshold * n) + m`` shingles. The prefixes of two similar sets share at least
``min(m1, m2)`` shingles, so each set can choose the m with the lowest estimated cost without
causing false negatives.

Document pairs are never shuffled. Sets of equal size that differ only in shingles unique to one
document have the same links, so they share a *fingerprint* and are deduplicated to a single
representative. This covers both exact duplicates and pages generated from the same template.
The remaining sets are bucketed by likely similarity into *cells* of bounded size. The prefix
filter first selects candidate cell pairs and then, within each pair's task, the candidate set
pairs to verify. A task emits only each set's link count and minimum reachable document ID.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavetally.folders import scratch_folder
from wavetally.llm.arrays import (
    batch_slices,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
    chunk_slices,
)
from wavetally.llm.census import Census, GlobalKeyTotals
from wavetally.llm.components import connected_components
from wavetally.llm.corpus import (
    filter_by_ids,
    with_join_hint,
    checkpoint_table,
    text_bytes,
)
from wavetally.llm.words import build_shingle_sets
from wavetally.operators.frames import project, summarize

BLOCK_BYTES = 12 * 1024 * 1024
CELL_SHINGLES = 256 * 1024
CELL_SETS = 512
MAX_MATCHES = 8

_TILE_COLUMNS = 2048
_SIGNATURE_SCHEMA = pa.schema(
    {
        "fingerprint": pa.binary(),
        "links_twins": pa.bool_(),
        "anchor": pa.int64(),
        "matches": pa.int32(),
        "prefix": pa.list_(pa.int64()),
    }
)
_SETS_SCHEMA = (
    "doc_id long, n_shingles long, data binary, "
    "fingerprint binary, links_twins boolean, anchor long, matches int, prefix array<long>"
)
_LINKS_SCHEMA = "fingerprint binary, doc_id long, reaches long, links long"


def choose_prefix_matches(frequencies: np.ndarray, overlap: int) -> int:
    """Choose the number of prefix matches to require for a set with minimum overlap ``overlap``.

    ``frequencies`` holds the set's shingle frequencies in ascending order. Each extra match
    scans one more posting list but requires more postings per candidate, leaving fewer to verify.
    """
    matches = np.arange(1, min(MAX_MATCHES, overlap) + 1)
    postings = np.cumsum(frequencies - 1)[len(frequencies) - overlap + matches - 1]
    candidates = postings / matches
    return int(matches[np.argmin(postings + candidates * len(frequencies))])


def _compute_signature(
    shingles: np.ndarray, frequencies: np.ndarray, threshold: Fraction
) -> dict:
    """Compute a set's signature, omitting shingles unique to the document from its prefix.

    The anchor is the minimum hash among the set's more frequent shingles. Edits produce rare
    shingles, so nearly all variants of a text get the same anchor.
    """
    order = np.lexsort((shingles, frequencies))
    shingles = shingles[order].view(np.int64)
    frequencies = frequencies[order]
    size = len(shingles)
    num_unique = int(np.searchsorted(frequencies, 2))
    overlap = math.ceil(threshold * size)
    matches = choose_prefix_matches(frequencies, overlap)
    return {
        "fingerprint": blake2b(
            np.append(shingles[num_unique:], size), digest_size=16
        ).digest(),
        "links_twins": size - num_unique >= threshold * (size + num_unique),
        "anchor": shingles[2 * frequencies > frequencies[size // 2]].min(),
        "matches": matches,
        "prefix": shingles[num_unique : size - overlap + matches],
    }


def _pairwise_overlaps(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise set intersection sizes by tiled multiplication of the incidence matrix."""
    order = np.argsort(values)
    starts, counts = find_runs(values[order])
    starts = starts[counts > 1]
    counts = counts[counts > 1]
    set_indices = parent_indices(sizes)[order]
    overlaps = np.zeros((len(sizes), len(sizes)), np.int64)
    for columns in batch_slices(np.ones_like(counts), _TILE_COLUMNS):
        tile = np.zeros((len(sizes), len(counts[columns])), np.float32)
        tile[
            set_indices[concat_ranges(starts[columns], counts[columns])],
            parent_indices(counts[columns]),
        ] = 1
        overlaps += (tile @ tile.T).astype(np.int64)
    return overlaps


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with its component's minimum row index."""
    labels = np.arange(len(adjacency))
    while True:
        new_labels = np.where(adjacency, labels, labels[:, None]).min(
            axis=1, initial=len(adjacency)
        )
        if (new_labels == labels).all():
            return labels
        labels = new_labels[new_labels]


@dataclass(frozen=True)
class _JaccardJoinWorker:
    """Executor-side join logic for a given shingle width and similarity threshold."""

    width: int
    threshold: Fraction

    def list_shingles(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        texts = block["data"]
        shingles = np.concatenate(
            [
                build_shingle_sets(texts[chunk], self.width)[0]
                for chunk in chunk_slices(texts)
            ]
        )
        return shingles, np.zeros(len(shingles), np.uint32)

    def sign(self, docs: pa.Table, totals: GlobalKeyTotals) -> pa.Table:
        """Compute a signature for each document with enough shared shingles to be a candidate."""
        shingles, sizes = build_shingle_sets(docs["data"], self.width)
        frequencies, _ = totals.of(shingles)
        shared_counts = np.bincount(
            parent_indices(sizes)[frequencies > 1], minlength=len(sizes)
        )
        min_overlaps = np.array(
            [math.ceil(self.threshold * size) for size in sizes.tolist()]
        )
        has_id = docs["doc_id"].is_valid().to_numpy()
        is_candidate = has_id & (sizes > 0) & (shared_counts >= min_overlaps)

        offsets = lengths_to_offsets(sizes)
        signatures: list[dict] = [{}] * len(sizes)
        for row in np.flatnonzero(is_candidate):
            doc_slice = slice(offsets[row], offsets[row + 1])
            signatures[row] = _compute_signature(
                shingles[doc_slice], frequencies[doc_slice], self.threshold
            )
        signature_table = pa.Table.from_pylist(signatures, _SIGNATURE_SCHEMA)
        texts = docs["data"].take(pa.array(np.arange(len(sizes)), mask=~is_candidate))
        columns = [docs["doc_id"], sizes, texts]
        names = ["doc_id", "n_shingles", "data"]
        return pa.table(
            columns + signature_table.columns, names + signature_table.column_names
        )

    def verify(self, sets: pa.Table) -> pa.Table:
        """Verify candidate pairs within one cell or across two, and summarize each set's links."""
        sets = sets.sort_by("doc_id")
        cells = sets["cell"].to_numpy()
        matches = sets["matches"].to_numpy()
        prefixes = sets["prefix"].combine_chunks()
        prefix_overlaps = _pairwise_overlaps(
            prefixes.flatten().to_numpy(), prefixes.value_lengths().to_numpy()
        )
        sides = np.arange(len(cells)) if (cells == cells[0]).all() else cells
        candidates = (prefix_overlaps >= np.minimum.outer(matches, matches)) & (
            sides[:, None] != sides
        )

        has_candidate = candidates.any(axis=1)
        sets = sets.filter(has_candidate)
        candidates = candidates[has_candidate][:, has_candidate]
        shingles, sizes = build_shingle_sets(sets["data"], self.width)
        intersection_sizes = _pairwise_overlaps(shingles, sizes)
        union_sizes = np.add.outer(sizes, sizes) - intersection_sizes
        is_similar = (
            intersection_sizes * self.threshold.denominator
            >= union_sizes * self.threshold.numerator
        )
        adjacency = candidates & is_similar
        columns = {
            "fingerprint": sets["fingerprint"],
            "doc_id": sets["doc_id"],
            "reaches": sets["doc_id"].take(_label_components(adjacency)),
            "links": adjacency @ sets["copies"].to_numpy(),
        }
        return pa.table(columns).filter(adjacency.any(axis=1))


def _deduplicate_and_assign_cells(candidates: DataFrame, folder: str) -> DataFrame:
    """Deduplicate sets by fingerprint and assign them to cells by anchor, salting skewed anchors."""
    passthrough_cols = (
        "n_shingles",
        "links_twins",
        "anchor",
        "matches",
        "prefix",
        "data",
    )
    deduplicated = summarize(
        candidates,
        ["fingerprint"],
        doc_id="min(doc_id)",
        copies="count(*)",
        **{name: f"first({name})" for name in passthrough_cols},
    )
    deduplicated = checkpoint_table(deduplicated, folder, "distinct")
    load_expr = f"sum(greatest(n_shingles / {CELL_SHINGLES}D, 1 / {CELL_SETS}D))"
    skewed_anchors = summarize(
        deduplicated, ["anchor"], cells=f"ceil({load_expr})"
    ).where("cells > 1")
    salted = deduplicated.join(
        with_join_hint(checkpoint_table(skewed_anchors, folder, "crowded")),
        "anchor",
        "left",
    )
    cell_expr = "xxhash64(anchor, pmod(xxhash64(fingerprint), coalesce(cells, 1)))"
    return salted.withColumn("cell", F.expr(cell_expr))


def _find_candidate_cell_pairs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Find cell pairs that share enough prefix shingles between sets of compatible sizes."""
    postings = summarize(
        project(sets, "cell", "matches", "n_shingles", shingle="explode(prefix)"),
        ["shingle", "cell"],
        holders="count(*)",
        matches="min(matches)",
        smallest=f"min(n_shingles) * {threshold.numerator}",
        largest=f"max(n_shingles) * {threshold.denominator}",
    )
    join_condition = F.expr(
        "a.shingle = b.shingle AND a.smallest <= b.largest AND b.smallest <= a.largest "
        "AND (a.cell < b.cell OR a.cell = b.cell AND a.holders > 1)"
    )
    joined = postings.alias("a").join(postings.alias("b").hint("merge"), join_condition)
    joined = project(
        joined, one="a.cell", other="b.cell", matches="least(a.matches, b.matches)"
    )
    return summarize(joined, ["one", "other"], enough="count(*) >= min(matches)").where(
        "enough"
    )


def _find_links(sets: DataFrame, worker: _JaccardJoinWorker) -> DataFrame:
    pairs = _find_candidate_cell_pairs(sets, worker.threshold)
    pair_cells = project(
        pairs, "one", "other", cell="explode(array_distinct(array(one, other)))"
    )
    members = sets.select(
        "cell", "fingerprint", "doc_id", "copies", "matches", "prefix", "data"
    )
    grouped = pair_cells.join(members.hint("merge"), "cell").groupBy("one", "other")
    return grouped.applyInArrow(lambda group: worker.verify(group), _LINKS_SCHEMA)


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A shingle is ``width``
    consecutive words, or all words of a shorter text, and is compared by its 64-bit hash. Each
    task counts shingles for ``block_bytes`` of text. Larger blocks produce the same result with
    fewer tasks and messages, but need more memory in the Python workers.

    Returns one row per input row, with only these columns: ``doc_id``, ``n_shingles``,
    ``component_id`` (the minimum ID in the connected component) and ``n_links`` (the number of
    other rows it is linked to).

    Rows with no words or a null ID are never linked. Duplicate rows are linked like any other
    exact duplicates. An empty corpus returns no rows.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("the width must be positive and the threshold in (0, 1]")
    worker = _JaccardJoinWorker(width, Fraction(threshold).limit_denominator(1_000_000))
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("data"))

    with scratch_folder(docs.sparkSession, "jaccard") as folder:
        shingle_counter = Census.over(texts, block_bytes, dealt_by=("doc_id", "data"))
        signatures = checkpoint_table(
            shingle_counter.run(worker.list_shingles, worker.sign, _SETS_SCHEMA),
            folder,
            "described",
        )
        candidates = signatures.where("fingerprint IS NOT NULL")
        sets = _deduplicate_and_assign_cells(candidates, folder)
        links = checkpoint_table(_find_links(sets, worker), folder, "links")
        components = connected_components(
            project(links, a="doc_id", b="reaches"), folder
        )

        degrees = summarize(links, ["fingerprint"], links="sum(links)")
        fingerprint_groups = project(
            project(sets, "fingerprint", "copies", "links_twins", node="doc_id")
            .join(degrees.hint("merge"), "fingerprint", "left")
            .join(components.hint("merge"), "node", "left"),
            "fingerprint",
            root="coalesce(component_id, node)",
            n_links="if(links_twins, copies - 1, 0) + coalesce(links, 0)",
        )
        labeled = candidates.join(fingerprint_groups.hint("merge"), "fingerprint")
        labeled = project(labeled, "*", component_id="if(n_links > 0, root, doc_id)")
        singletons = signatures.where("fingerprint IS NULL")
        singletons = project(
            singletons, "doc_id", "n_shingles", component_id="doc_id", n_links="0L"
        )
        return checkpoint_table(
            singletons.unionByName(labeled.select(*singletons.columns))
        )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Keep one copy of the document with the minimum ID in each ``jaccard_join`` component.

    Unlinked documents and all columns are preserved. Rows sharing an ID are filtered together.
    """
    linked = jaccard_join(docs, width, threshold, block_bytes).where("n_links > 0")
    representatives = filter_by_ids(docs, linked.where("doc_id = component_id"), "semi")
    return filter_by_ids(docs, linked, "anti").union(
        representatives.dropDuplicates(["doc_id", "text"])
    )

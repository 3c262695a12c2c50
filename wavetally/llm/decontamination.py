"""Find the documents that contain items of a benchmark.

The items go into a BM25 index, long ones in several entries. Every passage of every document
is a query, and retrieves all entries above a threshold. Passages overlap by the length of an
entry, so a copied entry lies whole in one of them. As BM25 ignores the order of words, each
retrieved item is then verified: its question and its answer are compared with the text around
the passage by runs of three words.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wavetally.folders import scratch_folder
from wavetally.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    chunk_slices,
)
from wavetally.llm.bm25 import Bm25Index, Statistics
from wavetally.llm.corpus import (
    filter_by_ids,
    hash_partition_id,
    checkpoint_table,
    sanitized_text,
)
from wavetally.llm.words import PUNCTUATION_TRANSLATION, Words, hash_ngrams
from wavetally.operators.frames import union_all

ENTRY_WORDS = 32
PASSAGE_STEP = 32
NGRAM_WORDS = 3
INDEX_BYTES = 8 * 1024 * 1024

# Spaces, quotation marks and dashes outside ASCII.
_UNICODE_PUNCTUATION = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
# Where a question may end: before "Answer:", at the last question mark, before the last sentence.
_QUESTION_PATTERNS = (
    r"(?is)^(.+)\banswer\s*:",
    r"(?s)^(.+\?)",
    r"(?s)^(.+(?:[.!]\s|\n))\s*+\S",
)
_LEAK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "near_word": pa.int64(),
        "bm25": pa.float64(),
        "overlap": pa.float64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
    }
)


@dataclass(frozen=True)
class LeakRule:
    """When a document counts as containing an item.

    One of the item's entries must score ``min_bm25`` for a passage. Then, of the question, of the
    answer or of both together, the share ``min_overlap`` and at least ``min_words`` words must be
    there. A shorter item is never found, as it could stand in any text by chance.
    """

    min_bm25: float = 0.5
    min_overlap: float = 0.5
    min_words: int = 8

    def __post_init__(self) -> None:
        if not 0.001 <= self.min_bm25 <= 1:
            raise ValueError("min_bm25 must be between 0.001 and 1")


def _hash_terms(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Give the hashes of the texts' words, without case or punctuation, and their numbers."""
    plain = pc.replace_substring_regex(pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " ")
    words = Words.split(plain, PUNCTUATION_TRANSLATION)
    return words.hashes(), words.counts


def _overlap_mask(item: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Mark the words of an item that lie in a run of words which the text has too."""
    width = min(NGRAM_WORDS, len(item))
    shared = np.isin(hash_ngrams(item, width), hash_ngrams(text, width))
    return np.convolve(shared, np.ones(width)) > 0


def _entries(items: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut items evenly into entries. Gives all their terms, and each entry's length and item."""
    hashes, lengths = _hash_terms(
        pc.binary_join_element_wise(items["question"], items["answer"], " ")
    )
    pieces = -(-lengths // ENTRY_WORDS)
    item = parent_indices(pieces)
    return hashes, (lengths[item] + concat_ranges(0, pieces)) // pieces[item], item


def _count_terms(items: DataFrame) -> DataFrame:
    """Give each part's terms with their ``holders`` in all parts, and the part's own sizes."""

    def count(part: pa.Table) -> pa.Table:
        own = Statistics.count(*_entries(part)[:2])
        sizes = {"part": part["part"][0], "entries": own.entries, "words": own.words}
        return pa.table(
            {
                "term": own.holders.index.to_numpy().view(np.int64),
                "holders": own.holders.to_numpy(),
            }
            | {
                name: pa.repeat(value, len(own.holders))
                for name, value in sizes.items()
            }
        )

    schema = "term long, holders long, part int, entries long, words long"
    counted = items.groupBy("part").applyInArrow(count, schema)
    return counted.withColumn(
        "holders", F.expr("sum(holders) OVER (PARTITION BY term)")
    )


class _BenchmarkIndex:
    """Some items with their index, ready to be sent to the tasks."""

    def __init__(self, items: pa.Table, statistics: Statistics, rule: LeakRule):
        self._rule = rule
        self._ids = items["item_id"].to_pylist()
        _, self._question_lengths = _hash_terms(items["question"])
        self._hashes, lengths, self._item_of = _entries(items)
        self._offsets = lengths_to_offsets(lengths)[
            self._item_of.searchsorted(np.arange(len(items) + 1))
        ]
        self._index = Bm25Index(self._hashes, lengths, statistics)

    def scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaks = [
                leak
                for slab in chunk_slices(batch["text"])
                for leak in self._leaks(batch[slab])
            ]
            yield pa.RecordBatch.from_pylist(leaks, _LEAK_SCHEMA)

    def _leaks(self, docs: pa.RecordBatch) -> Iterator[dict]:
        hashes, counts = _hash_terms(docs["text"])
        offsets = lengths_to_offsets(counts)
        passages = np.maximum(-(-(counts - ENTRY_WORDS) // PASSAGE_STEP), 1)
        rows = parent_indices(passages)
        firsts = concat_ranges(0, passages) * PASSAGE_STEP
        lengths = np.minimum(counts[rows] - firsts, PASSAGE_STEP + ENTRY_WORDS)
        hits = self._index.search(
            hashes, offsets[rows] + firsts, lengths, self._rule.min_bm25
        )

        verified: dict[tuple[int, int], list[dict]] = {}
        for passage, entry, score in sorted(hits):
            row = rows[passage]
            first = firsts[passage]
            item = self._item_of[entry]
            if overlaps := self._verify(
                item, hashes[offsets[row] : offsets[row + 1]], first
            ):
                leak = overlaps | {"near_word": first, "bm25": round(score, 6)}
                verified.setdefault((row, item), []).append(leak)
        for (row, item), leaks in verified.items():
            best = max(leaks, key=lambda leak: (leak["overlap"], leak["bm25"]))
            yield best | {
                "doc_id": docs["doc_id"][row].as_py(),
                "item_id": self._ids[item],
            }

    def _verify(self, item: int, text: np.ndarray, first: int) -> dict | None:
        """Give the overlaps of an item with the text around a passage, if they make a leak."""
        words = self._hashes[self._offsets[item] : self._offsets[item + 1]]
        stop = first + PASSAGE_STEP + ENTRY_WORDS + len(words)
        covered = _overlap_mask(words, text[max(first - len(words), 0) : stop])
        question, answer = np.split(covered, [self._question_lengths[item]])
        parts = {
            "overlap": covered,
            "question_overlap": question,
            "answer_overlap": answer,
        }
        rule = self._rule
        if all(
            p.sum() < max(rule.min_words, rule.min_overlap * len(p))
            for p in parts.values()
        ):
            return None
        return {
            name: part.mean() if len(part) else None for name, part in parts.items()
        }


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split each item's ``text`` into ``question`` and ``answer``.

    The answer starts at "Answer:", or else after the last question mark, or else it is the last
    of several sentences. A single sentence is all question.
    """
    text = sanitized_text()
    found = (
        F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))
        for pattern in _QUESTION_PATTERNS
    )
    question = F.coalesce(*found, text)
    answer = F.substr(text, F.length(question) + 1)
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def find_leaks(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """List the benchmark items (``item_id``, ``question``, ``answer``) in each document.

    Returns a row per document and item, for the passage with the best overlap (the first, if
    tied): ``doc_id``, ``item_id``, ``near_word`` (where the passage starts), ``bm25``, and the
    shares of words found, ``overlap``, ``question_overlap`` and ``answer_overlap``. The last two
    are null for a part that is null or empty.

    The documents are not shuffled. A benchmark of more than ``INDEX_BYTES`` is dealt into several
    indexes, each with its own scan but with the statistics of the whole, so scores stay the same.

    Null and empty texts leak nothing, a repeated item counts once, a repeated document is listed
    each time, and other columns are ignored. If either table is empty, so is the result.
    """
    question, answer = (
        sanitized_text(name).alias(name) for name in ("question", "answer")
    )
    items = items.select(F.col("item_id").cast("long"), question, answer)
    size = (
        items.selectExpr("sum(octet_length(question || answer) + 32)").first()[0] or 1
    )
    parts = math.ceil(size / INDEX_BYTES)
    items = items.distinct().withColumn(
        "part", hash_partition_id(F.struct(*items.columns), parts)
    )
    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text().alias("text"))

    def scan(part: int) -> DataFrame:
        terms = counts.where(f"part = {part}").toArrow()
        holders = pd.Series(
            terms["holders"].to_numpy(), terms["term"].to_numpy().view(np.uint64)
        )
        statistics = Statistics(entries or 0, words or 0, holders)
        benchmark = _BenchmarkIndex(
            items.where(f"part = {part}").toArrow(), statistics, rule
        )
        return checkpoint_table(
            texts.mapInArrow(benchmark.scan, from_arrow_schema(_LEAK_SCHEMA))
        )

    with scratch_folder(docs.sparkSession, "leaks") as folder:
        counts = checkpoint_table(_count_terms(items), folder)
        sizes = counts.select("part", "entries", "words").distinct()
        entries, words = sizes.selectExpr("sum(entries)", "sum(words)").first()
        return union_all(map(scan, range(parts)))


def decontaminate(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the documents that ``find_leaks`` lists. Rows with one id, even null, go together."""
    return filter_by_ids(docs, find_leaks(docs, items, rule), "anti")

"""Test BM25 retrieval against brute-force scoring, and leak detection on synthetic documents."""

import math
import random

import numpy as np
import pytest

from tests.llm.support import (
    make_corpus,
    replace_random_words,
    random_text,
    read_stored_rows,
    with_colliding_columns,
)
from tests.support import collect_sorted_tuples
from wavetally.llm import bm25, decontamination
from wavetally.llm.arrays import lengths_to_offsets
from wavetally.llm.bm25 import Bm25Index, Statistics
from wavetally.llm.decontamination import decontaminate, find_leaks, split_items
from wavetally.llm.queries import benchmark_leaks

ITEMS_SCHEMA = "item_id long, question string, answer string"


def reference_bm25_scores(entries):
    avg_length = sum(map(len, entries)) / len(entries)
    for entry in entries:
        scores = {}
        for term in set(entry):
            doc_freq = sum(term in other for other in entries)
            term_freq = entry.count(term)
            idf = math.log(1 + (len(entries) - doc_freq + 0.5) / (doc_freq + 0.5))
            length_norm = bm25.K1 * (1 - bm25.B + bm25.B * len(entry) / avg_length)
            scores[term] = idf * term_freq * (bm25.K1 + 1) / (term_freq + length_norm)
        yield scores


@pytest.mark.parametrize("threshold", [0.05, 0.3, 0.6, 1.0])
@pytest.mark.parametrize("size", [1, 8, 150])
def test_wand_matches_brute_force_scoring(size, threshold):
    rng = random.Random(size)

    def generate_terms(max_length):
        return [int(200 ** rng.random()) for _ in range(rng.randint(1, max_length))]

    def flatten(term_lists):
        return np.array(sum(term_lists, []), np.uint64), np.array(
            [len(term_list) for term_list in term_lists]
        )

    entries = [generate_terms(20) for _ in range(size)]
    queries = [[], *(generate_terms(60) for _ in range(200)), *entries]
    expected = {}
    for entry, scores in enumerate(reference_bm25_scores(entries)):
        for query, terms in enumerate(queries):
            score = sum(scores.get(term, 0) for term in set(terms)) / sum(
                scores.values()
            )
            if score >= threshold - 1e-9:
                expected[query, entry] = score
    hashes, lengths = flatten(queries)
    index = Bm25Index(*flatten(entries), Statistics.count(*flatten(entries)))
    hits = index.search(hashes, lengths_to_offsets(lengths)[:-1], lengths, threshold)
    assert len(hits) == len(expected)
    assert {(query, entry): score for query, entry, score in hits} == pytest.approx(
        expected
    )


def test_finds_injected_items_at_every_offset_with_single_or_sharded_index(
    spark, monkeypatch
):
    items = [
        (n, random_text(n, 8 + 2 * n), random_text(1000 + n, n % 12)) for n in range(60)
    ]
    rows = []
    for n in range(180):
        _, question, answer = items[n % 60]
        item = (
            replace_random_words(f"{question} {answer}", n % 60 // 10, n)
            .upper()
            .replace(" ", ",\xa0")
        )
        rows.append(
            (n, f"{random_text(2000 + n, n)} “{item}” {random_text(3000 + n, n % 50)}")
        )
    clean_rows = [(n, random_text(n, 300)) for n in range(5000, 5100)]
    docs = make_corpus(spark, rows + clean_rows)
    items = spark.createDataFrame(items, ITEMS_SCHEMA)
    leaks = collect_sorted_tuples(find_leaks(docs, items))
    assert [leak[:2] for leak in leaks] == [(n, n % 60) for n in range(180)]
    monkeypatch.setattr(decontamination, "INDEX_BYTES", 9000)
    assert collect_sorted_tuples(find_leaks(docs, items)) == leaks


def test_question_and_answer_are_verified_separately(spark):
    question = random_text(1, 20)
    answer = random_text(2, 20)
    shuffled = " ".join(sorted(f"{question} {answer}".split()))
    docs = make_corpus(
        spark, enumerate([f"{question} {answer}", question, answer, shuffled])
    )
    leaks = find_leaks(
        docs, spark.createDataFrame([(7, question, answer)], ITEMS_SCHEMA)
    )
    overlaps = leaks.select("doc_id", "question_overlap", "answer_overlap")
    assert collect_sorted_tuples(overlaps) == [
        (0, 1.0, 1.0),
        (1, 1.0, 0.0),
        (2, 0.0, 1.0),
    ]


def test_splits_items_into_question_and_answer(spark):
    texts = [
        "Why? Say. Answer: So.",
        "Why? So. Yes.",
        "One. Two. Three.",
        "One.\n",
        None,
    ]
    items = split_items(
        spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    )
    assert [row[1:] for row in collect_sorted_tuples(items)] == [
        ("Why? Say. ", "Answer: So."),
        ("Why?", " So. Yes."),
        ("One. Two. ", "Three."),
        ("One.\n", ""),
        ("", ""),
    ]


def test_edge_case_rows(spark):
    item = random_text(1, 12)
    edge_case_items = [
        *[(1, item, None)] * 2,
        (2, None, None),
        (3, "", ""),
        (4, "too", "short"),
    ]
    items = with_colliding_columns(spark.createDataFrame(edge_case_items, ITEMS_SCHEMA))
    rows = [(1, None), (2, ""), (3, item), (3, item), (None, item), (4, "too short")]
    docs = with_colliding_columns(
        make_corpus(spark, [*rows, (5, f"{random_text(2, 200_000)} {item}")])
    )
    leaks = find_leaks(docs, items).select("doc_id", "item_id", "answer_overlap")
    assert collect_sorted_tuples(leaks) == [(n, 1, None) for n in (None, 3, 3, 5)]
    clean_docs = decontaminate(docs, items)
    assert clean_docs.columns == docs.columns and collect_sorted_tuples(
        clean_docs.select("doc_id")
    ) == [(1,), (2,), (4,)]
    assert find_leaks(docs, items.limit(0)).collect() == []
    assert find_leaks(docs.limit(0), items).collect() == []


def test_query_finds_all_verbatim_leaks_without_false_positives(spark, medium_dir):
    items = [text for (text,) in read_stored_rows(medium_dir, "benchmark", "text")]
    texts = dict(read_stored_rows(medium_dir, "documents", "doc_id", "text"))
    flagged_ids = {row.doc_id for row in benchmark_leaks(spark, medium_dir).collect()}
    verbatim_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    excerpts = [
        item[start : start + 40] for item in items for start in range(len(item) - 40)
    ]
    assert verbatim_ids and verbatim_ids <= flagged_ids
    assert all(
        any(excerpt in texts[doc_id] for excerpt in excerpts) for doc_id in flagged_ids
    )

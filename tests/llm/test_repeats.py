"""Test the run-length index and substring deduplication against brute-force searches."""

import random
import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    make_corpus,
    replace_random_words,
    sort_rows,
    random_text,
    read_stored_rows,
    with_colliding_columns,
)
from tests.support import collect_sorted_tuples
from wavetally.llm import corpus as corpus_module
from wavetally.llm import repeats
from wavetally.llm.queries import repeated_passages
from wavetally.llm.repeats import remove_repeats
from wavetally.llm.run_length_index import RunLengthIndex

TEXTS = st.lists(
    st.tuples(
        st.lists(st.sampled_from([0, 97, 255]), max_size=40).map(bytes),
        st.integers(0, 2),
    ),
    min_size=1,
    max_size=8,
)


def reference_remove_repeats(rows, length):
    """Yield the document ID, removed spans and retained bytes for each row."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, data in sorted(row for row in texts if row[0] is not None):
        for start in range(len(data) - length + 1):
            first_doc_by_window.setdefault(data[start : start + length], doc_id)
    for doc_id, data in texts:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (
                doc_id is not None
                and first_doc_by_window[data[start : start + length]] < doc_id
            ):
                removal_mask[start : start + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        yield doc_id, spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def check(spark, rows, length):
    deduplicated_df = remove_repeats(
        with_colliding_columns(make_corpus(spark, rows)), length
    )
    actual = collect_sorted_tuples(deduplicated_df.select("doc_id", "repeats", "kept"))
    assert actual == sort_rows(reference_remove_repeats(rows, length))


@settings(max_examples=300, deadline=None, database=None)
@given(TEXTS, TEXTS, st.integers(1, 45))
def test_matching_statistics_return_longest_match_lengths(texts, patterns, max_length):
    def to_arrays(rows):
        return pa.array([text for text, _ in rows], pa.binary()), np.array(
            [n for _, n in rows]
        )

    def longest_match_length(suffix, collection_id):
        candidates = [
            text
            for text, text_collection_id in texts
            if text_collection_id == collection_id
        ]
        return sum(
            any(suffix[:n] in text for text in candidates)
            for n in range(1, len(suffix[:max_length]) + 1)
        )

    actual = RunLengthIndex(*to_arrays(texts)).matching_statistics(
        *to_arrays(patterns), max_length
    )
    assert actual.tolist() == [
        longest_match_length(p[n:], c) for p, c in patterns for n in range(len(p))
    ]


def test_duplicate_texts_add_no_runs():
    text = random_text(1, 200).encode()
    single_index, duplicated_index = (
        RunLengthIndex(pa.array([text] * n), np.zeros(n, int)) for n in (1, 50)
    )
    assert duplicated_index.n_runs == single_index.n_runs < len(text)


@pytest.mark.parametrize("length", [2, 9, 50])
def test_remove_repeats_matches_reference(spark, length):
    texts = [replace_random_words(random_text(n % 7, 120), n % 5, n) for n in range(40)]
    texts += [random_text(n, 60, vocabulary=2) + "é€😀" * (n % 9) for n in range(40)]
    check(spark, list(zip(random.Random(1).sample(range(-99, 99), 80), texts)), length)


def test_salting_skewed_passage_preserves_exact_results(spark, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP_DOCUMENTS", 8)
    monkeypatch.setattr(repeats, "INDEX_BYTES", 4000)
    monkeypatch.setattr(corpus_module, "MAX_BROADCAST_BYTES", -1)
    rows = [
        (
            n,
            f"{random_text(n, 9, 3)} {random_text(0, 30)} {random_text(-n - 1000, 9, 3)}",
        )
        for n in range(300)
    ]
    check(spark, rows, 50)


def test_result_is_independent_of_block_size(spark):
    docs_df = make_corpus(
        spark,
        [
            (n, f"{random_text(n, 20)} {random_text(n % 7 + 100, 30)}")
            for n in range(100)
        ],
    )
    assert collect_sorted_tuples(
        remove_repeats(docs_df, block_anchors=200)
    ) == collect_sorted_tuples(remove_repeats(docs_df))


def test_edge_case_rows(spark):
    passage = random_text(1, 20)[:50]
    long_text = random_text(2, 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, passage),
        (4, passage[:49]),
        (5, passage),
        (5, passage),
        (5, "other"),
    ]
    rows += [
        (None, passage),
        (6, long_text[:30]),
        (7, long_text[30:60]),
        (8, long_text),
        (9, replace_random_words(long_text, 40, 1)),
    ]
    check(spark, [*rows, (10, "a" * 200_000), (11, "b" + "a" * 100_000)], 50)


def test_empty_corpus(spark):
    assert remove_repeats(make_corpus(spark, [])).collect() == []


def test_query_matches_reference(spark, medium_dir):
    rows = read_stored_rows(medium_dir, "documents", "doc_id", "text")
    expected = []
    for doc_id, spans, retained_bytes in reference_remove_repeats(rows, 50):
        n_removed = sum(end - start for start, end in spans)
        digest = sha256(retained_bytes).hexdigest()
        expected.append(
            (doc_id, len(retained_bytes) + n_removed, n_removed, len(spans), digest)
        )
    assert collect_sorted_tuples(repeated_passages(spark, medium_dir)) == sort_rows(
        expected
    )

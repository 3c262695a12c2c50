"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    make_corpus,
    replace_random_words,
    sort_rows,
    random_text,
    read_stored_rows,
    with_colliding_columns,
)
from tests.support import collect_sorted_tuples
from wavetally.folders import scratch_folder
from wavetally.llm import corpus as corpus_module
from wavetally.llm import jaccard
from wavetally.llm.components import connected_components
from wavetally.llm.jaccard import (
    choose_prefix_matches,
    drop_near_duplicates,
    jaccard_join,
)
from wavetally.llm.queries import jaccard_components


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, 1))
        if words
    }


def brute_force_jaccard_join(rows, width, threshold):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    components, degrees = {doc_id: doc_id for doc_id in shingle_sets}, dict.fromkeys(
        shingle_sets, 0
    )
    for a, b in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= Fraction(str(threshold)) * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            degrees[a] += 1
            degrees[b] += 1
            low, high = sorted((components[a], components[b]))
            if low != high:
                components = {
                    n: low if label == high else label
                    for n, label in components.items()
                }
    return sort_rows(
        (n, len(shingle_sets[n]), components[n], degrees[n]) for n in shingle_sets
    )


def make_near_duplicate_rows():
    """Build near-duplicates around the thresholds, a chain of overlapping texts, and short texts."""
    texts = []
    for cluster in range(12):
        original = random_text(cluster, 30 + 25 * cluster)
        texts += [
            original,
            original.upper(),
            *(replace_random_words(original, n % 7, n) for n in range(10)),
        ]
    words = random_text(99, 400).split()
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 4)]
    texts += [random_text(seed, seed % 9, vocabulary=2) for seed in range(60)]
    return list(zip(random.Random(1).sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize("width, threshold", [(3, 0.9), (5, 0.8), (1, 0.5)])
def test_matches_brute_force(spark, width, threshold):
    actual = jaccard_join(
        make_corpus(spark, make_near_duplicate_rows()), width, threshold
    )
    assert collect_sorted_tuples(actual) == brute_force_jaccard_join(
        make_near_duplicate_rows(), width, threshold
    )


def test_splits_large_near_duplicate_cluster_without_losing_edges(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "CELL_SETS", 16)
    monkeypatch.setattr(corpus_module, "MAX_BROADCAST_BYTES", -1)
    rows = [
        (n, replace_random_words(random_text(5, 150), n % 4, n)) for n in range(200)
    ]
    actual = jaccard_join(make_corpus(spark, rows), 3, 0.9, block_bytes=20_000)
    assert collect_sorted_tuples(actual) == brute_force_jaccard_join(rows, 3, 0.9)


def test_templated_pages_cluster_directly_transitively_or_stay_separate(spark):
    def make_pages(template_seed, n_suffix_words):
        suffixes = (
            random_text(100 * template_seed + n, n_suffix_words, 10**9)
            for n in range(40)
        )
        return [f"{random_text(template_seed, 100)} {suffix}" for suffix in suffixes]

    rows = list(
        enumerate(
            [
                *make_pages(1, 2),
                *make_pages(2, 8),
                random_text(2, 100),
                *make_pages(3, 8),
            ]
        )
    )
    expected = brute_force_jaccard_join(rows, 3, 0.9)
    assert len({component for _, _, component, _ in expected}) == 42
    assert (
        collect_sorted_tuples(jaccard_join(make_corpus(spark, rows), 3, 0.9))
        == expected
    )


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, "a b c d e f g h i j"),
        (2, "a b c d e f g h i"),
        (3, "a b c d e f g h"),
    ]
    actual = jaccard_join(make_corpus(spark, rows), 1, 0.9)
    assert collect_sorted_tuples(actual) == [(1, 10, 1, 1), (2, 9, 1, 1), (3, 8, 3, 0)]


def test_prefix_extension_stops_at_frequent_shingles():
    assert choose_prefix_matches(np.array([2] * 100), overlap=90) == jaccard.MAX_MATCHES
    assert choose_prefix_matches(np.array([2] * 13 + [9000] * 87), overlap=90) == 3
    assert choose_prefix_matches(np.array([2] * 11 + [9000] * 89), overlap=90) == 1
    assert choose_prefix_matches(np.array([2, 2]), overlap=2) <= 2


def test_edge_case_rows(spark):
    long_text = random_text(3, 200_000, vocabulary=10**9)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "É b"),
        (5, "é B"),
        (6, "É\fB"),
        (7, long_text),
    ]
    rows += [
        (8, replace_random_words(long_text, 50, 1)),
        (9, "twice"),
        (9, "twice"),
        (None, "twice"),
    ]
    docs = with_colliding_columns(make_corpus(spark, rows))
    assert collect_sorted_tuples(jaccard_join(docs)) == [
        (None, 1, None, 0),
        *[(n, 0, n, 0) for n in (1, 2, 3)],
        *[
            (4, 1, 4, 1),
            (5, 1, 5, 0),
            (6, 1, 4, 1),
            (7, 199_996, 7, 1),
            (8, 199_996, 7, 1),
        ],
        *[(9, 1, 9, 1)] * 2,
    ]
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert [
        doc_id for (doc_id,) in collect_sorted_tuples(deduplicated.select("doc_id"))
    ] == [None, 1, 2, 3, 4, 5, 7, 9]


def test_empty_corpus(spark):
    assert jaccard_join(make_corpus(spark, [])).collect() == []


def test_connected_components_of_shuffled_chain(spark):
    nodes = random.Random(2).sample(range(300), 300)
    edges = spark.createDataFrame(
        [*zip(nodes, nodes[1:]), (401, 400), (7, 7)], "a long, b long"
    )
    with scratch_folder(spark, "test") as folder:
        actual = collect_sorted_tuples(connected_components(edges, folder))
    assert actual == [*((node, 0) for node in range(1, 300)), (401, 400)]


def test_query_matches_brute_force(spark, medium_dir):
    rows = read_stored_rows(medium_dir, "documents", "doc_id", "text")
    assert collect_sorted_tuples(
        jaccard_components(spark, medium_dir)
    ) == brute_force_jaccard_join(rows, 3, 0.9)

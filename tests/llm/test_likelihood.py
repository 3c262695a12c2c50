"""Test the lattice and word models against brute-force reference implementations."""

import math
from collections import Counter
from functools import cache
from itertools import combinations
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    make_corpus,
    sort_rows,
    random_text,
    read_stored_rows,
    with_colliding_columns,
)
from tests.support import collect_sorted_tuples
from wavetally.llm import likelihood
from wavetally.llm.lattice import SubwordModel
from wavetally.llm.likelihood import score_likelihood
from wavetally.llm.queries import lattice_likelihoods
from wavetally.llm.vocabulary import SUBWORD_SCORES_FILE, resolve_tokenizer_path

WEIGHTS = {
    b"a": 90,
    b"b": 50,
    b"ab": 70,
    b"aba": 30,
    b"bb": 2,
    b" ": 4,
    b" a": 60,
    b"\xc3\xa9": 1,
}
MODEL = SubwordModel({piece: math.log(weight) for piece, weight in WEIGHTS.items()})


def brute_force_marginal(text):
    weights = {bytes([byte]): 1 for byte in range(256)} | WEIGHTS
    total = sum(weights.values()) + 1
    prefixes = [text[:n] for n in range(1, len(text) + 1) if text[:n] in weights]
    path_probs = [
        weights[prefix] / total * brute_force_marginal(text[len(prefix) :])
        for prefix in prefixes
    ]
    return sum(path_probs) if text else 1.0


def reference_scores(rows, is_training, model):
    docs = [
        (doc_id, [*(text or "").encode().lower().split(), "end"])
        for doc_id, text in rows
    ]
    counts = Counter(
        token for doc_id, tokens in docs if is_training(doc_id) for token in tokens
    )
    total = counts.total()
    for doc_id, tokens in docs:
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        log_marginal = model.log_marginals(
            pa.array([b"".join(b" " + word for word in tokens[:-1])])
        )[0]
        lattice_score = (log_marginal + model.end_log_prob) / math.log(10)
        yield doc_id, len(tokens), sum(
            token in counts for token in tokens
        ), total, base_score, lattice_score


def make_segmenter(probs):
    max_piece_length = max(map(len, probs))

    @cache
    def log_marginal(text):
        prefixes = [
            text[:n]
            for n in range(1, min(len(text), max_piece_length) + 1)
            if text[:n] in probs
        ]
        path_log_probs = [
            math.log(probs[prefix]) + log_marginal(text[len(prefix) :])
            for prefix in prefixes
        ]
        return np.logaddexp.reduce(path_log_probs) if text else 0.0

    return log_marginal


def reference_refit_scores(rows, is_training, model):
    """Yield ``reference_scores`` rows with lattice scores from a model refitted by per-word EM."""
    docs = [
        [b" " + word for word in (text or "").encode().lower().split()]
        for _, text in rows
    ]
    training_docs = [
        words for (doc_id, _), words in zip(rows, docs) if is_training(doc_id)
    ]
    counts = Counter(word for words in training_docs for word in words)
    weights = Counter(
        {word: count for word, count in counts.items() if len(word) <= 49}
    )
    remaining_mass = counts.total() - weights.total() + 1
    weights.update(
        dict(zip(model._pieces.to_pylist(), np.exp(model._log_probs) * remaining_mass))
    )
    end_weight = min(weights.values())
    total = weights.total() + end_weight
    for _ in range(likelihood.EM_ITERATIONS):
        probs = {piece: weight / total for piece, weight in weights.items()}
        log_marginal, weights, end_weight = (
            make_segmenter(probs),
            Counter(probs),
            end_weight / total + len(training_docs),
        )
        for word, count in counts.items():
            for start, stop in combinations(range(len(word) + 1), 2):
                if (piece := word[start:stop]) in probs:
                    log_ratio = (
                        log_marginal(word[:start])
                        + log_marginal(word[stop:])
                        - log_marginal(word)
                    )
                    weights[piece] += count * probs[piece] * math.exp(log_ratio)
        total = weights.total() + end_weight + 1
    log_marginal = make_segmenter(
        {piece: weight / total for piece, weight in weights.items()}
    )
    for row, words in zip(reference_scores(rows, is_training, model), docs):
        word_probs = [
            math.exp(log_marginal(word)) + (word not in weights) / total
            for word in words
        ]
        yield *row[:-1], sum(map(math.log10, [*word_probs, end_weight / total]))


def assert_close(df, expected):
    actual = [(row[:4], row[4:]) for row in collect_sorted_tuples(df)]
    assert actual == [
        (row[:4], pytest.approx(row[4:], rel=1e-9)) for row in sort_rows(expected)
    ]


def test_forward_recursion_sums_all_segmentations():
    texts = [b"", b"a", b"abababb", b" abba", "aéb".encode(), b"\x00z", b"", b"ab"]
    expected = [math.log(brute_force_marginal(text)) for text in texts]
    assert MODEL.log_marginals(pa.array(texts)).tolist() == pytest.approx(expected)


def test_pretrained_vocabulary_scores_real_words_higher():
    model = SubwordModel.from_sentencepiece(resolve_tokenizer_path(SUBWORD_SCORES_FILE))
    real_score, shuffled_score = model.log_marginals(
        pa.array([b" the weather is", b" hte aewtrhe si"])
    )
    assert shuffled_score < real_score < 0


@pytest.mark.parametrize("common_words", [likelihood.COMMON_WORDS, 10, 0])
def test_edge_case_rows_match_reference_for_any_broadcast_size(
    spark, monkeypatch, common_words
):
    monkeypatch.setattr(likelihood, "COMMON_WORDS", common_words)
    rows = [
        (1, None),
        (2, ""),
        (3, "Ab\tab É é"),
        (3, "Ab\tab É é"),
        (3, "b"),
        (None, "new ab"),
    ]
    rows += [
        (4, "ab" * 10_000),
        (5, "ab " * 3000 + random_text(1, 3000, 500)),
        (6, random_text(2, 90, 900)),
    ]
    scored_df = score_likelihood(
        with_colliding_columns(make_corpus(spark, rows)), MODEL, F.col("doc_id") < 6
    )
    assert_close(
        scored_df,
        reference_scores(rows, lambda doc_id: doc_id is not None and doc_id < 6, MODEL),
    )


def test_empty_training_set_and_empty_corpus(spark):
    rows = [(1, "a b"), (2, "")]
    scored_df = score_likelihood(make_corpus(spark, rows), MODEL, F.lit(False))
    assert_close(scored_df, reference_scores(rows, lambda doc_id: False, MODEL))
    assert score_likelihood(make_corpus(spark, []), MODEL).collect() == []


def test_query_matches_reference(spark, small_dir):
    model = SubwordModel.from_sentencepiece(resolve_tokenizer_path(SUBWORD_SCORES_FILE))
    rows = read_stored_rows(small_dir, "documents", "doc_id", "text")
    expected = reference_refit_scores(
        rows, lambda doc_id: crc32(str(doc_id).encode()) % 7 != 2, model
    )
    assert_close(lattice_likelihoods(spark, small_dir).drop("held_out"), expected)


@pytest.mark.parametrize("bound", [6, 0])
def test_refit_uses_only_training_rows(spark, bound):
    rows = [
        (1, None),
        (3, "Ab\tab É é"),
        (3, "Ab\tab É é"),
        (None, "new ab"),
        (4, "ab" * 40),
    ]
    rows += [(5, random_text(1, 300, 50)), (6, random_text(2, 90, 900))]
    scored_df = score_likelihood(
        make_corpus(spark, rows), MODEL, F.col("doc_id") < bound, refit=True
    )
    assert_close(
        scored_df,
        reference_refit_scores(
            rows, lambda doc_id: doc_id is not None and doc_id < bound, MODEL
        ),
    )


def test_held_out_likelihood_is_comparable_to_word_model(spark, small_dir):
    rows = lattice_likelihoods(spark, small_dir).where("held_out").collect()
    assert all(-math.inf < row.score < 0 for row in rows)
    assert sum(row.score for row in rows) >= 1.02 * sum(row.base_score for row in rows)

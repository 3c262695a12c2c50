"""Tests for license detection. The corrupted notices are synthetic test data."""

import random
import re

import pytest

from tests.llm.support import (
    make_corpus,
    sort_rows,
    random_text,
    read_stored_rows,
    with_colliding_columns,
)
from tests.support import collect_sorted_tuples
from wavetally.errors import InputError
from wavetally.llm.license_templates import (
    CORE_PHRASES,
    NOTICE_TEMPLATES,
    LicenseTemplate,
)
from wavetally.llm.licenses import scan_licenses
from wavetally.llm.queries import license_labels


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def find_phrase_positions(text):
    words = tokenize_words(text)
    phrases = {phrase.label: tokenize_words(phrase.text) for phrase in CORE_PHRASES}
    return [
        (start, label)
        for start in range(len(words))
        for label, phrase in phrases.items()
        if words[start : start + len(phrase)] == phrase
    ]


def assert_phrase_matches(spark, rows):
    scanned = scan_licenses(
        with_colliding_columns(make_corpus(spark, rows)), CORE_PHRASES
    )
    actual = scanned.selectExpr(
        "doc_id", "n_words", "arrays_zip(licenses.start, licenses.label)"
    )
    expected = [
        (doc_id, len(tokenize_words(text)), find_phrase_positions(text))
        for doc_id, text in rows
    ]
    assert collect_sorted_tuples(actual) == sort_rows(expected)


def test_phrases_match_brute_force_search(spark):
    fragments = [
        "CC",
        "by",
        "NC",
        "cc-by",
        "under the",
        "MIT_License",
        "mit",
        "Apache License,",
    ]
    fragments += ["version", "2.0", "20", "é", "MİT", "\x00", "\xa0", "😀"]
    choices = random.Random(1).choices
    assert_phrase_matches(
        spark, [(n, " ".join(choices(fragments, k=n))) for n in range(400)]
    )


def test_edge_case_rows(spark):
    long_text = f"{random_text(1, 200_000)} {'cc by nc ' * 3000}"
    rows = [
        (1, None),
        (2, ""),
        (3, "CC BY-NC"),
        (3, "CC BY-NC"),
        (3, "cc by"),
        (None, "cc by nc"),
    ]
    assert_phrase_matches(spark, [*rows, (4, long_text)])
    assert_phrase_matches(spark, [])


def test_prefers_exact_template_over_similar_templates(spark):
    rows = [
        (n, f"{random_text(n, 7)} {template.text} {random_text(n, 9)}")
        for n, template in enumerate(NOTICE_TEMPLATES)
    ]
    actual = collect_sorted_tuples(
        scan_licenses(make_corpus(spark, rows), NOTICE_TEMPLATES).select(
            "doc_id", "licenses"
        )
    )
    assert actual == [
        (n, [(7, 7 + len(tokenize_words(template.text)), n, template.label, 1.0)])
        for n, template in enumerate(NOTICE_TEMPLATES)
    ]


def test_alignment_tolerates_and_counts_edits(spark):
    words = [word.decode() for word in tokenize_words(NOTICE_TEMPLATES[0].text)]
    edited = [
        *words[:8],
        "two",
        "more",
        *words[8:20],
        *words[21:35],
        "other",
        *words[36:],
    ]
    reordered = sum(
        (words[n + 6 : n + 12] + words[n : n + 6] for n in range(0, 60, 12)), []
    )
    texts = [edited, reordered, words[:20], words + words]
    docs = make_corpus(spark, enumerate(map(" ".join, texts)))
    matches = [
        row[1]
        for row in collect_sorted_tuples(
            scan_licenses(docs).select("doc_id", "licenses")
        )
    ]
    n_words = len(words)
    assert matches[:3] == [
        [(0, n_words + 1, matches[0][0].template, "mit", (n_words - 4) / n_words)],
        [],
        [],
    ]
    assert [(match.start, match.similarity) for match in matches[3]] == [
        (0, 1.0),
        (n_words, 1.0),
    ]


def test_rejects_template_without_words(spark):
    with pytest.raises(InputError):
        scan_licenses(make_corpus(spark, []), [LicenseTemplate("none", "...")])


def test_query_matches_brute_force_search(spark, medium_dir):
    texts = dict(read_stored_rows(medium_dir, "documents", "doc_id", "text"))
    actual = license_labels(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in actual) == sorted(texts)
    for row in actual:
        text = texts[row.doc_id]
        matches = find_phrase_positions(text)
        starts = [start for start, _ in matches]
        labels = {label for _, label in matches}
        start_range = min(starts, default=None), max(starts, default=None)
        assert row[1:6] == (
            len(tokenize_words(text)),
            len(matches),
            *start_range,
            ",".join(sorted(labels)),
        )
        assert labels <= set(row.labels.split(",")) and row.score == bool(row.labels)
        assert (
            "gpl-3" in row.labels
            or "GNU General Public License, version 3." not in text
        )

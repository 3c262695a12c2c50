"""Test PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re
from hashlib import sha256

import pytest

from tests.llm.support import (
    make_corpus,
    sort_rows,
    read_stored_rows,
    with_colliding_columns,
)
from tests.support import physical_plan, collect_sorted_tuples
from wavetally.llm.pii import (
    CORE_RECOGNIZERS,
    MIN_SCORE,
    RECOGNIZERS,
    find_personal_data,
    redact_personal_data,
)
from wavetally.llm.queries import personal_data_spans

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, span_text):
    digits = [int(char) for char in reversed(span_text) if char.isdigit()]
    if kind == "ip":
        return max(map(int, span_text.split("."))) <= 255
    if kind == "card":
        luhn_sum = sum(
            int("0246813579"[digit]) if i % 2 else digit
            for i, digit in enumerate(digits)
        )
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def find_adjoined_cards(text):
    matches = re.finditer(r"(?<=[0-9] )[0-9]{16}|[0-9]{16}(?= [0-9])", text)
    return [
        ("adjoined_card", *match.span())
        for match in matches
        if is_valid("card", match[0])
    ]


def format_spans(spans):
    return ",".join(
        ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
    )


def scores_by_kind(text):
    return {
        span["kind"]: span["score"]
        for recognizer in RECOGNIZERS
        for span in recognizer.find(text)
    }


def test_core_recognizers_match_reference_patterns(spark):
    fragments = [
        *"ab@@..--+ _()😀09",
        "255",
        "256",
        "007",
        "1.2",
        "x@y.z",
        "4111 1111 1111 1111",
    ]
    fragments += ["+1 (555) 010-9999", "10.0.0.1", " example "]
    sample = random.Random(1).choices
    rows = [(doc_id, "".join(sample(fragments, k=30))) for doc_id in range(3000)]
    result_df = find_personal_data(make_corpus(spark, rows), CORE_RECOGNIZERS)
    assert "Exchange" not in physical_plan(result_df)
    for row in result_df.collect():
        assert [tuple(span[:3]) for span in row.personal_data] == find_reference_spans(
            row.text
        ), row.text


@pytest.mark.parametrize(
    "text, kinds",
    [
        ("GB82 WEST 1234 5698 7654 32", {"iban"}),
        ("GB83 WEST 1234 5698 7654 32", set()),
        ("to DE89370400440532013000.", {"iban"}),
        ("BE68 5390 0754 7034 2024", {"iban"}),
        ("MT84 MALT 0110 0001 2345 MTLC AST0 01S", {"iban"}),
        ("4111111111111111", {"card"}),
        ("4111111111111112", set()),
        ("from 2001:db8::ff00:42:8329", {"ipv6"}),
        ("at 2020:12:30", set()),
        ("123-45-6789", {"ssn"}),
        ("order 123-45-6789", set()),
        ("666-45-6789", set()),
        ("Call (555) 010-9999", {"local_phone"}),
        ("(555) 010-9999", set()),
        ("Call +1 (555) 010-9999", {"phone"}),
    ],
)
def test_detection_uses_checksums_and_context(text, kinds):
    assert {
        kind for kind, score in scores_by_kind(text).items() if score >= MIN_SCORE
    } == kinds


def test_redacts_cards_and_phones_adjacent_to_other_numbers(spark):
    redactions = {
        "4111 1111 1111 1111 12/26": "<ADJOINED_CARD> 12/26",
        "in 2024 3782 822463 10005": "in 2024 <ADJOINED_CARD>",
        "4111111111111111 5555555555554444": "<ADJOINED_CARD> <ADJOINED_CARD>",
        "+1 (555) 010-9999 10.20.30.40": "<ADJOINED_PHONE> <IP>",
        "+44 20 7946 0958. 2024 was": "<ADJOINED_PHONE>. 2024 was",
    }
    non_pii_texts = [
        "4111 1111 1111 1112 12/26",
        "2019 2020 2021 2022 2023",
        "+12345678901234567 8",
    ]
    redacted_df = redact_personal_data(
        make_corpus(spark, enumerate([*redactions, *non_pii_texts]))
    )
    assert [text for _, text in collect_sorted_tuples(redacted_df)] == [
        *redactions.values(),
        *non_pii_texts,
    ]


def test_context_adjusts_score_without_suppressing_core_kind():
    low, baseline, high = (
        scores_by_kind(f"{word} 10.2.3.4")["ip"] for word in ("version", "it", "Server")
    )
    assert MIN_SCORE <= low < baseline < high
    assert scores_by_kind("server" + " " * 50 + "10.2.3.4")["ip"] == baseline


def test_edge_case_rows(spark):
    long_text = "a" * 300_000 + " @ " + "7" * 300_000 + ".1.1 " + "0" * 5000 + "1.1.1.1"
    rows = [
        (1, None),
        (2, ""),
        (3, "é a@b.cd!"),
        (3, "é a@b.cd!"),
        (None, "me@1.2.3.4"),
        (4, long_text),
    ]
    docs_df = with_colliding_columns(make_corpus(spark, rows))
    kinds_df = find_personal_data(docs_df).select("doc_id", "personal_data.kind")
    assert collect_sorted_tuples(kinds_df) == [
        (None, ["email", "ip"]),
        (1, []),
        (2, []),
        (3, ["email"]),
        (3, ["email"]),
        (4, ["ip"]),
    ]
    redacted_df = redact_personal_data(docs_df)
    assert redacted_df.columns == docs_df.columns
    texts = [
        text for _, text in collect_sorted_tuples(redacted_df.select("doc_id", "text"))
    ]
    assert texts == [
        "<EMAIL>",
        None,
        "",
        "é <EMAIL>!",
        "é <EMAIL>!",
        long_text[:-5007] + "<IP>",
    ]
    assert find_personal_data(make_corpus(spark, [])).collect() == []


def test_query_matches_reference_patterns(spark, medium_dir):
    expected = []
    for doc_id, text in read_stored_rows(medium_dir, "documents", "doc_id", "text"):
        spans = find_reference_spans(text)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS]
        digest = sha256(format_spans(spans).encode()).hexdigest()
        expected.append(
            (doc_id, *counts, digest, format_spans(spans + find_adjoined_cards(text)))
        )
    assert collect_sorted_tuples(personal_data_spans(spark, medium_dir)) == sort_rows(
        expected
    )

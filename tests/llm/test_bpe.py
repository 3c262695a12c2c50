"""Test that BPE encoding matches tiktoken and that decoding round-trips exactly."""

import random
from hashlib import sha256
from string import ascii_lowercase

import pytest
import tiktoken

from tests.llm.support import (
    make_corpus,
    sort_rows,
    random_text,
    read_stored_rows,
    with_colliding_columns,
)
from tests.support import physical_plan, collect_sorted_tuples
from wavetally.errors import InputError
from wavetally.llm import bpe
from wavetally.llm.bpe import BpeVocabulary, decode, encode, round_trip
from wavetally.llm.queries import token_digests
from wavetally.llm.vocabulary import BPE_RANKS_FILE, resolve_tokenizer_path


@pytest.fixture(scope="module")
def vocabulary():
    return BpeVocabulary.from_file(resolve_tokenizer_path(BPE_RANKS_FILE))


@pytest.fixture(scope="module")
def library(vocabulary):
    ranks = dict(
        zip(*(vocabulary.pieces[name].to_pylist() for name in ("piece", "id")))
    )
    options = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **options).encode_ordinary


def check(spark, vocabulary, reference_encode, rows):
    actual = round_trip(with_colliding_columns(make_corpus(spark, rows)), vocabulary)
    expected = [
        (doc_id, reference_encode(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert collect_sorted_tuples(
        actual.select("doc_id", "token_ids", "decoded")
    ) == sort_rows(expected)


def test_random_multilingual_text(spark, vocabulary, library, monkeypatch):
    monkeypatch.setattr(bpe, "QUERY_ROWS", 700)
    monkeypatch.setattr(bpe, "SHARED_BYTES", 3000)
    fragments = [
        *"aaeth  \n\r\t\x00\x1c\x85\xa0 ́'0٣Ⅷ.-éßЖ中文ก😀",
        "'s",
        "'LL",
        "<|endoftext|>",
    ]
    choices = random.Random(1).choices
    check(
        spark,
        vocabulary,
        library,
        [(n, "".join(choices(fragments, k=n))) for n in range(200)],
    )


def test_very_long_words(spark, vocabulary, library):
    choices = random.Random(2).choices
    texts = [
        "a" * 50_001,
        " " + "ab" * 9000,
        "-" * 7777 + "=" * 333,
        " " * 3001 + "x",
        "é" * 999,
    ]
    texts += [
        "".join(choices(alphabet, k=5000))
        for alphabet in (ascii_lowercase, "acgt", "01", "中文字")
    ]
    check(spark, vocabulary, library, list(enumerate(texts)))


def test_edge_case_rows(spark, vocabulary, library):
    rows = [
        (1, None),
        (2, ""),
        (3, "aaa"),
        (3, "aaa"),
        (None, "x"),
        (4, random_text(1, 150_000)),
    ]
    check(spark, vocabulary, library, rows)
    check(spark, vocabulary, library, [])


def test_merges_leftmost_lowest_rank_pair_first(spark):
    ranks = {bytes([n]): n for n in range(256)} | {
        b"bc": 256,
        b"aa": 257,
        b"ab": 258,
        b"xyz": 259,
    }
    docs = make_corpus(spark, enumerate(["aaa", "abc", "xyz", "xyzx"]))
    encoded = encode(docs, BpeVocabulary.from_ranks(ranks))
    actual = [
        ids for _, ids in collect_sorted_tuples(encoded.select("doc_id", "token_ids"))
    ]
    assert actual == [[257, 97], [97, 256], [259], [120, 121, 122, 120]]
    assert "Exchange" not in physical_plan(encoded)


def test_decode_skips_null_and_unknown_ids(spark, vocabulary, library):
    rows = [
        (1, None),
        (2, []),
        (3, [*library("hi"), None, 999_999, *library(" there")]),
    ]
    decoded = decode(
        spark.createDataFrame(rows, "n int, token_ids array<int>"), vocabulary
    )
    assert collect_sorted_tuples(decoded.select("n", "decoded")) == [
        (1, b""),
        (2, b""),
        (3, b"hi there"),
    ]


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(InputError):
        BpeVocabulary.from_ranks({b"a": 0})


def test_query_matches_tiktoken(spark, medium_dir, library):
    expected = []
    for doc_id, text in read_stored_rows(medium_dir, "documents", "doc_id", "text"):
        ids = library(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted_tuples(token_digests(spark, medium_dir)) == sort_rows(
        expected
    )

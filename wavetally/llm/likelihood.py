"""Score documents by subword lattice likelihood and by a baseline word model of the corpus.

Subword pieces never cross word boundaries, so a document's lattice factorizes into per-word
lattices. Each distinct word is therefore scored once, in a *lexicon* that also stores its count.
A bounded number of the most frequent words is broadcast to every task. Only rare words are
joined, which avoids hot join keys and lets the lexicon grow without limit.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavetally.folders import scratch_folder
from wavetally.llm.arrays import list_array, parent_indices, chunk_slices
from wavetally.llm.corpus import document_key, checkpoint_table, text_bytes
from wavetally.llm.lattice import SubwordModel
from wavetally.llm.words import Words
from wavetally.operators.frames import project, summarize

# Size limits for the broadcast part of the lexicon. All other words are joined.
COMMON_WORDS = 300_000
COMMON_WORD_BYTES = 48

# Maximum number of frequent training words added as whole-word pieces during fitting.
MAX_LEARNED_WORDS = 100_000
EM_ITERATIONS = 2

_LOOKUP_BYTES = 8 * 1024 * 1024
_LN_10 = math.log(10)
_FREQUENCY_BUCKET_SQL = "floor(log2(uses))"
_SPACE_PREFIXED_WORD_SQL = "binary(' ') || word"
# Contribution of one word occurrence to each per-document sum.
_SCORE_TERMS = {
    "known": "double(count > 0)",
    "base": "log10(count + 1)",
    "lattice": "log10_prob",
}


def _split(texts: pa.Array) -> tuple[pa.ChunkedArray, np.ndarray]:
    """Tokenize the texts, returning the words and the source row index of each word."""
    values, counts = [], []
    for chunk in chunk_slices(texts):
        words = Words.split(texts[chunk])
        values.append(words.values())
        counts.append(words.counts)
    return pa.chunked_array(values), parent_indices(np.concatenate(counts))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[chunk]
        for batch in batches
        for chunk in chunk_slices(batch["data"], _LOOKUP_BYTES)
    )


def _count_words_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for docs in _pieces(batches):
        words, row_indices = _split(docs["data"])
        occurrences = pa.table(
            {"word": words, "trains": docs["trains"].take(row_indices)}
        )
        aggregations = [("trains", "count"), ("trains", "sum")]
        word_counts = occurrences.group_by("word", use_threads=False).aggregate(
            aggregations
        )
        yield from word_counts.rename_columns(["word", "uses", "count"]).to_batches()


def _count_words(texts: DataFrame) -> DataFrame:
    """Count each word's occurrences in all texts (``uses``) and in training texts (``count``)."""
    partial_counts = texts.drop("key").mapInArrow(
        _count_words_in_batches, "word binary, uses long, count long"
    )
    return summarize(partial_counts, ["word"], uses="sum(uses)", count="sum(count)")


def _with_common_words(model: SubwordModel, train_words: DataFrame) -> SubwordModel:
    """Add the most frequent words as pieces. Existing pieces share the remaining words' weight."""
    buckets = summarize(
        train_words, ["magnitude"], words="count(*)", total="sum(count)"
    ).collect()
    buckets.sort(reverse=True)
    within_limit = np.cumsum([bucket.words for bucket in buckets]) <= MAX_LEARNED_WORDS
    min_magnitude = min(
        (bucket.magnitude for bucket, fits in zip(buckets, within_limit) if fits),
        default=64,
    )
    common_words = train_words.where(
        f"magnitude >= {min_magnitude} AND length(word) <= {COMMON_WORD_BYTES}"
    )
    counts = dict(
        zip(*common_words.select("spelling", "count").toArrow().to_pydict().values())
    )
    return model.extended(
        counts, sum(bucket.total for bucket in buckets) - sum(counts.values()) + 1
    )


def _expected_piece_counts(model: SubwordModel, train_words: DataFrame) -> np.ndarray:
    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(model.size)
        for batch in batches:
            for words in (batch[chunk] for chunk in chunk_slices(batch["spelling"])):
                counts += model.expected_uses(
                    words["spelling"], words["count"].to_numpy()
                )
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    partial_counts = train_words.select("spelling", "count").mapInArrow(
        compute_partial_counts, "piece long, uses double"
    )
    totals = summarize(partial_counts, ["piece"], uses="sum(uses)").toArrow()
    return np.bincount(
        totals["piece"].to_numpy(), totals["uses"].to_numpy(), model.size
    )


def _fit(
    model: SubwordModel, word_counts: DataFrame, num_end_tokens: int
) -> SubwordModel:
    """Fit the piece probabilities to all training words by expectation maximization."""
    train_words = project(
        word_counts.where("count > 0"),
        "*",
        spelling=_SPACE_PREFIXED_WORD_SQL,
        magnitude="length(bin(count))",
    )
    model = _with_common_words(model, train_words)
    for _ in range(EM_ITERATIONS):
        model = model.refitted(
            _expected_piece_counts(model, train_words), num_end_tokens
        )
    return model


def _build_lexicon(word_counts: DataFrame, model: SubwordModel) -> DataFrame:
    """Add ``log10_prob``, each word's log10 probability under ``model``."""

    @F.arrow_udf("double")
    def log10_prob(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for words in batches:
            for chunk in chunk_slices(words):
                yield pa.array(model.word_log_probs(words[chunk]) / _LN_10)

    return word_counts.withColumn(
        "log10_prob", log10_prob(F.expr(_SPACE_PREFIXED_WORD_SQL))
    )


def _summarize_lexicon(lexicon: DataFrame) -> tuple[int, int, pa.Table]:
    """Return the total and distinct training word counts, and the words to broadcast."""
    buckets = summarize(
        project(lexicon, "count", magnitude=_FREQUENCY_BUCKET_SQL),
        ["magnitude"],
        words="count(*)",
        known="count_if(count > 0)",
        total="sum(count)",
    ).collect()
    buckets.sort(reverse=True)
    within_limit = np.cumsum([bucket.words for bucket in buckets]) <= COMMON_WORDS
    min_magnitude = min(
        (bucket.magnitude for bucket, fits in zip(buckets, within_limit) if fits),
        default=64,
    )
    common_words = lexicon.where(
        f"{_FREQUENCY_BUCKET_SQL} >= {min_magnitude} AND length(word) <= {COMMON_WORD_BYTES}"
    )
    num_train_words = sum(bucket.total for bucket in buckets)
    vocab_size = sum(bucket.known for bucket in buckets)
    return (
        num_train_words,
        vocab_size,
        project(common_words, "word", **_SCORE_TERMS).toArrow(),
    )


def _sum_common_words(texts: DataFrame, common_words: pa.Table) -> DataFrame:
    """Sum the score terms of each text's common words, and collect its other words in ``rare``."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = {
            name: np.append(common_words[name].to_numpy(), 0) for name in _SCORE_TERMS
        }
        for docs in _pieces(batches):
            words, row_indices = _split(docs["data"])
            word_indices = (
                pc.index_in(words, common_words["word"]).fill_null(-1).to_numpy()
            )
            rare_words = words.filter(word_indices < 0).combine_chunks()
            yield pa.record_batch(
                {
                    "key": docs["key"],
                    "trains": docs["trains"],
                    "words": np.bincount(row_indices, minlength=len(docs)),
                    "rare": list_array(
                        rare_words,
                        np.bincount(row_indices[word_indices < 0], minlength=len(docs)),
                    ),
                }
                | {
                    name: np.bincount(
                        row_indices, values[word_indices], len(docs)
                    ).astype(float)
                    for name, values in terms.items()
                }
            )

    schema = "key struct<doc_id: long, version: long>, trains long, words long, rare array<binary>"
    return texts.mapInArrow(
        score_batches, schema + "".join(f", {name} double" for name in _SCORE_TERMS)
    )


def _add_rare_words(partial_sums: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add rare-word terms to the sums. Duplicate rows share a key, so its sum is split evenly."""
    rare_words = partial_sums.selectExpr("key.*", "posexplode(rare) AS (place, word)")
    rare_words = project(rare_words, "doc_id", "version", "word", leads="place = 0")
    aggregations = {
        f"rare_{name}": f"sum({term}) / count_if(leads)"
        for name, term in _SCORE_TERMS.items()
    }
    rare_sums = summarize(
        rare_words.join(lexicon.hint("merge"), "word"),
        ["doc_id", "version"],
        **aggregations,
    )
    rare_sums = project(rare_sums, *aggregations, key="struct(doc_id, version)")
    total_exprs = {name: f"{name} + coalesce(rare_{name}, 0)" for name in _SCORE_TERMS}
    return project(
        partial_sums.join(rare_sums.hint("merge"), "key", "left"),
        "key",
        "words",
        **total_exprs,
    )


def score_likelihood(
    docs: DataFrame,
    model: SubwordModel,
    train_filter: Column | None = None,
    refit: bool = False,
) -> DataFrame:
    """Score each text after lowercasing ASCII letters and splitting on ASCII whitespace.

    A text's tokens are its words plus one end token. The word model counts tokens in the rows
    where ``train_filter`` is true (all rows by default) and applies add-one smoothing. Returns
    one row per input row, with only these columns:

    - ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens``;
    - ``base_score``, the log10 probability under the word model;
    - ``score``, the log10 probability under ``model``, summed over all segmentations.

    With ``refit``, ``model`` is only the starting point: it is extended with the most frequent
    training words as pieces and fitted to the training rows. Like the word model, it then has an
    unknown-word token, so the two scores are comparable.

    A null or empty text contains only the end token. Null and duplicate ids do not affect the
    scores, and each duplicate row is counted and returned. An empty corpus returns no rows.
    """
    is_train = (
        F.lit(True) if train_filter is None else F.coalesce(train_filter, F.lit(False))
    )
    texts = docs.select(
        document_key().alias("key"),
        is_train.cast("long").alias("trains"),
        text_bytes().alias("data"),
    )
    with scratch_folder(docs.sparkSession, "likelihood") as scratch_dir:
        num_end_tokens = texts.agg(F.sum("trains")).first()[0] or 0
        word_counts = _count_words(texts)
        if refit:
            word_counts = checkpoint_table(word_counts, scratch_dir, "words")
            model = _fit(model, word_counts, num_end_tokens)
        lexicon = checkpoint_table(
            _build_lexicon(word_counts, model), scratch_dir, "lexicon"
        )
        num_train_words, vocab_size, common_words = _summarize_lexicon(lexicon)
        partial_sums = checkpoint_table(
            _sum_common_words(texts, common_words), scratch_dir, "partial"
        )
        end_token_known = min(num_end_tokens, 1)
        denominator = (
            num_train_words + num_end_tokens + vocab_size + end_token_known + 1
        )
        scores = project(
            _add_rare_words(partial_sums, lexicon),
            "key.doc_id",
            n_tokens="words + 1",
            n_known=f"bigint(round(known)) + {end_token_known}",
            train_tokens=f"{num_train_words + num_end_tokens}L",
            base_score=f"base + log10({num_end_tokens + 1}L) - (words + 1) * log10({denominator}L)",
            score=f"lattice + {model.end_log_prob / _LN_10}D",
        )
        return checkpoint_table(scores)

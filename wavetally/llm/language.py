"""Identify languages using sparse multinomial logistic regression on TF-IDF character n-grams.

Weights are trained with FTRL-Proximal and L1/L2 regularization (McMahan et al., 2013). In each
epoch, shards of the training sample start from the same state and Spark averages their updates.
Scores are calibrated by temperature scaling on held-out texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavetally.folders import scratch_folder
from wavetally.llm.arrays import (
    GOLDEN_RATIO_64,
    list_array,
    parent_indices,
    find_runs,
    chunk_slices,
    struct_array,
)
from wavetally.llm.corpus import (
    hash_partition_id,
    map_texts,
    checkpoint_table,
    sanitized_text,
    with_struct_fields,
)
from wavetally.llm.training import log_softmax, ternary_search, sample_per_label
from wavetally.operators.frames import summarize

UNDETERMINED = "und"
NGRAM_LENGTH = 3
FEATURE_BITS = 18
TRAINING_SHARDS = 8

_NUM_FEATURES = 1 << FEATURE_BITS
_LETTER_PATTERN = r"\p{L}"
# Hold out 20% of the sampled texts for temperature calibration.
_IS_CALIBRATION_ROW = "pmod(xxhash64(text, 'calibration'), 5) = 0"


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count hashed n-grams of 1 to ``NGRAM_LENGTH`` characters in each lowercased text.

    Returns the row index, feature index and count of each distinct n-gram, sorted by row.
    """
    padded = [f" {text.lower()} " for text in texts.to_pylist()]
    lengths = np.array([len(text) for text in padded])
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    sentinel = len(padded) << FEATURE_BITS
    key_type = np.min_scalar_type(sentinel)
    rows = parent_indices(lengths).astype(key_type) << FEATURE_BITS

    keys = np.full((NGRAM_LENGTH, len(code_points)), sentinel, key_type)
    hashes = np.ones(len(code_points), np.uint64)
    for offset in range(NGRAM_LENGTH):
        shifted = code_points[offset:]
        hashes = hashes[: len(shifted)]
        hashes += shifted
        hashes *= GOLDEN_RATIO_64
        keys[offset, : len(hashes)] = hashes >> (64 - FEATURE_BITS)
        keys[offset] |= rows
    for offset_from_end in range(1, NGRAM_LENGTH):
        keys[offset_from_end:, np.cumsum(lengths) - offset_from_end] = sentinel

    keys = np.sort(keys, axis=None)
    starts, counts = find_runs(keys[: keys.searchsorted(key_type.type(sentinel))])
    rows, features = np.divmod(keys[starts].astype(np.int64), _NUM_FEATURES)
    return rows, features, counts


def _tf_idf(
    texts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalized TF-IDF vectors in sparse COO form: rows, features and values."""
    rows, features, counts = _count_ngrams(texts)
    values = (1 + np.log(counts)) * idf[features]
    return rows, features, values / np.sqrt(np.bincount(rows, values * values))[rows]


def _inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    """Compute each feature's smoothed IDF, pre-aggregating document counts per partition."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NUM_FEATURES + 1, np.int64)
        for batch in batches:
            counts[_NUM_FEATURES] += len(batch)
            for chunk in chunk_slices(batch["text"]):
                np.add.at(counts, _count_ngrams(batch["text"][chunk])[1], 1)
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "feature long, n long"
    )
    totals = summarize(partial_counts, ["feature"], n="sum(n)").toArrow()
    counts = np.zeros(_NUM_FEATURES + 1)
    counts[totals["feature"].to_numpy()] = totals["n"].to_numpy()
    return (
        1 + np.log((1 + counts[_NUM_FEATURES]) / (1 + counts[:_NUM_FEATURES]))
    ).astype(np.float32)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer with learning rate ``alpha / (beta + sqrt(n))`` and L1/L2 penalties.

    Each weight's state consists of ``z``, the adjusted sum of gradients, and ``n``, the sum of
    squared gradients. A weight is exactly zero while ``abs(z) <= l1``.
    """

    alpha: float = 1.0
    beta: float = 0.02
    l1: float = 0.002
    l2: float = 0.001
    epochs: int = 3

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights that minimize the cumulative regularized loss."""
        soft_thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update ``state``, of shape (2, features, labels), in place with one training example."""
        z, n = state[:, features]
        weights = self.weights(z, n)
        errors = np.exp(log_softmax(values @ weights))
        errors[label] -= 1
        gradient = np.outer(values, errors)
        new_n = n + gradient * gradient
        state[0, features] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
        )
        state[1, features] = new_n


def _train(
    sample: DataFrame, languages: list[str], idf: np.ndarray, ftrl: Ftrl
) -> np.ndarray:
    """Train and return the weights. State size is fixed per language, regardless of corpus size."""
    state = np.zeros((2, _NUM_FEATURES, len(languages)), np.float32)

    def run_epoch(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("turn", "ascending"), ("label", "ascending")])
        local_state = state.copy()
        for chunk in chunk_slices(shard["text"]):
            rows, features, values = _tf_idf(shard["text"][chunk], idf)
            for label, start, size in zip(
                shard["label"][chunk].to_pylist(), *find_runs(rows)
            ):
                example = slice(start, start + size)
                ftrl.learn(
                    local_state,
                    features[example],
                    values[example],
                    languages.index(label),
                )
        deltas = (local_state - state).ravel()
        return pa.table({"cell": np.flatnonzero(deltas), "step": deltas[deltas != 0]})

    partition_id = hash_partition_id("text", TRAINING_SHARDS)
    sort_key = F.xxhash64("text", "label")
    shards = sample.select(
        "text", "label", partition_id.alias("part"), sort_key.alias("turn")
    )
    shards = shards.repartitionById(TRAINING_SHARDS, "part").groupBy("part")
    for _ in range(ftrl.epochs):
        deltas = shards.applyInArrow(run_epoch, "cell long, step float")
        mean_deltas = summarize(deltas, ["cell"], step="avg(step)").toArrow()
        state.ravel()[mean_deltas["cell"].to_numpy()] += mean_deltas["step"].to_numpy()
    return ftrl.weights(*state)


def _compute_logits(
    texts: pa.Array, idf: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    rows, features, values = _tf_idf(texts, idf)
    split_indices = find_runs(rows)[0][1:]
    vectors = zip(np.split(features, split_indices), np.split(values, split_indices))
    return np.array(
        [row_values @ weights[row_features] for row_features, row_values in vectors]
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Fit the softmax temperature by minimizing cross-entropy.

    Label smoothing with one pseudo-error keeps it above zero when every prediction is correct.
    """
    smoothing = 1 / (len(labels) + 2)
    targets = np.full(logits.shape, smoothing / logits.shape[1])
    targets[np.arange(len(labels)), labels] += 1 - smoothing
    log_temperature = ternary_search(
        lambda log_t: -(targets * log_softmax(logits / np.exp(log_t))).sum(), -4, 4
    )
    return float(np.exp(log_temperature))


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with per-feature IDF, per-language weights and a softmax temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(
        cls, docs: DataFrame, max_rows_per_language: int = 4000, ftrl: Ftrl = Ftrl()
    ) -> "LanguageModel":
        """Train a model on the ``text`` and ``lang`` columns.

        Rows with a null language or no letters are ignored, and IDF is computed over all
        remaining rows. The weights and temperature are fitted on at most
        ``max_rows_per_language`` distinct texts per language. Languages with fewer than 20 are
        excluded from calibration. If there are no valid rows, the model has no languages.
        """
        valid_docs = docs.select(
            sanitized_text().alias("text"), F.expr("string(lang) AS label")
        )
        valid_docs = valid_docs.where(
            F.col("label").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
        )
        idf = _inverse_document_frequencies(valid_docs)
        is_holdout = F.expr(
            f"{_IS_CALIBRATION_ROW} AND least(population, {max_rows_per_language}) >= 20"
        )

        with scratch_folder(docs.sparkSession, "language") as folder:
            sample = checkpoint_table(
                sample_per_label(valid_docs, "text", max_rows_per_language), folder
            )
            languages = sorted(
                row.label for row in sample.select("label").distinct().collect()
            )
            weights = _train(sample.where(~is_holdout), languages, idf, ftrl)

            def predict_logits(texts: pa.Array) -> pa.Array:
                lengths = np.full(len(texts), len(languages))
                return list_array(_compute_logits(texts, idf, weights).ravel(), lengths)

            logits = map_texts(predict_logits, "array<double>")
            holdout_rows = sorted(
                sample.where(is_holdout).select("label", logits).collect()
            )

        model = cls(languages, idf, weights)
        if not holdout_rows:
            return model
        labels, logits = map(np.array, zip(*holdout_rows))
        temperature = fit_temperature(logits, np.searchsorted(languages, labels))
        return replace(model, temperature=temperature)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add the predicted language ``lang_pred`` and its probability ``lang_score`` from ``text``.

        Texts that are null or contain no letters get ``und`` with a score of 0, as do all texts
        if the model has no languages. Ties go to the first language in sorted order. Rows are
        scored independently, so duplicates are preserved and an empty corpus returns no rows.
        """
        fallback = F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("lang_score")
        )
        if not self.languages:
            return with_struct_fields(docs, fallback)
        languages = pa.array(self.languages)
        idf = self.idf
        weights = self.weights / self.temperature

        def classify(texts: pa.Array) -> pa.Array:
            scores = np.exp(log_softmax(_compute_logits(texts, idf, weights)))
            return struct_array(
                lang_pred=languages.take(scores.argmax(1)), lang_score=scores.max(1)
            )

        prediction = map_texts(
            classify, "struct<lang_pred: string, lang_score: double>"
        )
        return with_struct_fields(
            docs,
            F.when(sanitized_text().rlike(_LETTER_PATTERN), prediction).otherwise(
                fallback
            ),
        )

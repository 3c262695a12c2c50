"""Score text quality by comparing compressed sizes under two Zstandard dictionaries.

One dictionary is trained on good texts and the other on bad texts. A text's *advantage* is
``(bad - good) / (bad + good)`` for its two compressed sizes, and Platt scaling converts it to the
probability that the text is good. The calibration is cross-fitted: each labelled text's features
are computed with dictionaries trained without its fold.

Highly repetitive text compresses well without either dictionary, so its advantage is near zero
regardless of quality. The calibration therefore uses a second feature, the ratio of compressed
to raw size.
"""

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavetally.folders import scratch_folder
from wavetally.llm.corpus import (
    hash_partition_id,
    map_texts,
    checkpoint_table,
    sanitized_text,
)
from wavetally.llm.training import ternary_search, sample_per_label
from wavetally.operators.frames import project, union_all

# Dropping a good text costs more than keeping a bad one, so the threshold is below 0.5.
MIN_QUALITY = 0.3
# Compress in frames of this size, or long texts would mostly reference themselves instead of the
# dictionary.
FRAME_BYTES = 1024
COMPRESSION_LEVEL = 3
NUM_FOLDS = 5

# Coefficients before calibration: advantage, compression ratio and intercept.
_DEFAULT_COEFFICIENTS = (20.0, 0.0, 0.0)
_REGULARIZATION_STRENGTH = 1e-4


def _split_frames(text: bytes) -> list[bytes]:
    return [
        text[start : start + FRAME_BYTES] for start in range(0, len(text), FRAME_BYTES)
    ]


def _build_dictionary(excerpts: list[bytes], size: int) -> bytes:
    """Train a dictionary, or concatenate the excerpts if there is too little data to train on."""
    if len(excerpts) < 16 or sum(map(len, excerpts)) <= size:
        return b"".join(excerpts)
    return zstandard.train_dictionary(
        size, excerpts, k=50, d=6, level=COMPRESSION_LEVEL
    ).as_bytes()


def _build_fold_dictionaries(
    sample: DataFrame, size: int, excerpt_bytes: int
) -> list[tuple[bytes, bytes]]:
    """Return a (good, bad) dictionary pair per held-out fold, then a pair trained on all folds."""

    def build_for_label(rows: pa.Table) -> pa.Table:
        folds = rows["fold"].to_pylist()
        excerpts = rows["excerpt"].to_pylist()
        shuffled = sorted(zip(map(crc32, excerpts), excerpts, folds))
        train_sets = (
            [excerpt for _, excerpt, fold in shuffled if fold != held_out]
            for held_out in range(NUM_FOLDS + 1)
        )
        dictionaries = [_build_dictionary(train_set, size) for train_set in train_sets]
        return pa.table({"label": rows["label"][:1], "built": [dictionaries]})

    # Take fixed-size excerpts from every text so a few long texts cannot dominate the dictionaries.
    start_sql = f"greatest(length(data) DIV 4 * quarter - {excerpt_bytes // 2}, 0) + 1"
    excerpts_sql = f"transform(array(1, 3), quarter -> substring(data, {start_sql}, {excerpt_bytes}))"
    texts = project(sample.where("text != ''"), "label", "fold", data="binary(text)")
    excerpt_df = project(
        texts, "label", "fold", excerpt=f"explode(array_distinct({excerpts_sql}))"
    )
    dictionary_df = excerpt_df.groupBy("label").applyInArrow(
        build_for_label, "label int, built array<binary>"
    )
    by_label = dict(dictionary_df.collect())
    return list(
        zip(
            *(
                map(bytes, by_label.get(label, [b""] * (NUM_FOLDS + 1)))
                for label in (1, 0)
            )
        )
    )


def _compressed_sizes(texts: list[bytes], dictionary: bytes) -> np.ndarray:
    compress = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_content_size=False,
        write_dict_id=False,
    ).compress
    return np.array(
        [sum(len(compress(frame)) for frame in _split_frames(text)) for text in texts]
    )


def _compression_features(
    texts: pa.Array, dictionaries: tuple[bytes, bytes]
) -> np.ndarray:
    """Return each text's advantage, compression ratio (capped at 1) and a constant 1."""
    encoded = texts.cast("binary").to_pylist()
    good_sizes, bad_sizes = (
        _compressed_sizes(encoded, dictionary) for dictionary in dictionaries
    )
    advantages = (bad_sizes - good_sizes) / np.maximum(bad_sizes + good_sizes, 1)
    ratios = np.minimum(good_sizes, bad_sizes) / np.maximum(
        [len(text) for text in encoded], 1
    )
    return np.column_stack([advantages, np.minimum(ratios, 1), np.ones(len(texts))])


def _fit_platt_scaling(
    features: np.ndarray, labels: np.ndarray, population_counts: np.ndarray
) -> np.ndarray:
    """Fit the logistic coefficients, weighting each class by its share of all labelled rows."""
    sample_counts = np.bincount(labels, minlength=2)[labels]
    targets = np.where(labels == 1, sample_counts + 1, 1) / (sample_counts + 2)
    weights = (
        population_counts / sample_counts / np.mean(population_counts / sample_counts)
    )

    def loss(coefs: np.ndarray) -> float:
        logits = features @ coefs
        l2_penalty = (
            _REGULARIZATION_STRENGTH * np.square(coefs - _DEFAULT_COEFFICIENTS).sum()
        )
        return weights @ (np.logaddexp(0, logits) - targets * logits) + l2_penalty / 2

    coefs = np.array(_DEFAULT_COEFFICIENTS)
    for _ in range(20):
        probs = np.exp(-np.logaddexp(0, -features @ coefs))
        gradient = (weights * (probs - targets)) @ features
        gradient += _REGULARIZATION_STRENGTH * (coefs - _DEFAULT_COEFFICIENTS)
        hessian = (weights * probs * (1 - probs) * features.T) @ features
        newton_step = np.linalg.solve(
            hessian + _REGULARIZATION_STRENGTH * np.eye(len(coefs)), gradient
        )
        coefs = coefs - newton_step * ternary_search(
            lambda step_size: loss(coefs - step_size * newton_step), 0, 2
        )
    return coefs


@dataclass(frozen=True)
class QualityModel:
    """Good and bad compression dictionaries, with logistic coefficients for scoring."""

    good: bytes
    bad: bytes
    curve: tuple[float, ...] = _DEFAULT_COEFFICIENTS

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows_per_label: int = 4000,
        dictionary_bytes: int = 16 * 1024,
        excerpt_bytes: int = 512,
    ) -> "QualityModel":
        """Train on the documents labelled 1 or 0 in ``labels`` (``doc_id``, ``quality``).

        At most ``max_rows_per_label`` documents are sampled per label. Each contributes two
        excerpts of ``excerpt_bytes`` to the dictionaries, and its full text is used for
        calibration. Other label values, null labels and labels without a document are ignored, and
        rows are deduplicated. A label with no texts gets an empty dictionary, and a model trained
        without labels scores every text 0.5.
        """
        labels = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL")
        sampled_labels = sample_per_label(
            project(labels, "doc_id", label="int(quality)"),
            "doc_id",
            max_rows_per_label,
        )
        texts = docs.select("doc_id", sanitized_text().alias("text"))
        labelled = texts.join(F.broadcast(sampled_labels), "doc_id").distinct()

        def compute_fold_features(fold: int) -> DataFrame:
            out_of_fold_dicts = dictionaries[fold]
            features = map_texts(
                lambda texts: pa.array(
                    list(_compression_features(texts, out_of_fold_dicts))
                ),
                "array<double>",
            )
            return sample.where(f"fold = {fold}").select(
                features, "label", "population"
            )

        with scratch_folder(docs.sparkSession, "quality") as scratch_dir:
            sample = checkpoint_table(
                labelled.withColumn("fold", hash_partition_id("text", NUM_FOLDS)),
                scratch_dir,
            )
            dictionaries = _build_fold_dictionaries(
                sample, dictionary_bytes, excerpt_bytes
            )
            calibration_rows = sorted(
                union_all(map(compute_fold_features, range(NUM_FOLDS))).collect()
            )
        if not calibration_rows:
            return cls(*dictionaries[NUM_FOLDS])
        return cls(
            *dictionaries[NUM_FOLDS],
            tuple(_fit_platt_scaling(*map(np.array, zip(*calibration_rows)))),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``quality_score``, the probability that a document is good based only on its text.

        Null and empty texts are scored with an advantage and compression ratio of 0. Rows are
        scored independently, so duplicate rows are kept and an empty corpus returns no rows.
        """
        return docs.withColumn("quality_score", self._probability())

    def keep_good(self, docs: DataFrame, min_quality: float = MIN_QUALITY) -> DataFrame:
        """Filter to documents that score at least ``min_quality``, preserving the input schema."""
        return docs.where(self._probability() >= min_quality)

    def _probability(self) -> Column:
        dictionaries = (self.good, self.bad)
        coefs = self.curve
        logit = map_texts(
            lambda texts: pa.array(_compression_features(texts, dictionaries) @ coefs),
            "double",
        )
        return 1 / (1 + F.exp(-logit))

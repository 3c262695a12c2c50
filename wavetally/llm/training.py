"""Shared classifier training utilities: bounded stratified sampling and calibration search."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from wavetally.operators.frames import project, summarize
from wavetally.operators.joins import as_dimension


def sample_per_label(df: DataFrame, hash_col: str, limit: int) -> DataFrame:
    """Deterministically sample at most ``limit`` distinct rows per non-null ``label``.

    Selects the rows with the smallest hash of ``hash_col``. Rows are prefiltered on that hash,
    so only about twice the sample size is sorted. Adds a ``population`` column with the number
    of distinct rows for the label.
    """
    df = project(
        df.where("label IS NOT NULL"),
        "*",
        draw=f"xxhash64({hash_col}) / pow(2, 64) + 0.5",
    )
    label_counts = as_dimension(
        summarize(df, ["label"], population="count(DISTINCT draw)")
    )
    candidates = (
        df.join(label_counts, "label")
        .where(f"draw * population <= {2 * limit + 20}")
        .distinct()
    )
    ranked = project(
        candidates, "*", place="row_number() OVER (PARTITION BY label ORDER BY draw)"
    )
    return ranked.where(f"place <= {limit}").drop("draw", "place")


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to log-probabilities along the last axis."""
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def ternary_search(loss: Callable[[float], float], low: float, high: float) -> float:
    """Return the point in ``[low, high]`` that minimizes a unimodal loss, by ternary search."""
    while high - low > 1e-4:
        left = (2 * low + high) / 3
        right = (low + 2 * high) / 3
        low, high = (low, right) if loss(left) <= loss(right) else (left, high)
    return (low + high) / 2

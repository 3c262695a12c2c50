"""Split a batch of texts into words and hash them, without allocating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wavetally.llm.arrays import (
    GOLDEN_RATIO_64,
    buffers,
    run_start_mask,
    extract_byte_ranges,
    mix64,
    uint64_windows,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

_SPACE = ord(" ")


def _build_translation_table(separators: bytes) -> bytes:
    """Build a translation table that lowercases ASCII letters and maps separators to spaces."""
    return bytes(_SPACE if byte in separators else byte for byte in range(256)).lower()


WHITESPACE_TRANSLATION = _build_translation_table(b" \t\n\v\f\r")
PUNCTUATION_TRANSLATION = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


@dataclass(frozen=True)
class Words:
    """Tokenized texts, stored as byte ranges of ``data``. Text ``i`` has ``counts[i]`` words."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, translation: bytes = WHITESPACE_TRANSLATION
    ) -> "Words":
        """Split texts on the separators in a translation table, lowercasing ASCII letters."""
        data, offsets = buffers(texts)
        data = np.frombuffer(data.tobytes().translate(translation), np.uint8)
        in_word = data != _SPACE
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            data, starts, ends - starts, np.diff(np.searchsorted(starts, offsets))
        )

    def values(self) -> pa.Array:
        """Return the bytes of each word."""
        return extract_byte_ranges(self.data, self.starts, self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in eight-byte chunks."""
        chunk_counts = (self.lengths + 7) >> 3
        chunk_offsets = concat_ranges(0, chunk_counts) << 3
        remaining_bytes = np.repeat(self.lengths, chunk_counts) - chunk_offsets
        values = uint64_windows(self.data)[
            np.repeat(self.starts, chunk_counts) + chunk_offsets
        ]
        values <<= (np.maximum(8 - remaining_bytes, 0) << 3).astype(np.uint64)
        values += remaining_bytes.astype(np.uint64) * GOLDEN_RATIO_64
        return np.add.reduceat(mix64(values), lengths_to_offsets(chunk_counts)[:-1])


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine each window of ``width`` consecutive hashes into an n-gram hash."""
    ngrams = hashes[: max(len(hashes) - width + 1, 0)]
    for step in range(1, width):
        ngrams = ngrams * GOLDEN_RATIO_64 + hashes[step : step + len(ngrams)]
    return mix64(ngrams)


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word shingle hashes, concatenated, and the count per text.

    A text with fewer than ``width`` words has one shingle, and a text without words has none.
    """
    words = Words.split(texts)
    padded_counts = np.maximum(words.counts, width)
    offsets = lengths_to_offsets(padded_counts)
    hashes = np.zeros(offsets[-1], np.uint64)
    hashes[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    counts = np.where(words.counts > 0, padded_counts - width + 1, 0)
    shingles = hash_ngrams(hashes, width)[concat_ranges(offsets[:-1], counts)]
    for text_shingles in np.split(shingles, np.cumsum(counts)):
        text_shingles.sort()
    text_ids = parent_indices(counts)
    distinct = run_start_mask(text_ids, shingles)
    return shingles[distinct], np.bincount(text_ids[distinct], minlength=len(counts))

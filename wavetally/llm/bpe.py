"""Byte-level BPE encoding and decoding using recursive DuckDB queries inside each Spark task.

Each byte of each distinct word starts as a row with its position, its token and the next token.
Each iteration joins the rows to the merge table and merges each word's leftmost lowest-ranked
pair, until no mergeable pairs remain. Decoding joins token IDs to their bytes and concatenates
them with an ordered aggregation. Token IDs match those produced by tiktoken.
"""

import base64
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass
from itertools import count
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavetally.errors import InputError
from wavetally.llm.arrays import (
    batch_slices,
    binary_array,
    buffers,
    list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    chunk_slices,
    struct_array,
)
from wavetally.llm.corpus import sanitized_text, with_struct_fields
from wavetally.llm.vocabulary import PieceTrie

# The pre-tokenization pattern published with the GPT-2 vocabulary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Words are deduplicated within chunks of this size, so each is encoded once per chunk.
SHARED_BYTES = 32 * 1024 * 1024
QUERY_ROWS = 500_000
LONG_WORD_BYTES = 64

_APPLY_MERGES_SQL = """
WITH RECURSIVE state(word, pos, token, following, settled) AS (
    SELECT word, pos, token, following, false FROM letters
    UNION ALL ({step})
)
SELECT word, token FROM state WHERE settled ORDER BY word, pos
"""

# Drop the left row of the selected pair and update both adjacent rows with the merged token.
_LEFTMOST_PAIR_SQL = """
WITH lowest AS (
    SELECT word, min(merged::BIGINT << 32 | pos) AS choice
    FROM state JOIN merges USING (token, following)
    WHERE NOT settled
    GROUP BY word
), chosen AS (
    SELECT word, (choice >> 32)::INT AS merged, (choice & 4294967295)::INT AS place FROM lowest
)
SELECT word, if(pos > place, pos - 1, pos), if(pos = place + 1, merged, token),
       if(pos = place - 1, merged, following), place IS NULL
FROM state LEFT JOIN chosen USING (word)
WHERE NOT settled AND pos IS DISTINCT FROM place
"""

# A merged token only appears in pairs ranked higher than itself, so the leftmost pair's other
# occurrences always merge next. A long run such as "-----" can merge them all in one iteration.
_ALL_OCCURRENCES_SQL = """
WITH paired AS (
    SELECT word, pos, token, merged, min(merged) OVER (PARTITION BY word) AS lowest
    FROM state LEFT JOIN merges USING (token, following)
    WHERE NOT settled
), chosen AS (
    SELECT *, (pos - max(if(merged = lowest, -1, pos)) OVER earlier) % 2 = 1 AS contracts
    FROM paired
    WINDOW earlier AS (PARTITION BY word ORDER BY pos ROWS UNBOUNDED PRECEDING)
), contracted AS (
    SELECT word, pos, if(contracts, merged, token) AS token, lowest IS NULL AS settled
    FROM chosen
    QUALIFY NOT lag(contracts, 1, false) OVER (PARTITION BY word ORDER BY pos)
)
SELECT word, (row_number() OVER in_word - 1)::INT, token, lead(token, 1, -1) OVER in_word, settled
FROM contracted
WINDOW in_word AS (PARTITION BY word ORDER BY pos)
"""

_DECODE_SQL = """
SELECT doc, unhex(string_agg(hex, '' ORDER BY pos)) AS decoded
FROM tokens JOIN pieces USING (id)
GROUP BY doc
"""


@dataclass(frozen=True)
class BpeVocabulary:
    """The ``pieces`` (id, piece), the ``merges`` (token, following, merged) and a split pattern.

    A piece's ID is also its rank, and ranks follow the order in which the merges were learned.
    """

    pieces: pa.Table
    merges: pa.Table
    pattern: str

    @classmethod
    def from_ranks(
        cls, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> "BpeVocabulary":
        """Build a vocabulary with a merge for each pair of pieces that forms another piece."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise InputError("a byte-level vocabulary must have a piece for every byte")
        merges = [
            (ranks[piece[:split_pos]], ranks[piece[split_pos:]], rank)
            for piece, rank in ranks.items()
            for split_pos in range(1, len(piece))
            if piece[:split_pos] in ranks and piece[split_pos:] in ranks
        ]
        columns = zip(
            ("token", "following", "merged"),
            np.array(merges, np.int32).reshape(-1, 3).T,
        )
        pieces = {"id": pa.array(ranks.values(), pa.int32()), "piece": list(ranks)}
        return cls(pa.table(pieces), pa.table(dict(columns)), pattern)

    @classmethod
    def from_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> "BpeVocabulary":
        """Load a ``.tiktoken`` file, which has a Base64-encoded piece and its rank on each line."""
        fields = Path(path).read_bytes().split()
        ranks = dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
        return cls.from_ranks(ranks, pattern)


def _replace_rows(lists: pa.Array, indices: np.ndarray, values: pa.Array) -> pa.Array:
    """Return a copy of an array with the rows at ``indices`` replaced by ``values``."""
    take_indices = np.arange(len(lists))
    take_indices[indices] = len(lists) + np.arange(len(indices))
    return pa.concat_arrays([lists, values]).take(take_indices)


def _concat_lists(lists: pa.Array, counts: np.ndarray) -> pa.Array:
    """Concatenate the first ``counts[0]`` lists, then the next ``counts[1]``, and so on."""
    offsets = lists.offsets.to_numpy()[lengths_to_offsets(counts)]
    return list_array(lists.flatten(), np.diff(offsets))


class _Codec:
    """A per-task BPE encoder and decoder backed by an in-memory DuckDB database."""

    def __init__(self, vocabulary: BpeVocabulary):
        self._split = regex.compile(vocabulary.pattern).findall
        self._pieces = vocabulary.pieces["piece"]
        self._ids = vocabulary.pieces["id"].to_numpy()
        self._byte_ids = self._look_up(pa.array([bytes([byte]) for byte in range(256)]))
        self._trie: PieceTrie | None = None
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._database.from_arrow(vocabulary.merges).create("merges")
        self._database.from_arrow(vocabulary.pieces).select(
            "id, hex(piece) hex"
        ).create("pieces")

    def close(self) -> None:
        self._database.close()

    def _query(self, sql: str, name: str, **columns: np.ndarray) -> pa.Table:
        table = pa.table(
            {column: values.astype(np.int32) for column, values in columns.items()}
        )
        self._database.register(name, table)
        return self._database.sql(sql).to_arrow_table()

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return the token ID of each word, or -1 if it is not in the vocabulary."""
        indices = pc.index_in(words, self._pieces).fill_null(-1).to_numpy()
        return np.where(indices < 0, indices, self._ids[indices])

    def _contract(self, words: pa.Array, step: str) -> pa.Array:
        data, offsets = buffers(words)
        lengths = np.diff(offsets)
        tokens = self._byte_ids[data]
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets[1:] - 1] = -1
        columns = {
            "word": parent_indices(lengths),
            "pos": concat_ranges(0, lengths),
            "token": tokens,
        }
        result = self._query(
            _APPLY_MERGES_SQL.format(step=step),
            "letters",
            **columns,
            following=next_tokens,
        )
        return list_array(
            result["token"].combine_chunks(), np.bincount(result["word"].to_numpy())
        )

    def _cut_long_words(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split long words at positions no piece spans. Return the segments and counts per word."""
        data, offsets = buffers(words)
        lengths = np.diff(offsets)
        is_long = lengths > LONG_WORD_BYTES
        if not is_long.any():
            return words, np.ones_like(lengths)
        self._trie = self._trie or PieceTrie(self._pieces.to_pylist())
        positions = concat_ranges(offsets[:-1][is_long], lengths[is_long])
        starts, ends, _ = self._trie.occurrences(
            data[positions], lengths_to_offsets(lengths[is_long])
        )
        span_counts = np.cumsum(np.bincount(starts + 1) - np.bincount(ends))[:-1]
        boundaries = np.union1d(offsets, positions[span_counts == 0])
        return binary_array(data, np.diff(boundaries)), np.diff(
            boundaries.searchsorted(offsets)
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        piece_ids = self._look_up(words)
        oov_indices = np.flatnonzero(piece_ids < 0)
        segments, counts = self._cut_long_words(words.take(oov_indices))
        lengths = pc.binary_length(segments).to_numpy()
        tokens = pa.nulls(len(segments), pa.list_(pa.int32()))
        for step, mask in (
            (_LEFTMOST_PAIR_SQL, lengths <= LONG_WORD_BYTES),
            (_ALL_OCCURRENCES_SQL, lengths > LONG_WORD_BYTES),
        ):
            # Batch by length, since words of similar length need a similar number of iterations.
            indices = np.flatnonzero(mask)[np.argsort(lengths[mask])]
            for batch in batch_slices(lengths[indices], QUERY_ROWS):
                merged = self._contract(segments.take(indices[batch]), step)
                tokens = _replace_rows(tokens, indices[batch], merged)
        return _replace_rows(
            list_array(piece_ids, np.ones_like(piece_ids)),
            oov_indices,
            _concat_lists(tokens, counts),
        )

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Encode texts and yield their token IDs in batches."""
        for chunk in chunk_slices(texts, SHARED_BYTES):
            word_to_id: dict[str, int] = defaultdict(count().__next__)
            word_ids, offsets = array("i"), [0]
            for text in texts[chunk]:
                word_ids.extend(map(word_to_id.__getitem__, self._split(text.as_py())))
                offsets.append(len(word_ids))
            words = pa.array(list(word_to_id), pa.string()).cast(pa.binary())
            word_to_id.clear()
            tokens = self._encode_words(words)
            counts = np.diff(offsets)
            for batch in batch_slices(counts, QUERY_ROWS):
                batch_word_ids = np.asarray(
                    word_ids[offsets[batch.start] : offsets[batch.stop]]
                )
                yield _concat_lists(tokens.take(batch_word_ids), counts[batch])

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode lists of token IDs into bytes."""
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        texts = [pa.array([], pa.binary())]
        for batch in batch_slices(lengths, QUERY_ROWS):
            flat_ids = ids[batch].flatten().fill_null(-1).to_numpy()
            sizes = lengths[batch]
            tokens = {
                "doc": parent_indices(sizes),
                "pos": concat_ranges(0, sizes),
                "id": flat_ids,
            }
            result = self._query(_DECODE_SQL, "tokens", **tokens)
            empty = pa.repeat(b"", len(sizes))
            texts.append(
                _replace_rows(
                    empty, result["doc"].to_numpy(), result["decoded"].combine_chunks()
                )
            )
        return pa.concat_arrays(texts)


def _make_codec_udf(
    vocabulary: BpeVocabulary,
    func: Callable[[_Codec, pa.Array], Iterator[pa.Array]],
    return_type: str,
) -> Callable[[Column], Column]:
    def apply_codec(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with closing(_Codec(vocabulary)) as codec:
            for column in columns:
                yield from func(codec, column)

    return F.arrow_udf(apply_codec, return_type).asNondeterministic()


def encode(docs: DataFrame, vocabulary: BpeVocabulary) -> DataFrame:
    """Add a ``token_ids`` column. Special tokens are encoded as ordinary text.

    Null and empty texts produce an empty list. There is no shuffle, so document IDs are ignored,
    duplicate rows are preserved, and an empty corpus returns no rows.
    """
    encode_udf = _make_codec_udf(vocabulary, _Codec.encode, "array<int>")
    return docs.withColumn("token_ids", encode_udf(sanitized_text()))


def decode(df: DataFrame, vocabulary: BpeVocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column.

    Null lists, null IDs and out-of-vocabulary IDs decode to empty bytes.
    """
    decode_udf = _make_codec_udf(
        vocabulary, lambda codec, ids: iter([codec.decode(ids)]), "binary"
    )
    return df.withColumn(
        "decoded", decode_udf(F.col("token_ids").try_cast("array<int>"))
    )


def round_trip(docs: DataFrame, vocabulary: BpeVocabulary) -> DataFrame:
    """Encode and decode in a single UDF, using one Python worker per task instead of two."""

    def encode_and_decode(codec: _Codec, texts: pa.Array) -> Iterator[pa.Array]:
        for ids in codec.encode(texts):
            yield struct_array(token_ids=ids, decoded=codec.decode(ids))

    round_trip_udf = _make_codec_udf(
        vocabulary, encode_and_decode, "struct<token_ids: array<int>, decoded: binary>"
    )
    return with_struct_fields(docs, round_trip_udf(sanitized_text()))

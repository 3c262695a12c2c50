"""Compute corpus-wide counts for each document's hashed keys.

Joining exploded keys to their counts would shuffle every occurrence three times and send all
occurrences of a hot key to one task. Instead, documents are hash-partitioned once. Each partition
sends each distinct key once, as four bytes, to the bucket that aggregates it, and receives totals
only for keys that occur more than once. A key present in every document therefore costs one
entry per partition, and the numbers of partitions and buckets scale with the corpus.

Keys with the same bucket and low 32 bits collide and are counted together, which affects fewer
than one in a thousand. Counts are therefore upper bounds, but are consistent across partitions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from wavetally.llm.arrays import (
    ROW_BYTES,
    binary_array,
    buffers,
    find_runs,
    chunk_slices,
)
from wavetally.llm.corpus import choose_num_partitions, hash_partition_id

_MESSAGE_SCHEMA = "part int, sender int, keys binary, counts binary, labels binary"
_MAX_COUNT = np.iinfo(np.uint32).max


def _slots(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Replace the high 32 bits of each 64-bit key with its bucket ID."""
    return ((keys >> 32) * np.uint64(num_buckets) >> 32 << 32) | keys.astype(np.uint32)


def _pack_messages(
    receivers: np.ndarray,
    sender: int,
    keys: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
) -> pa.Table:
    """Pack entries into one row per receiver, sorted by label for better compression."""
    order = np.argsort(receivers.astype(np.uint64) << 32 | labels)
    starts, lengths = find_runs(receivers[order])
    entries = {"keys": keys, "counts": np.minimum(counts, _MAX_COUNT), "labels": labels}
    return pa.table(
        {
            "part": receivers[order[starts]].astype(np.int32),
            "sender": np.full(len(starts), sender, np.int32),
        }
        | {
            name: binary_array(values[order].astype(np.uint32), lengths)
            for name, values in entries.items()
        }
    )


def _unpack_messages(messages: pa.Table) -> list[np.ndarray]:
    """Unpack messages into parallel arrays of senders, keys, counts and labels."""
    packed = [buffers(messages[name]) for name in ("keys", "counts", "labels")]
    senders = np.repeat(messages["sender"].to_numpy(), np.diff(packed[0][1]) // 4)
    return [senders, *(data.view(np.uint32) for data, _ in packed)]


def _aggregate_bucket(reports: pa.Table) -> pa.Table:
    """Sum one bucket's partial counts and send totals of repeated keys back to their partitions."""
    senders, keys, counts, labels = _unpack_messages(reports)
    order = np.argsort(keys)
    starts, lengths = find_runs(keys[order])
    totals = np.repeat(np.add.reduceat(counts[order], starts, dtype=np.int64), lengths)
    min_labels = np.repeat(np.minimum.reduceat(labels[order], starts), lengths)
    is_repeated = totals > 1
    indices = order[is_repeated]
    bucket = reports["part"][0].as_py()
    return _pack_messages(
        senders[indices],
        bucket,
        keys[indices],
        totals[is_repeated],
        min_labels[is_repeated],
    )


class GlobalKeyTotals:
    """Corpus-wide counts and minimum labels for the keys in one partition."""

    def __init__(self, messages: pa.Table, num_buckets: int):
        senders, keys, counts, labels = _unpack_messages(messages)
        self._buckets = num_buckets
        self._slots = pd.Index(senders.astype(np.uint64) << 32 | keys)
        self._counts = np.append(counts.astype(np.int64), 1)
        self._labels = np.append(labels, np.uint32(0))

    def of(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's count and minimum label. The label is 0 for keys that occur once."""
        indices = self._slots.get_indexer(_slots(keys, self._buckets))
        return self._counts[indices], self._labels[indices]


@dataclass(frozen=True)
class Census:
    """A distributed key counter over rows with a binary ``data`` column.

    Rows are hash-partitioned on the ``dealt_by`` columns into ``parts`` partitions.
    """

    rows: DataFrame
    parts: int
    dealt_by: Sequence[str]

    @classmethod
    def over(
        cls, df: DataFrame, partition_bytes: int, dealt_by: Sequence[str] = ("doc_id",)
    ) -> "Census":
        """Measure the input size and plan partitions of about ``partition_bytes`` each."""
        total_bytes = df.agg(F.sum(F.octet_length("data") + ROW_BYTES)).first()[0] or 0
        return cls(
            df, choose_num_partitions(df, total_bytes, partition_bytes), dealt_by
        )

    def by_part(self, df: DataFrame) -> GroupedData:
        """Repartition and group by the ``part`` column, with one task per value."""
        return df.repartitionById(self.parts, "part").groupBy("part")

    def run(
        self,
        extract_keys: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
        transform: Callable[[pa.Table, GlobalKeyTotals], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Count keys across all partitions, then transform the rows using the totals.

        ``extract_keys`` returns a partition's 64-bit keys, one per occurrence to count, and a
        32-bit label for each. ``transform`` maps a chunk of a partition to rows matching
        ``schema``. Both passes reuse the same shuffle of the input.
        """
        num_buckets = self.parts

        def count_partition_keys(partition: pa.Table) -> pa.Table:
            keys, labels = extract_keys(partition)
            slots = _slots(keys, num_buckets)
            order = np.argsort(slots)
            starts, counts = find_runs(slots[order])
            slots = slots[order[starts]]
            min_labels = np.minimum.reduceat(labels[order], starts)
            return _pack_messages(
                slots >> 32, partition["part"][0].as_py(), slots, counts, min_labels
            )

        def transform_partition(partition: pa.Table, messages: pa.Table) -> pa.Table:
            totals = GlobalKeyTotals(messages, num_buckets)
            return pa.concat_tables(
                transform(partition[chunk], totals)
                for chunk in chunk_slices(partition["data"])
            )

        partition_id = hash_partition_id(F.struct(*self.dealt_by), num_buckets)
        partitions = self.by_part(self.rows.withColumn("part", partition_id))
        partial_counts = self.by_part(
            partitions.applyInArrow(count_partition_keys, _MESSAGE_SCHEMA)
        )
        global_counts = self.by_part(
            partial_counts.applyInArrow(_aggregate_bucket, _MESSAGE_SCHEMA)
        )
        return partitions.cogroup(global_counts).applyInArrow(
            transform_partition, schema
        )

"""Exact level-wise (Apriori-style) frequent itemset mining on bitmaps.

Each block of baskets is stored once as one bitmap per frequent item, a few bytes per basket.
The frequent itemsets of size k form a table, which is self-joined to generate the candidates of
size k + 1. Each (candidate chunk, bitmap shard) pair is processed by one task, so the load per
task is bounded regardless of item skew or the number of itemsets.
"""

from collections.abc import Iterator
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wavetally.folders import join_path, save, scratch_folder, materialize
from wavetally.operators.frames import project, summarize, union_all
from wavetally.operators.joins import as_dimension

CHUNK_CANDIDATES = 100_000
SHARD_BYTES = 32 * 1024 * 1024
CANDIDATES_PER_STEP = 1_024


def frequent_itemsets(df: DataFrame, basket: str, min_support: Fraction) -> DataFrame:
    """Find all itemsets (``items``) that occur in at least ``min_support`` of non-empty baskets.

    A basket is an array of distinct strings. With at most n items in a basket, at most
    n / ``min_support`` items can be frequent.
    """
    with scratch_folder(df.sparkSession, "itemsets") as scratch_dir:
        bitmaps = save(_build_bitmaps(df, basket), join_path(scratch_dir, "bitmaps"))
        num_baskets = project(bitmaps, "coalesce(sum(leads), 1)").first()[0]
        is_frequent = f"freq >= {ceil(min_support * num_baskets)}L"
        singletons = summarize(
            bitmaps, ["item"], freq="sum(freq)", bytes="sum(length(bits))"
        )
        singletons = save(
            singletons.where(is_frequent), join_path(scratch_dir, "size-1")
        )
        num_shards = ceil(
            project(singletons, "coalesce(sum(bytes), 1)").first()[0] / SHARD_BYTES
        )
        bitmaps = bitmaps.join(
            as_dimension(singletons.select("item")), "item", "left_semi"
        )

        levels = [project(singletons, "array(item) AS items", "freq")]
        while num_candidates := _count_candidates(levels[-1]):
            num_chunks = ceil(num_candidates / CHUNK_CANDIDATES)
            next_level = _count_support(
                _generate_candidates(levels[-1]), num_chunks, bitmaps, num_shards
            ).where(is_frequent)
            levels.append(
                save(next_level, join_path(scratch_dir, f"size-{len(levels) + 1}"))
            )
        itemsets = project(
            union_all(levels),
            "items",
            set_size="size(items)",
            respondent_count="freq",
            support=f"freq / {num_baskets}L",
        )
        return materialize(itemsets)


def _split_prefixes(level: DataFrame) -> DataFrame:
    return project(
        level, stem="slice(items, 1, size(items) - 1)", last="element_at(items, -1)"
    )


def _count_candidates(level: DataFrame) -> int:
    pair_counts = summarize(
        _split_prefixes(level), ["stem"], pairs="count(*) * (count(*) - 1) DIV 2"
    )
    return project(pair_counts, "coalesce(sum(pairs), 0)").first()[0]


def _generate_candidates(level: DataFrame) -> DataFrame:
    """Merge each pair of frequent itemsets that differ only in their last item."""
    prefixes = _split_prefixes(level)
    pairs = prefixes.join(prefixes.withColumnRenamed("last", "added"), "stem").where(
        "last < added"
    )
    return project(pairs, items="concat(stem, array(last, added))")


def _build_bitmaps(df: DataFrame, basket: str) -> DataFrame:
    """Return the bitmap (``bits``) and frequency of each item in each block of baskets.

    ``leads`` counts the baskets that start with the item, so it sums to the non-empty basket count.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded = batch["basket"].flatten().dictionary_encode()
            item_idx = encoded.indices.to_numpy()
            num_items = len(encoded.dictionary)
            basket_idx = pc.list_parent_indices(batch["basket"]).to_numpy()
            bits = np.zeros((num_items, len(batch) // 64 + 1), np.int64)
            np.bitwise_or.at(bits, (item_idx, basket_idx // 64), 1 << basket_idx % 64)
            yield pa.record_batch(
                {
                    "block": pa.repeat(batch["serial"][0], num_items),
                    "item": encoded.dictionary,
                    "bits": pa.array([row.tobytes() for row in bits], pa.binary()),
                    "freq": np.bincount(item_idx),
                    "leads": np.bincount(
                        item_idx[np.diff(basket_idx, prepend=-1) > 0],
                        minlength=num_items,
                    ),
                }
            )

    baskets = project(df, basket=basket, serial="monotonically_increasing_id()")
    return baskets.mapInArrow(
        encode_batches, "block long, item string, bits binary, freq long, leads long"
    )


def _count_support(
    candidates: DataFrame, num_chunks: int, bitmaps: DataFrame, num_shards: int
) -> DataFrame:
    batch_size = CANDIDATES_PER_STEP

    def count_partial_support(chunk: pa.Table, shard: pa.Table) -> pa.Table:
        counts = np.zeros(len(chunk), np.int64)
        encoded = chunk["items"].combine_chunks().flatten().dictionary_encode()
        for block_id in pc.unique(shard["block"]) if len(chunk) else ():
            block = shard.filter(pc.equal(shard["block"], block_id))
            bits = np.array(
                [np.frombuffer(row, np.uint64) for row in block["bits"].to_pylist()]
            )
            # Items missing from the block map to the all-zero padding row at the end.
            bitmap_idx = (
                pc.index_in(encoded.dictionary, block["item"]).fill_null(-1).to_numpy()
            )
            bits = np.pad(bits, [(0, 1), (0, 0)])[bitmap_idx]
            item_idx = encoded.indices.to_numpy().reshape(len(chunk), -1)
            for start in range(0, len(item_idx), batch_size):
                intersections = np.bitwise_and.reduce(
                    bits[item_idx[start : start + batch_size]], axis=1
                )
                counts[start : start + batch_size] += np.bitwise_count(
                    intersections
                ).sum(axis=1, dtype=int)
        return pa.table({"items": chunk["items"], "freq": counts})

    first_task = f"int(pmod(xxhash64(items), {num_chunks})) * {num_shards}"
    shard_id = f"int(pmod(xxhash64(block), {num_shards}))"
    replicated_dfs = (
        project(
            candidates,
            "items",
            task=f"explode(sequence({first_task}, {first_task} + {num_shards - 1}))",
        ),
        project(
            bitmaps,
            "*",
            task=f"explode(sequence({shard_id}, {num_chunks * num_shards - 1}, {num_shards}))",
        ),
    )
    left, right = (
        df.repartitionById(num_chunks * num_shards, "task").groupBy("task")
        for df in replicated_dfs
    )
    partial_counts = left.cogroup(right).applyInArrow(
        count_partial_support, "items array<string>, freq long"
    )
    return summarize(partial_counts, ["items"], freq="sum(freq)")

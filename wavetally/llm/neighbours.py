"""Exact k-nearest-neighbour search using a block matrix join on int8-quantized vectors.

Each pair of a query block and a candidate block is processed in one task, where products of int8
tiles give approximate distances. The error is at most the sum of the two vectors' quantization
errors, so a pair can be pruned if its lower bound exceeds the query's k-th smallest upper bound.
The few remaining pairs are rescored in double precision and merged into a top-k heap per query.
The bounds always hold, so the search never misses a neighbour.
"""

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavetally.llm.arrays import batch_slices, concat_ranges, find_runs
from wavetally.llm.corpus import choose_num_partitions, hash_partition_id
from wavetally.operators.frames import project

# Block sizes, in vector components.
QUERY_BLOCK = 2 * 1024 * 1024
CANDIDATE_BLOCK = 4 * 1024 * 1024
# Tile sizes, in vectors.
QUERY_TILE = 256
CANDIDATE_TILE = 2048

# Sums of up to this many int8 products are exact in float32, which has fast matrix multiplication.
_MAX_EXACT_FLOAT32_DIMS = 2**24 // 127**2
# Tolerance for floating-point error in the bounds themselves, relative to a vector's norm.
_ROUNDING_TOLERANCE = 1e-6
_NEIGHBOURS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "distance": pa.float64()}
)


@dataclass(frozen=True)
class Tile:
    """Vectors with their int8 ``codes``. Vector i is within ``errors[i]`` of its scaled code."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    squares: np.ndarray
    errors: np.ndarray

    @classmethod
    def quantize(cls, ids: np.ndarray, vectors: np.ndarray) -> "Tile":
        """Scale each vector so its largest absolute component is 127, then round to int8."""
        scales = np.abs(vectors).max(axis=1) / 127
        codes = np.rint(vectors / scales[:, None]).astype(np.int8)
        dequantized = codes * scales[:, None]
        squared_norms = np.square(dequantized).sum(axis=1)
        errors = np.linalg.norm(
            vectors - dequantized, axis=1
        ) + _ROUNDING_TOLERANCE * np.sqrt(squared_norms)
        return cls(ids, vectors, codes, scales, squared_norms, errors)

    def distance_bounds(self, other: "Tile") -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the pairwise distances to the vectors in ``other``."""
        dtype = (
            np.float32 if self.codes.shape[1] <= _MAX_EXACT_FLOAT32_DIMS else np.float64
        )
        dot_products = self.codes.astype(dtype) @ other.codes.astype(dtype).T
        squared_distances = np.add.outer(self.squares, other.squares)
        squared_distances -= np.outer(2 * self.scales, other.scales) * dot_products
        estimates = np.sqrt(np.maximum(squared_distances, 0))
        errors = np.add.outer(self.errors, other.errors)
        return estimates - errors, estimates + errors


def _quantize_tiles(block: pa.Table, dimension: int, size: int) -> list[Tile]:
    block = block.filter(pc.equal(pc.list_value_length(block["vector"]), dimension))
    ids = block["id"].to_numpy()
    vectors = pc.list_flatten(block["vector"]).to_numpy().reshape(-1, dimension)
    return [
        Tile.quantize(ids[tile], vectors[tile])
        for tile in batch_slices(np.ones_like(ids), size)
    ]


def _rank_within_groups(*group_keys: np.ndarray) -> np.ndarray:
    """Return zero-based row numbers within each run of equal keys."""
    return concat_ranges(0, find_runs(*group_keys)[1])


def _compute_distances(
    queries: Tile, candidates: Tile, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    distances = np.empty(len(rows))
    for batch in batch_slices(
        np.full(len(rows), queries.vectors.shape[1]), QUERY_BLOCK
    ):
        differences = queries.vectors[rows[batch]] - candidates.vectors[columns[batch]]
        distances[batch] = np.sqrt(np.square(differences).sum(axis=1))
    return distances


def _search_tile(
    queries: Tile, candidates: list[Tile], k: int
) -> list[tuple[int, int, float]]:
    """Return each query's ``k`` nearest neighbours as (query id, candidate id, distance)."""
    heaps: list[list[tuple[float, int]]] = [[] for _ in queries.ids]
    top_k_bounds = np.full((len(heaps), k), np.inf)
    for tile in candidates:
        lower, upper = queries.distance_bounds(tile)
        non_self_mask = queries.ids[:, None] != tile.ids
        top_k_bounds = np.hstack([top_k_bounds, np.where(non_self_mask, upper, np.inf)])
        top_k_bounds = np.partition(top_k_bounds, k - 1, axis=1)[:, :k]
        rows, columns = np.nonzero(non_self_mask & (lower <= top_k_bounds[:, -1:]))

        distances, ids = (
            _compute_distances(queries, tile, rows, columns),
            tile.ids[columns],
        )
        top_k_indices = np.lexsort((ids, distances, rows))[
            _rank_within_groups(rows) < k
        ]
        for row, distance, vec_id in zip(
            *(v[top_k_indices].tolist() for v in (rows, distances, ids))
        ):
            push = heapq.heappush if len(heaps[row]) < k else heapq.heappushpop
            push(heaps[row], (-distance, -vec_id))
    return [
        (query_id, -vec_id, -distance)
        for query_id, heap in zip(queries.ids.tolist(), heaps)
        for distance, vec_id in heap
    ]


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    results = [_NEIGHBOURS_SCHEMA.empty_table()]
    for dimension in pc.unique(pc.list_value_length(queries["vector"])).to_pylist():
        candidate_tiles = _quantize_tiles(candidates, dimension, CANDIDATE_TILE)
        for query_tile in _quantize_tiles(queries, dimension, QUERY_TILE):
            if neighbours := _search_tile(query_tile, candidate_tiles, k):
                results.append(
                    pa.table(list(zip(*neighbours)), schema=_NEIGHBOURS_SCHEMA)
                )
    return pa.concat_tables(results)


def _prepare_vectors(df: DataFrame) -> tuple[DataFrame, int]:
    """Return valid vectors, deduplicated by id, and an upper bound on their total components."""
    vectors = project(
        df, id="bigint(vec_id)", vector="cast(embedding AS array<double>)"
    )
    max_components = (
        vectors.selectExpr("sum(greatest(size(vector), 64))").first()[0] or 0
    )
    is_finite = "forall(vector, x -> coalesce(abs(x) < double('inf'), false))"
    valid_vectors = vectors.where(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )
    return (
        valid_vectors.groupBy("id").agg(F.min("vector").alias("vector")),
        max_components,
    )


def nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int = 10
) -> DataFrame:
    """Find the ``k`` nearest candidates to each query by Euclidean distance.

    Both inputs need ``vec_id`` and ``embedding`` columns; other columns are ignored. Returns
    ``query_id``, ``rank`` (1-based), ``vec_id`` and ``distance``. Ties are broken by the smaller
    id, and self-matches are excluded.

    A row is dropped if its id or vector is null, or if the vector is empty, all zeros, or has a
    null or non-finite component. Vectors of different dimensions are not compared. For duplicate
    ids, only the lexicographically smallest vector is kept. If either input is empty, so is the
    result.
    """
    if k < 1:
        raise ValueError("k must be positive")
    (queries, query_size), (candidates, candidate_size) = _prepare_vectors(
        queries
    ), _prepare_vectors(candidates)
    grid_rows = max(math.ceil(query_size / QUERY_BLOCK), 1)
    grid_cols = choose_num_partitions(candidates, candidate_size, CANDIDATE_BLOCK)

    row_start = hash_partition_id("id", grid_rows) * grid_cols
    col_index = hash_partition_id("id", grid_cols)
    query_partitions = F.sequence(row_start, row_start + grid_cols - 1)
    candidate_partitions = F.sequence(
        col_index, F.lit(grid_rows * grid_cols - 1), F.lit(grid_cols)
    )
    query_groups, candidate_groups = (
        df.withColumn("part", F.explode(partition_ids))
        .repartitionById(grid_rows * grid_cols, "part")
        .groupBy("part")
        for df, partition_ids in (
            (queries, query_partitions),
            (candidates, candidate_partitions),
        )
    )
    neighbours = query_groups.cogroup(candidate_groups).applyInArrow(
        lambda query_block, candidate_block: _search_block(
            query_block, candidate_block, k
        ),
        "query_id long, vec_id long, distance double",
    )
    rank_sql = (
        "row_number() OVER (PARTITION BY query_id ORDER BY distance, vec_id) AS rank"
    )
    return neighbours.selectExpr("query_id", rank_sql, "vec_id", "distance").where(
        f"rank <= {k}"
    )

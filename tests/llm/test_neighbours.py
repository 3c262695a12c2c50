"""Test nearest-neighbour search against a brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from tests.llm.support import read_stored_rows, with_colliding_columns
from tests.support import collect_sorted_tuples
from wavetally.llm import neighbours
from wavetally.llm.neighbours import Tile, nearest_neighbours
from wavetally.llm.queries import nearest_embeddings

SCHEMA = "vec_id long, embedding array<double>"


def assert_nearest_neighbours(result_df, rows, query_stride, k):
    expected = []
    for query_id, query in sorted(row for row in rows if row[0] % query_stride == 0):
        ranked = sorted(
            (math.dist(query, vector), other_id)
            for other_id, vector in rows
            if other_id != query_id
        )
        for rank, (distance, vec_id) in enumerate(ranked[:k], 1):
            expected.append(
                (query_id, rank, vec_id, pytest.approx(distance, rel=1e-12))
            )
    assert collect_sorted_tuples(result_df) == expected


@pytest.mark.parametrize("dimension", [1, 16, 2000])
def test_distance_bounds_hold_at_any_scale(dimension):
    rng = np.random.default_rng(dimension)
    vectors = rng.normal(size=(60, dimension)) * 10.0 ** rng.integers(-20, 20, (60, 1))
    tile = Tile.quantize(np.arange(60), vectors)
    lower, upper = tile.distance_bounds(tile)
    exact = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    assert (
        tile.codes.dtype == np.int8
        and (lower <= exact).all()
        and (exact <= upper).all()
    )


def test_finds_all_neighbours_across_blocks_with_duplicate_vectors(spark, monkeypatch):
    for name, size in {
        "QUERY_BLOCK": 900,
        "QUERY_TILE": 7,
        "CANDIDATE_TILE": 50,
    }.items():
        monkeypatch.setattr(neighbours, name, size)
    monkeypatch.setattr(neighbours, "CANDIDATE_BLOCK", 400_000)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(600, 8))
    vectors[::3] = vectors[0]
    vectors[1::3] = vectors[1] + rng.normal(size=(200, 8)) * 1e-5
    rows = list(enumerate(vectors.tolist()))
    df = spark.createDataFrame(rows, SCHEMA)
    assert_nearest_neighbours(
        nearest_neighbours(df.where("vec_id % 20 = 0"), df), rows, 20, 10
    )


def test_edge_case_rows(spark):
    valid_rows = [(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [0.0, -1.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0] * 9999,
    ]
    rows = [
        *valid_rows,
        valid_rows[1],
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, 4),
    ]
    df = with_colliding_columns(spark.createDataFrame(rows, SCHEMA))
    assert_nearest_neighbours(nearest_neighbours(df, df), valid_rows, 1, 10)
    assert nearest_neighbours(df.limit(0), df).collect() == []
    assert nearest_neighbours(df, df.limit(0)).collect() == []


def test_query_has_full_recall(spark, medium_dir):
    rows = read_stored_rows(medium_dir, "embeddings", "vec_id", "embedding")
    assert_nearest_neighbours(nearest_embeddings(spark, medium_dir), rows, 100, 10)

"""Tests for the generic operators, using brute-force references on skewed and edge-case data."""

import random

import numpy as np
import pytest

from tests.support import physical_plan, collect_sorted_tuples
from wavetally.errors import InputError
from wavetally.operators import joins
from wavetally.operators.frames import create_literal_table, project
from wavetally.operators.impute import impute_sequentially, fill_with_group_means
from wavetally.operators.numbering import (
    FileExtent,
    with_global_row_number,
    plan_numbering,
)
from wavetally.operators.ranking import (
    with_group_row_number,
    with_group_rank,
    top_with_remainder,
)
from wavetally.operators.reshape import (
    column_names,
    encode_multi_hot,
    collect_pivot_keys,
)
from wavetally.session import temporary_conf


def test_join_labels_matches_inner_join_with_duplicates_and_nulls(spark):
    rng = random.Random(1)
    ids = [None, -1025, -1, 2**40, *range(1000, 1050)]
    answers = [(rng.choice(ids), rng.choice(["a", "b", "", None])) for _ in range(400)]
    respondents = [(rng.choice(ids), rng.choice([1, 2, None])) for _ in range(70)]
    left_df = create_literal_table(
        spark, answers, id="bigint", response="string"
    ).repartition(3)
    right_df = create_literal_table(spark, respondents, id="bigint", band="int")
    joined_df = joins.join_labels(left_df, right_df)
    assert "ObjectHashAggregate" not in physical_plan(joined_df)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        left_df.join(right_df, "id")
    )
    assert joins.join_labels(left_df, right_df.where("band > 2")).collect() == []


def make_numbering_plan(spark, positions):
    shuffled = random.Random(0).sample(positions, len(positions))
    df = create_literal_table(
        spark, [(1, pos) for pos in shuffled], wave="int", file_pos="bigint"
    )
    extent = FileExtent(len(positions), min(positions) - 1, max(positions))
    return df, plan_numbering(df, "wave", {1: extent})


@pytest.mark.parametrize(
    "positions",
    [
        list(range(5, 3005)),
        list(range(-9000, 9000, 6)),
        [*range(0, 9000, 3), 2**62],
        [-(2**62), 7, 2**62],
    ],
    ids=["dense", "even", "lopsided", "extreme"],
)
def test_row_numbers_follow_file_position_order(spark, positions):
    df, numbering = make_numbering_plan(spark, positions)
    numbered_df = numbering.apply(df.repartition(5), "number").select(
        "number", "file_pos"
    )
    assert collect_sorted_tuples(numbered_df) == list(enumerate(positions, 1))


def test_skewed_positions_are_split_into_balanced_ranges(spark):
    df, numbering = make_numbering_plan(spark, [*range(0, 9000, 3), 2**62])
    sizes = (
        project(df, range_no=numbering.range_no).groupBy("range_no").count().collect()
    )
    assert max(size for _, size in sizes) < 1000


def test_contiguous_positions_are_numbered_without_window(spark):
    df, numbering = make_numbering_plan(spark, list(range(5, 100)))
    assert "Window" not in physical_plan(numbering.apply(df, "number"))


def test_large_table_is_numbered_without_window(spark):
    num_rows = 1_000_000
    numbered_df = with_global_row_number(spark.range(num_rows), ["-id"], "number")
    assert "Window" not in physical_plan(numbered_df)
    assert numbered_df.where(f"number = {num_rows} - id").count() == num_rows


@pytest.mark.parametrize(
    ("limit", "value", "strategy"),
    [
        ("MAX_BROADCAST_ROWS", 10, "BroadcastHashJoin"),
        ("MAX_BROADCAST_ROWS", 9, "SortMergeJoin"),
        ("MAX_BROADCAST_BYTES", 50, "SortMergeJoin"),
    ],
)
def test_dimension_is_broadcast_only_within_size_limits(
    spark, monkeypatch, limit, value, strategy
):
    monkeypatch.setattr(joins, limit, value)
    dimension_df = joins.as_dimension(
        spark.range(10).selectExpr("id", "id * 2 AS twice")
    )
    joined_df = spark.range(12).join(dimension_df, "id", "left")
    assert strategy in physical_plan(joined_df)
    assert collect_sorted_tuples(joined_df) == [
        (key, key * 2 if key < 10 else None) for key in range(12)
    ]


@pytest.mark.parametrize("most_rows", [10, 9], ids=["small", "large"])
def test_materialize_summary_scans_input_once_at_any_size(
    spark, monkeypatch, most_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", most_rows)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = (
        spark.range(100).selectExpr("id % 10 AS key").mapInArrow(count_rows, "key long")
    )
    summary_df = joins.materialize_summary(df.groupBy("key").count())
    assert collect_sorted_tuples(summary_df) == [(key, 10) for key in range(10)]
    assert rows_read.value == 100
    assert bool(summary_df.inputFiles()) == (most_rows < 10)


def test_row_numbers_and_ranks_continue_across_partitions(spark):
    rows = [(n, "hot" if n % 4 else None, n % 50) for n in range(400)]
    df = create_literal_table(
        spark, rows, n="int", key="string", votes="int"
    ).repartition(3)
    with temporary_conf(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        numbered_df = with_group_row_number(df, ["key"], ["n"])
        ranked_df = with_group_rank(df, ["key"], "votes")
    assert len(numbered_df.inputFiles()) > 2

    def rank_by_brute_force(precedes):
        return [
            (
                *row,
                1 + sum(other[1] == row[1] and precedes(other, row) for other in rows),
            )
            for row in rows
        ]

    assert collect_sorted_tuples(numbered_df) == rank_by_brute_force(
        lambda other, row: other[0] < row[0]
    )
    assert collect_sorted_tuples(ranked_df) == rank_by_brute_force(
        lambda other, row: other[2] > row[2]
    )


@pytest.mark.parametrize("keys", [["a", "b", "a"], ["a", None]])
def test_duplicate_or_null_key_is_rejected(spark, keys):
    with pytest.raises(InputError, match="must be unique"):
        joins.require_unique_key(
            create_literal_table(spark, zip(keys), key="string"), "key"
        )


def test_remainder_aggregates_rows_outside_top_n(spark):
    rows = [("long", label, count) for label, count in zip("abcde", [1, 5, 5, 5, 2])]
    rows += [("short", "other", 4), ("short", "b", 1)]
    counts_df = create_literal_table(
        spark, rows, key="string", response="string", answer_count="bigint"
    )
    assert collect_sorted_tuples(top_with_remainder(counts_df, ["key"], size=2)) == [
        ("long", 1, "b", False, 5, 1),
        ("long", 2, "c", False, 5, 1),
        ("long", 3, "other", True, 8, 3),
        ("short", 1, "other", False, 4, 1),
        ("short", 2, "b", False, 1, 1),
    ]


@pytest.fixture
def wages(spark):
    rows = [
        (1, "rich", "A", 100.0),
        (2, "rich", "A", None),
        (3, "rich", "B", 400.0),
        (4, "rich", "C", None),
        (5, "rich", None, None),
        (6, "poor", "A", None),
    ]
    return create_literal_table(
        spark, rows, turn="int", band="string", area="string", value="double"
    )


def test_group_means_use_only_observed_values(wages):
    levels = {"near": ["band", "area"], "far": ["band"]}
    imputed_df = fill_with_group_means(
        wages, "value", levels, "area IS NOT NULL", "source"
    )
    assert collect_sorted_tuples(imputed_df.select("turn", "value", "source")) == [
        (1, 100.0, "observed"),
        (2, 100.0, "near"),
        (3, 400.0, "observed"),
        (4, 250.0, "far"),
        (5, None, "none"),
        (6, None, "none"),
    ]


def test_sequential_imputation_includes_imputed_values_in_later_means(wages):
    observed_df = wages.where("value IS NOT NULL")
    missing_df = wages.where("value IS NULL AND area IS NOT NULL")
    assert collect_sorted_tuples(
        impute_sequentially(observed_df, missing_df, "band", "area")
    ) == [(2, 100.0), (4, 200.0)]


def test_colliding_labels_get_unique_column_names():
    assert column_names(["Python", "python", "PYTHON", "id", ""], taken=["ID"]) == {
        "Python": "Python",
        "python (2)": "python",
        "PYTHON (3)": "PYTHON",
        "id (2)": "id",
        " (2)": "",
    }


def test_multi_hot_creates_one_column_per_answer(spark):
    df = create_literal_table(
        spark, [(1, ["a.`b`", "R"]), (2, [])], id="int", chosen="array<string>"
    )
    encoded_df = encode_multi_hot(df, "chosen")
    assert encoded_df.columns == ["id", "R", "a.`b`"]
    assert collect_sorted_tuples(encoded_df) == [(1, 1, 1), (2, 0, 0)]


def test_too_many_pivot_columns_are_rejected(spark):
    with pytest.raises(InputError, match="pivotMaxValues"):
        collect_pivot_keys(spark.range(10_001), "id")

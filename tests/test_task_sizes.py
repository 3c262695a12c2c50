"""Tests that shuffled rows stay narrow and that task count, not size, scales with respondents."""

import re

from tests.support import physical_plan, collect_sorted_tuples
from wavetally import queries
from wavetally.functions.cells import join_answers, split_answers
from wavetally.models import titles
from wavetally.operators import numbering
from wavetally.operators.frames import create_literal_table, project


def get_partition_counts(df):
    matches = re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", physical_plan(df))
    return list(map(int, matches))


def test_join_and_split_answers_round_trip(spark):
    # The control characters and invalid UTF-8 are synthetic test data.
    answer_lists = [
        None,
        [],
        [""],
        ["", ""],
        ["a", "é", " "],
        ["a\x1fb", "c"],
        ["\x1f"],
    ]
    df = create_literal_table(spark, zip(answer_lists), given="array<string>")
    df = df.union(spark.sql("SELECT array('a', string(X'C3'), string(X'A9'))"))
    joined_df = project(df, "given", joined=join_answers("given"))
    assert (
        collect_sorted_tuples(
            project(joined_df, f"given <=> {split_answers('joined')}")
        )
        == [(True,)] * 8
    )


def test_title_prediction_partition_count_scales_with_input_size(spark, monkeypatch):
    partition_counts, original_save = [], titles.save

    def save_spy(df, path):
        partition_counts.append(get_partition_counts(df))
        return original_save(df, path)

    monkeypatch.setattr(titles, "INPUTS_PER_TASK", 2)
    monkeypatch.setattr(titles, "save", save_spy)
    rows = [
        ("train", f"title {n % 4}", [f"task {n % 4}", f"own {n}"]) for n in range(40)
    ]
    examples_df = create_literal_table(
        spark, rows, data_split="string", job_title="string", tokens="array<string>"
    )
    assert (
        titles.predict_titles(examples_df).where("predicted_title = job_title").count()
        == 40
    )
    assert partition_counts[-1] == [21]

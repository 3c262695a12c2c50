"""Tests for the ML models: accuracy on held-out data and behavior on sparse or edge-case input."""

import math
import random
from collections import Counter
from dataclasses import replace
from functools import partial
from statistics import fmean, median, mode

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    expected_for,
    physical_plan,
    collect_sorted_tuples,
)
from wavetally import queries
from wavetally.errors import InputError
from wavetally.models import clusters as cluster_module
from wavetally.models import next_tools
from wavetally.models.clusters import cluster_stacks
from wavetally.models.next_tools import fit_tool_model, suggest_tools
from wavetally.models.salary import estimate_salaries
from wavetally.models.titles import predict_titles
from wavetally.operators import ridge
from wavetally.operators.frames import create_literal_table
from wavetally.plans import suggestions as suggestion_module
from wavetally.plans.suggestions import suggest_rules
from wavetally.rules import Crosswalk, CrosswalkEntry, Recodes
from wavetally.sources.tables import load_study
from wavetally.study import Study
from wavetally.waves import Wave, Waves


def read_stacks(data_dir):
    rows = expected_for(data_dir).rows(
        "tool_answers", "id, list(tool) AS tools", "GROUP BY id"
    )
    return {row["id"]: tuple(sorted(row["tools"])) for row in rows}


def make_stacks_df(spark, stacks):
    return create_literal_table(
        spark, enumerate(stacks), id="bigint", stack="array<string>"
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.salary_estimates,
        queries.job_title_classifier,
        queries.tool_stack_clusters,
        queries.next_tool_suggestions,
    ],
)
def test_models_handle_few_or_no_respondents(spark, scarce_dir, deserted_dir, query):
    assert {row.id for row in query(spark, scarce_dir).collect()} >= set(
        read_stacks(scarce_dir)
    )
    assert query(spark, deserted_dir).collect() == []


def test_salary_model_beats_median_baseline(spark, medium_dir, tmp_path):
    rows = queries.salary_estimates(spark, medium_dir, str(tmp_path)).collect()
    train_median = median(row.log_salary for row in rows if row.data_split == "train")
    test_rows = [row for row in rows if row.data_split == "test"]
    mae = fmean(abs(row.log_estimate - row.log_salary) for row in test_rows)
    baseline_mae = fmean(abs(train_median - row.log_salary) for row in test_rows)

    assert mae <= 0.8 * baseline_mae
    metrics = spark.read.parquet(str(tmp_path / "salary_model_scores")).first()
    assert tuple(metrics) == pytest.approx((len(test_rows), mae, baseline_mae))


def test_salary_model_fits_single_row_without_test_leakage(spark):
    rows = [
        ("train", 9.0, ["a"]),
        ("test", 1.0, ["a"]),
        ("unlabelled", None, ["unseen"]),
    ]
    examples_df = create_literal_table(
        spark, rows, data_split="string", log_salary="double", tokens="array<string>"
    )
    assert (
        collect_sorted_tuples(estimate_salaries(examples_df).select("log_estimate"))
        == [(9.0,)] * 3
    )


def test_every_rare_token_affects_salary_estimate(spark):
    rows = [("train", 8.0 + 2 * (n % 2), ["common", f"rare {n}"]) for n in range(3000)]
    examples_df = create_literal_table(
        spark, rows, data_split="string", log_salary="double", tokens="array<string>"
    )
    estimates = collect_sorted_tuples(
        estimate_salaries(examples_df).select("log_salary", "log_estimate")
    )
    assert (
        estimates
        == [(8.0, pytest.approx(8.5))] * 1500 + [(10.0, pytest.approx(9.5))] * 1500
    )


def reference_ridge_fit(examples):
    features = sorted(set().union(*(tokens for tokens, _ in examples)))
    design = np.array(
        [[feature in tokens for feature in features] for tokens, _ in examples], float
    )
    targets = np.array([y for _, y in examples])
    coefs = np.linalg.solve(
        design.T @ design + np.eye(len(features)), design.T @ targets
    )
    return zip(features, design.sum(axis=0), coefs)


def test_ridge_is_exact_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(ridge, "BLOCK_TOKENS", 3)
    rng = random.Random(3)
    examples = [
        (rng.sample("abcdef", rng.randrange(5)), rng.random()) for _ in range(60)
    ]
    actual_df = ridge.fit_effects(
        create_literal_table(spark, examples, tokens="array<string>", y="double")
    )
    expected = [
        (token, n, pytest.approx(coef))
        for token, n, coef in reference_ridge_fit(examples)
    ]
    assert collect_sorted_tuples(actual_df) == expected


def test_salary_premiums_are_empty_without_salaries(spark, deserted_dir):
    assert queries.salary_premiums(spark, deserted_dir).collect() == []


def test_title_model_predicts_hundreds_of_separable_classes(spark):
    splits = ("train", "train", "test")
    rows = [
        (split, f"title {n}", ["common", f"own {n}"])
        for n in range(300)
        for split in splits
    ]
    examples_df = create_literal_table(
        spark, rows, data_split="string", job_title="string", tokens="array<string>"
    )
    assert (
        predict_titles(examples_df).where("predicted_title = job_title").count() == 900
    )


def test_title_model_beats_majority_class_baseline(spark, medium_dir, tmp_path):
    rows = queries.job_title_classifier(spark, medium_dir, str(tmp_path)).collect()
    majority_class = mode(row.job_title for row in rows if row.data_split == "train")
    test_rows = [row for row in rows if row.data_split == "test"]
    accuracy = fmean(row.predicted_title == row.job_title for row in test_rows)
    baseline = fmean(majority_class == row.job_title for row in test_rows)

    assert accuracy >= baseline + 0.1
    metrics = spark.read.parquet(str(tmp_path / "title_model_scores")).first()
    assert tuple(metrics) == pytest.approx((len(test_rows), accuracy, baseline))


@pytest.mark.parametrize(
    ("training", "title"),
    [([], None), ([("A", ["x"])], "A"), ([("A", []), ("B", []), ("B", [])], "B")],
)
def test_title_model_handles_insufficient_training_data(spark, training, title):
    rows = [("train", *row) for row in training] + [("test", "C", ["y"])]
    examples_df = create_literal_table(
        spark, rows, data_split="string", job_title="string", tokens="array<string>"
    )
    assert {row.predicted_title for row in predict_titles(examples_df).collect()} == {
        title
    }


def assert_clusters_converged(stacks, rows, count=6):
    tools = sorted(set().union(*stacks.values()))
    vectors = np.array(
        [[tool in stacks[row.id] for tool in tools] for row in rows], dtype=float
    )
    labels = np.array([row.cluster_no for row in rows])

    assert sorted((row.id, row.tool_count) for row in rows) == sorted(
        (respondent_id, len(stack)) for respondent_id, stack in stacks.items()
    )
    assert set(labels) == set(range(count))
    assert len({(stacks[row.id], row.cluster_no) for row in rows}) == len(
        set(stacks.values())
    )

    centroids = np.array(
        [vectors[labels == label].mean(axis=0) for label in range(count)]
    )
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert [row.squared_distance for row in rows] == pytest.approx(assigned_distances)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.95
    assert (
        assigned_distances.sum() <= 0.92 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("data", ["awkward_dir", "small_dir", "medium_dir"])
def test_clusters_converge_with_exact_distances(spark, request, data):
    data_dir = request.getfixturevalue(data)
    stacks = read_stacks(data_dir)
    rows = queries.tool_stack_clusters(spark, data_dir).collect()
    assert_clusters_converged(stacks, rows)


@pytest.mark.parametrize("kinds", [1, 4, 6, 7])
def test_cluster_count_matches_distinct_stacks_up_to_k(spark, kinds):
    stacks = [["common"]] * 500 + [["common", f"rare {n}"] for n in range(kinds - 1)]
    clustered_df = cluster_stacks(make_stacks_df(spark, stacks))
    assert clustered_df.select("cluster_no").distinct().count() == min(kinds, 6)


def test_clustering_recovers_from_degenerate_initialization(spark, monkeypatch):
    monkeypatch.setattr(cluster_module, "HASH_DIMENSIONS", 1)
    stacks = [[f"{n % 3} {tool}" for tool in ("a", "b", "c", n)] for n in range(30)]
    assignments = cluster_stacks(make_stacks_df(spark, stacks), clusters=3).collect()
    assert_clusters_converged(dict(enumerate(map(tuple, stacks))), assignments, count=3)


def test_rare_tool_is_suggested_from_cooccurrence(spark):
    train = [[f"tool {n % 10}"] for n in range(3000)] + [["rare a", "rare b"]] * 5
    model = fit_tool_model(make_stacks_df(spark, train))
    suggestions_df = suggest_tools(make_stacks_df(spark, [["rare a"]]), model)
    assert collect_sorted_tuples(
        suggestions_df.select("place", "tool", "because_of")
    ) == [
        (1, "rare b", "rare a"),
        (2, "tool 0", None),
        (3, "tool 1", None),
    ]


def test_matrix_scoring_matches_join_scoring_without_shuffle(spark, monkeypatch):
    rng = random.Random(2)
    tools = list("abcdefghijkl")
    stacks = [sorted(rng.sample(tools, rng.randrange(6))) for _ in range(200)]
    model = fit_tool_model(make_stacks_df(spark, stacks))
    stacks_df = make_stacks_df(
        spark, [*stacks, tools, tools[1:], ["unseen"], ["a", "a"], None]
    )
    matrix_df = suggest_tools(stacks_df, model)
    monkeypatch.setattr(next_tools, "MATRIX_CELLS", 0)
    join_df = suggest_tools(stacks_df, model)
    assert "Exchange" not in physical_plan(matrix_df) and "Join" in physical_plan(
        join_df
    )
    assert_same_rows(matrix_df, (row.asDict() for row in join_df.collect()))


def test_suggestions_beat_popularity_baseline_on_held_out_tools(spark, medium_dir):
    stacks = [
        stack for _, stack in sorted(read_stacks(medium_dir).items()) if len(stack) > 2
    ]
    train = stacks[2000:]
    test = stacks[:2000]
    rng = random.Random(5)
    held_out = [rng.choice(stack) for stack in test]
    inputs = [
        [tool for tool in stack if tool != target]
        for stack, target in zip(test, held_out)
    ]

    model = fit_tool_model(make_stacks_df(spark, train))
    suggestions = suggest_tools(make_stacks_df(spark, inputs), model).collect()
    hits = sum(row.tool == held_out[row.id] for row in suggestions)
    popular = [
        tool
        for tool, _ in Counter(tool for stack in train for tool in stack).most_common()
    ]
    baseline_hits = sum(
        target in [tool for tool in popular if tool not in stack][:3]
        for stack, target in zip(inputs, held_out)
    )
    assert hits >= 1.1 * baseline_hits


def test_suggest_rules_recovers_held_out_crosswalk_and_recodes(spark, medium_dir):
    study = load_study(spark, medium_dir)
    masked_entries = [
        replace(
            entry,
            codes={year: code for year, code in entry.codes.items() if year != 2022},
        )
        for entry in study.crosswalk.entries
    ]
    masked_study = replace(
        study, crosswalk=replace(study.crosswalk, entries=masked_entries)
    )
    proposals = suggest_rules(masked_study, 2022).collect()

    crosswalk_proposals = [row for row in proposals if row.kind == "crosswalk"]
    recurring_entries = [
        entry for entry in study.crosswalk.entries if entry.codes.keys() > {2022}
    ]
    assert {row.source: row.proposal for row in crosswalk_proposals} == {
        entry.codes[2022]: entry.name for entry in recurring_entries
    }
    assert {row.status for row in crosswalk_proposals} == {"new"}
    assert all(0 < row.score <= 1 for row in proposals)

    expected_recodes = expected_for(medium_dir).rows(
        "recode_audit", rest="WHERE hits_2022 > 0"
    )
    status_counts = Counter(row.status for row in proposals if row.kind == "recode")
    assert status_counts["listed"] >= 0.75 * len(expected_recodes)
    assert status_counts["conflict"] <= 0.05 * len(expected_recodes)


def two_question_wave(spark, year, texts, *forms):
    rows = [(position, *row) for position, row in enumerate([texts, *forms])]
    df = create_literal_table(spark, rows, file_pos="bigint", q1="string", q2="string")
    return Wave.from_table(year, df)


def test_suggest_rules_matches_rare_misspelling_but_not_new_option(spark, monkeypatch):
    monkeypatch.setattr(suggestion_module, "LABELS_PER_SALT", 1)
    texts = ("Which editor?", None)
    rows_2020 = [("Notebook", None)] * 2000
    rows_2021 = [*rows_2020, ("Noteboook", None), *[("Notebook 2", None)] * 500]
    waves = [two_question_wave(spark, 2020, texts, *rows_2020)]
    waves += [two_question_wave(spark, 2021, texts, *rows_2021)]
    crosswalk = Crosswalk(
        [CrosswalkEntry("editor", "tools", "Editor", "S", {2020: "Q1"})], None
    )
    study = Study(Waves(waves), crosswalk, Recodes())
    recodes_df = suggest_rules(study, 2021).where("kind = 'recode'")
    assert collect_sorted_tuples(recodes_df.select("source", "proposal")) == [
        ("Noteboook", "Notebook")
    ]


def test_suggest_rules_matches_reworded_question_and_renamed_answers(spark):
    make_wave = partial(two_question_wave, spark)
    original = [("Quill", "Yes"), ("Slate", None), ("Notebook Classic", "No")]
    renamed = [
        ("Yes", " quill"),
        (None, "Slate"),
        ("N/A", "Notebook Classic (web)"),
        (None, "Zed"),
    ]
    waves = [
        make_wave(
            2020, ("Which editor do you use?", "May we write to you?"), *original
        ),
        make_wave(2021, (None, "Which editor do you use most often?"), *renamed),
    ]
    crosswalk = Crosswalk(
        [CrosswalkEntry("editor", "tools", "Editor", "S", {2020: "Q1"})], None
    )
    proposals_df = suggest_rules(Study(Waves(waves), crosswalk, Recodes()), 2021)
    assert collect_sorted_tuples(proposals_df.select("kind", "source", "proposal")) == [
        ("crosswalk", "Q2", "editor"),
        ("recode", " quill", "Quill"),
        ("recode", "Notebook Classic (web)", "Notebook Classic"),
    ]


def test_suggest_rules_rejects_first_wave(spark, awkward_dir):
    with pytest.raises(InputError, match="earlier"):
        suggest_rules(load_study(spark, awkward_dir), 2020)

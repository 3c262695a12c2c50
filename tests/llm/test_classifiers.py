"""Tests for the quality and language classifiers, evaluated on held-out rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import make_corpus, random_text, with_colliding_columns
from tests.support import collect_sorted_tuples
from wavetally.llm.language import Ftrl, LanguageModel, fit_temperature
from wavetally.llm.quality import QualityModel
from wavetally.llm.queries import in_fold, language_predictions, quality_scores
from wavetally.llm.tables import read_table
from wavetally.llm.training import log_softmax, sample_per_label

LABELS_SCHEMA = "doc_id long, quality int"
LANGUAGE_DOCS_SCHEMA = "doc_id long, text string, lang string"


def write_modified_copy(spark, data_dir, output_dir, table_name, **columns):
    for name in ("documents", "labels"):
        df = read_table(spark, data_dir, name)
        df = df.withColumns(columns) if name == table_name else df
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def test_sample_is_bounded_deterministic_and_keeps_rare_labels(spark):
    df = spark.range(9000).selectExpr(
        "least(id, 6000) AS n", "if(id < 3, 'rare', 'usual') label"
    )
    sample = collect_sorted_tuples(
        sample_per_label(df, "n", 50).select("label", "n", "population")
    )
    assert [row[::2] for row in sample] == [("rare", 3)] * 3 + [("usual", 5998)] * 50
    repartitioned_sample = sample_per_label(df.repartition(5), "n", 50)
    assert (
        collect_sorted_tuples(repartitioned_sample.select("label", "n", "population"))
        == sample
    )


def test_quality_is_accurate_and_calibrated_on_held_out_rows(spark, medium_dir):
    labels = read_table(spark, medium_dir, "labels")
    held_out = (
        quality_scores(spark, medium_dir).join(labels, "doc_id").where("held_out")
    )
    metrics = ("int(predicted = quality)", "pow(score - quality, 2)", "score - quality")
    accuracy, brier, bias = held_out.selectExpr(
        *(f"avg({metric})" for metric in metrics)
    ).first()
    assert accuracy >= 0.96 and brier <= 0.03 and abs(bias) <= 0.05


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    flipped = F.when(in_fold(5, 0), 1 - F.col("quality")).otherwise(F.col("quality"))
    modified_dir = write_modified_copy(
        spark, small_dir, tmp_path, "labels", quality=flipped
    )
    assert collect_sorted_tuples(
        quality_scores(spark, modified_dir)
    ) == collect_sorted_tuples(quality_scores(spark, small_dir))


def test_quality_on_edge_case_rows(spark):
    good = [(n, random_text(n, 200, vocabulary=90)) for n in range(60)]
    bad = [(n + 100, text.upper().replace(" ", "!! ")) for n, text in good]
    edge_cases = [
        (201, None),
        (202, ""),
        (None, good[0][1]),
        (203, random_text(7, 200_000, 90)),
        bad[0],
    ]
    labels = [(n, int(n < 100)) for n, _ in good + bad] + [
        (0, 1),
        (201, 0),
        (202, None),
        (None, 1),
    ]
    docs = with_colliding_columns(make_corpus(spark, good + bad + edge_cases))
    model = QualityModel.fit(
        docs,
        with_colliding_columns(
            spark.createDataFrame([*labels, (999, 7)], LABELS_SCHEMA)
        ),
    )

    scored_rows = collect_sorted_tuples(
        model.score(docs).select("doc_id", "quality_score")
    )
    scores = dict(scored_rows)
    assert len(scored_rows) == 125 and all(0 <= score <= 1 for score in scores.values())
    assert (
        scores[201] == scores[202]
        and scores[None] == scores[0] > 0.8 > 0.2 > scores[100]
    )
    filtered = model.keep_good(docs.where("text != ''"))
    assert filtered.columns == docs.columns
    assert {row.doc_id for row in filtered.select("doc_id").collect()} == {
        *range(60),
        None,
        203,
    }


def test_quality_without_labels(spark):
    model = QualityModel.fit(
        make_corpus(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert (
        model.score(make_corpus(spark, [(1, "some text")])).first().quality_score == 0.5
    )
    assert model.score(make_corpus(spark, [])).collect() == []


def test_language_is_accurate_and_calibrated_on_held_out_rows(spark, medium_dir):
    ground_truth = read_table(spark, medium_dir, "documents")
    held_out = (
        language_predictions(spark, medium_dir)
        .join(ground_truth, "doc_id")
        .where("held_out")
    )
    accuracy, confidence = held_out.selectExpr(
        "avg(int(lang = lang_pred))", "avg(score)"
    ).first()
    assert accuracy >= 0.97 and abs(accuracy - confidence) <= 0.03


def test_held_out_languages_do_not_leak_into_training(spark, small_dir, tmp_path):
    relabelled = F.when(in_fold(4, 2), "xx").otherwise(F.col("lang"))
    modified_dir = write_modified_copy(
        spark, small_dir, tmp_path, "documents", lang=relabelled
    )
    assert (
        language_predictions(spark, modified_dir).where("lang_pred = 'xx'").collect()
        == []
    )


def test_language_on_edge_case_rows(spark):
    training_rows = [
        (1, "the cat sat", "en"),
        (1, "the cat sat", "en"),
        (2, "кот сидит", "ru"),
    ]
    edge_cases = [
        (3, None, "fr"),
        (4, "", "fr"),
        (5, "12 + 3!", "fr"),
        (None, "К", None),
    ]
    docs = with_colliding_columns(
        spark.createDataFrame(
            [*training_rows, *edge_cases, (6, "that " * 99_999, None)],
            LANGUAGE_DOCS_SCHEMA,
        )
    )
    model = LanguageModel.fit(docs)
    assert model.languages == ["en", "ru"]
    actual = collect_sorted_tuples(
        model.predict(docs).selectExpr("doc_id", "lang_pred", "ceil(lang_score)")
    )
    undetermined = [(n, "und", 0) for n in (3, 4, 5)]
    assert actual == [
        (None, "ru", 1),
        *[(1, "en", 1)] * 2,
        (2, "ru", 1),
        *undetermined,
        (6, "en", 1),
    ]


def test_language_without_labels(spark):
    empty_docs = spark.createDataFrame([], LANGUAGE_DOCS_SCHEMA)
    model = LanguageModel.fit(empty_docs)
    assert (
        model.predict(make_corpus(spark, [(1, "some text")])).first().lang_pred == "und"
    )
    assert model.predict(empty_docs).collect() == []


def test_l1_penalty_zeroes_uninformative_feature():
    ftrl, state = Ftrl(l1=0.3), np.zeros((2, 3, 2))
    for label in [0, 1] * 50:
        ftrl.learn(state, np.array([label, 2]), np.array([1.0, 0.3]), label)
    weights = ftrl.weights(*state)
    assert weights[0, 0] > 0 > weights[0, 1] and not weights[2].any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(size=(4000, 3)) * 2
    labels = np.array([rng.choice(3, p=row) for row in np.exp(log_softmax(logits))])
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)

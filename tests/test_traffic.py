"""Tests that jobs keep shuffle and storage bytes per respondent low without data loss."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.awkward_data import EDGE_CASE_TEXTS
from tests.support import collect_sorted_tuples
from wavetally.marts.basic import upsert_waves
from wavetally.operators import codebooks
from wavetally.operators.frames import create_literal_table, project
from wavetally.rules import Crosswalk, Recodes
from wavetally.sources.tables import read_table
from wavetally.study import Study
from wavetally.waves import Wave, Waves

RESPONDENTS = 3_000
QUESTIONS = [f"Q{n}" for n in range(1, 11)]
LABEL_BYTES = RESPONDENTS * len(QUESTIONS) * 128


@pytest.fixture
def wide_table(spark):
    """A synthetic wave with 40 labels per question, each a 128-byte hex digest."""
    labels = {
        name: f"sha2('{name}' || pmod(hash(id, '{name}'), 40), 512)"
        for name in QUESTIONS
    }
    return project(
        spark.range(RESPONDENTS + 1, numPartitions=1), file_pos="7 * id", **labels
    )


@pytest.fixture
def wide_waves(wide_table):
    """A single-wave survey built from ``wide_table``."""
    return Waves([Wave.from_table(2020, wide_table)])


@pytest.fixture
def written(monkeypatch):
    """The DataFrames that a test writes as text or Parquet, keyed by output path."""
    dfs_by_path = {}

    def make_spy(original_write):
        def write_spy(writer, path, **options):
            dfs_by_path[path] = writer._df
            original_write(writer, path, **options)

        return write_spy

    for name in ("text", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, name, make_spy(getattr(DataFrameWriter, name))
        )
    return dfs_by_path


def measure_shuffle(df, metric="dataSize"):
    """Execute a DataFrame and sum a metric over its shuffles (uncompressed bytes by default)."""

    def sum_metric(node):
        if node.nodeName().endswith("QueryStage"):
            return sum_metric(node.plan())
        value = (
            node.metrics().apply(metric).value() if node.nodeName() == "Exchange" else 0
        )
        return value + sum(
            sum_metric(node.children().apply(n)) for n in range(node.children().size())
        )

    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return sum_metric(execution.executedPlan().executedPlan())


def test_codebook_encoding_round_trips_arbitrary_text(spark):
    # The code-like answers and invalid UTF-8 are synthetic test data.
    texts = [*EDGE_CASE_TEXTS, "", "a", "b", "c", "never seen"]
    invalid_utf8_df = spark.sql(
        "SELECT array(string(X'41C3'), string(X'A9A9')) FROM range(2)"
    )
    sample_df = create_literal_table(
        spark, [([t, t],) for t in texts[:-3] * 2], given="array<string>"
    )
    mappings = codebooks.learn_codebooks(
        [sample_df, invalid_utf8_df.toDF("given")], "given"
    )
    assert "  padded  " in mappings[1] and "b" in mappings[1] and "a" not in mappings[1]

    rows = [(random.Random(n).choices(texts, k=3),) for n in range(300)]
    df = create_literal_table(spark, rows, given="array<string>").union(invalid_utf8_df)
    encoded_df = project(df, "given", short=codebooks.swap_codes("given", mappings))
    decode_expr = codebooks.swap_codes("short", mappings)
    assert (
        collect_sorted_tuples(project(encoded_df, same=f"given = {decode_expr}"))
        == [(True,)] * 302
    )


def test_respondent_numbering_shuffles_dictionary_encoded_labels(
    spark, wide_table, wide_waves
):
    study = Study(wide_waves, Crosswalk([], spark.range(0)), Recodes())
    profiles_df = study.respondents(*QUESTIONS, numbered=True).select("id", *QUESTIONS)
    assert 0 < measure_shuffle(profiles_df) < LABEL_BYTES / 5
    expected_df = project(
        wide_table.where("file_pos > 0"), "file_pos DIV 7 - 1", *QUESTIONS
    )
    assert collect_sorted_tuples(profiles_df) == collect_sorted_tuples(expected_df)


def test_upsert_shuffles_dictionary_encoded_labels(
    wide_table, wide_waves, written, tmp_path
):
    responses_df = upsert_waves(wide_waves, str(tmp_path)).responses
    (shuffle_bytes,) = (
        measure_shuffle(df) for path, df in written.items() if "/responses/" in path
    )
    assert 0 < shuffle_bytes < LABEL_BYTES / 8
    assert collect_sorted_tuples(responses_df) == sorted(
        (row.file_pos // 7, name, row[name], 2020)
        for row in wide_table.where("file_pos > 0").collect()
        for name in QUESTIONS
    )

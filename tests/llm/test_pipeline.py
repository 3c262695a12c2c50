"""Test the pipeline on a synthetic corpus with a targeted case for each stage."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import (
    make_corpus,
    replace_random_words,
    random_text,
    with_colliding_columns,
)
from tests.support import collect_sorted_tuples

BENCHMARK_ITEM = random_text(900, 30)
CLEAN_DOCS = {n: random_text(n, 200, vocabulary=90) for n in range(60)} | {
    60: random_text(60, 100_000, 90)
}
LOW_QUALITY_DOCS = {
    100 + n: random_text(100 + n, 200, 90).upper().replace(" ", "!! ")
    for n in range(60)
}
EDGE_CASE_DOCS = {
    200: None,
    201: "",
    202: CLEAN_DOCS[1],
    203: replace_random_words(CLEAN_DOCS[2], 2, 1),
    204: f"{random_text(204, 300, 90)} {BENCHMARK_ITEM}",
    205: f"{random_text(205, 300, 90)} ann@mail.example",
    None: random_text(206, 200, 90),
}
ROWS = [
    *CLEAN_DOCS.items(),
    *LOW_QUALITY_DOCS.items(),
    *EDGE_CASE_DOCS.items(),
    (3, CLEAN_DOCS[3]),
]


def write_corpus(spark, output_dir, rows):
    labels = [
        (n, int(n in CLEAN_DOCS))
        for n, _ in rows
        if n in CLEAN_DOCS or n in LOW_QUALITY_DOCS or n in (200, 201)
    ]
    tables = {
        "documents": with_colliding_columns(
            make_corpus(spark, rows).withColumn("n_chars", F.length("text"))
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": make_corpus(
            spark, [(1, BENCHMARK_ITEM), (2, None)][: len(rows)]
        ).toDF("item_id", "text"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def test_each_stage_affects_only_targeted_documents(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, ROWS)
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns, expected = docs_df.columns, dict(ROWS)
    dropped_ids = {
        "quality": LOW_QUALITY_DOCS,
        "near_duplicates": [202, 203],
        "decontamination": [204],
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, data_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if text and doc_id not in dropped_ids.get(name, ())
        }
        if name == "personal_data":
            expected[205] = expected[205].replace("ann@mail.example", "<EMAIL>")
        assert docs_df.columns == columns
        assert (
            dict(docs_df.where("text != ''").select("doc_id", "text").collect())
            == expected
        )
    assert docs_df.where("n_chars = length(text) AND n_chars > 0").count() == len(
        expected
    )


@pytest.mark.parametrize("rows", [ROWS, []], ids=["planted", "empty"])
def test_pipeline_output_tokens_round_trip(spark, tmp_path, rows):
    tokens_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows))
    expected_ids = [None, *CLEAN_DOCS, 205] if rows else []
    result_df = tokens_df.where("n_tokens > 0").select("doc_id", "round_trips")
    assert collect_sorted_tuples(result_df) == [
        (doc_id, True) for doc_id in expected_ids
    ]

"""Convert raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory with the
tables ``documents``, ``labels`` and ``benchmark``. All stages except the last preserve the
columns of ``docs``, regardless of their names. Texts are never truncated, and empty input
produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavetally.folders import scratch_folder
from wavetally.llm.bpe import BpeVocabulary, round_trip
from wavetally.llm.corpus import checkpoint_table, sanitized_text
from wavetally.llm.decontamination import decontaminate, split_items
from wavetally.llm.jaccard import drop_near_duplicates
from wavetally.llm.pii import redact_personal_data
from wavetally.llm.quality import QualityModel
from wavetally.llm.tables import read_documents, read_table
from wavetally.llm.vocabulary import BPE_RANKS_FILE, resolve_tokenizer_path
from wavetally.session import create_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the labelled documents and drop low-scoring documents.

    Null text is scored as an empty string, identical texts get the same result, and a score
    equal to the threshold passes. If there are no labels, all documents are kept.
    """
    return QualityModel.fit(docs, read_table(spark, sf_dir, "labels")).keep_good(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents (Jaccard similarity >= 0.8 on five-word shingles).

    Each cluster keeps the document with the lowest id, and duplicate rows are reduced to one.
    Rows with a null id or no words are not clustered, so they are all kept.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Null and empty texts never match. Rows with the same id, including null, are kept or
    dropped together. An empty benchmark drops nothing.
    """
    return decontaminate(docs, split_items(read_table(spark, sf_dir, "benchmark")))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``.

    All rows are kept, including duplicates. Null text stays null and gets a null ``n_chars``.
    """
    return redact_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and flag whether they decode to the original text.

    All rows are kept, including duplicates. Null and empty texts have no tokens. Input columns
    ``token_ids``, ``n_tokens`` and ``round_trips`` are overwritten, and ``decoded`` is dropped.
    """
    encoded = round_trip(
        docs, BpeVocabulary.from_file(resolve_tokenizer_path(BPE_RANKS_FILE))
    )
    checks = {
        "n_tokens": F.size("token_ids").cast("long"),
        "round_trips": F.col("decoded") == sanitized_text().cast("binary"),
    }
    return encoded.withColumns(checks).drop("text", "decoded")


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing to Parquet between stages.

    The result is written as ``tokens`` in ``output_dir``, or in a work directory by default.
    """
    docs = read_documents(spark, sf_dir)
    with scratch_folder(spark, "pipeline") as checkpoint_dir:
        for name, stage in STAGES[:-1]:
            docs = checkpoint_table(stage(spark, docs, sf_dir), checkpoint_dir, name)
        name, stage = STAGES[-1]
        return checkpoint_table(stage(spark, docs, sf_dir), output_dir, name)


def main(argv: Sequence[str] | None = None) -> None:
    """Convert a corpus directory to a table of token ids and print document and token counts."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("corpus_dir")
    parser.add_argument("output_dir")
    args = parser.parse_args(argv)
    tokens = run(create_session("corpus-pipeline"), args.corpus_dir, args.output_dir)
    tokens.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()

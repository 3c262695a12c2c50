"""Readers for the tables in a corpus directory, each stored as ``<name>.parquet``.

- ``documents``: ``doc_id``, ``text``, ``lang``, ``n_chars`` and any additional columns.
- ``labels``: ``doc_id`` and ``quality`` (1 or 0), for a subset of the documents.
- ``benchmark``: ``item_id`` and ``text`` of the test items that must be excluded from training.
- ``embeddings``: ``vec_id`` and ``embedding``.
"""

from pyspark.sql import DataFrame, SparkSession

from wavetally.folders import join_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it has fewer partitions than cores."""
    docs = read_table(spark, data_dir, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(num_cores, "doc_id")
        if docs.rdd.getNumPartitions() < num_cores
        else docs
    )

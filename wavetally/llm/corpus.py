"""Spark helpers shared by the corpus operators."""

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavetally.folders import join_path, save, new_work_folder
from wavetally.llm.arrays import chunk_slices
from wavetally.session import temporary_conf

MAX_BROADCAST_BYTES = 32 * 1024 * 1024

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitized_text(column: str = "text") -> Column:
    """Return a text column as valid UTF-8, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def text_bytes() -> Column:
    """Return the ``text`` column as binary, replacing nulls with empty bytes."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def document_key() -> Column:
    """Build a join key from the document ID and text hash to handle null and duplicate IDs."""
    doc_id = F.col("doc_id").cast("long")
    return F.struct(doc_id.alias("doc_id"), F.xxhash64(text_bytes()).alias("version"))


def map_texts(func: Callable[[pa.Array], pa.Array], result_type: str) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, in cache-sized chunks."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunk_slices(texts):
                yield func(texts[chunk])

    # Mark the UDF nondeterministic so Catalyst doesn't re-evaluate it for each filter on its result.
    return F.arrow_udf(apply, result_type).asNondeterministic()(sanitized_text())


def _unused_column_name(df: DataFrame) -> str:
    return "_" * (max(map(len, df.columns)) + 1)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names."""
    name = _unused_column_name(df)
    df = df.withColumn(name, struct_col)
    fields = df.schema[name].dataType.names
    return df.withColumns({field: F.col(name)[field] for field in fields}).drop(name)


def join_findings(docs: DataFrame, findings: DataFrame, column: str) -> DataFrame:
    """Left join an array column from ``findings`` on ``key``, defaulting to an empty array."""
    key_col = _unused_column_name(docs)
    findings_col = key_col + "_"
    packed = findings.select(F.struct("key", column).alias(findings_col))
    joined = docs.withColumn(key_col, document_key()).join(
        packed, F.col(key_col) == F.col(findings_col)["key"], "left"
    )
    return joined.withColumn(
        column, F.coalesce(F.col(findings_col)[column], F.array())
    ).drop(key_col, findings_col)


def with_join_hint(df: DataFrame, row_bytes: str = "32") -> DataFrame:
    """Estimate a materialized table's size and hint a broadcast join if small, else sort-merge."""
    size = df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]
    return F.broadcast(df) if size <= MAX_BROADCAST_BYTES else df.hint("merge")


def filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Filter documents with a null-safe ``semi`` or ``anti`` join against materialized IDs."""
    name = _unused_column_name(docs)
    lookup_ids = with_join_hint(ids.select(F.col("doc_id").alias(name)))
    return docs.join(lookup_ids, F.col("doc_id").eqNullSafe(F.col(name)), how)


def checkpoint_table(
    df: DataFrame, folder: str | None = None, name: str = "result"
) -> DataFrame:
    """Write a DataFrame to shared storage, read it back and clean up its shuffle files."""
    spark = df.sparkSession
    with temporary_conf(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        return save(df, join_path(folder or new_work_folder(spark, "corpus"), name))


def choose_num_partitions(df: DataFrame, size: int, partition_size: int) -> int:
    """Return a partition count that fits ``size``, using all cores unless partitions would be tiny."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        math.ceil(size / partition_size),
        min(cores, math.ceil(32 * size / partition_size)),
        1,
    )


def hash_partition_id(column: Column | str, num_partitions: int) -> Column:
    """Hash a column to an evenly distributed partition ID in ``[0, num_partitions)``."""
    return F.pmod(F.xxhash64(column), F.lit(num_partitions)).cast("int")

"""Convenience wrappers for the DataFrame operations used in every plan."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavetally.functions.sql import Scalar, Sql, constant, quoted


def project(df: DataFrame, /, *columns: Sql, **named_exprs: Sql) -> DataFrame:
    """Select columns, followed by named expressions."""
    return df.selectExpr(
        *columns, *(f"{sql} AS {quoted(name)}" for name, sql in named_exprs.items())
    )


def summarize(df: DataFrame, keys: Sequence[str], /, **measures: Sql) -> DataFrame:
    """Group by the keys and compute named aggregates."""
    agg_exprs = (F.expr(f"{sql} AS {quoted(name)}") for name, sql in measures.items())
    return df.groupBy(*keys).agg(*agg_exprs)


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Repartition by the keys into ``num_partitions``, or the session default if cores would idle.

    AQE coalesces the default shuffle partitions by compressed size, regardless of row count.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if num_partitions <= min(shuffle_partitions, spark.sparkContext.defaultParallelism):
        return df.repartition(*keys)
    return df.repartition(num_partitions, *keys)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence[Scalar | None]], /, **column_types: str
) -> DataFrame:
    """Create a metadata DataFrame, such as rules or column layouts, without a Python worker."""
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    fields = ", ".join(
        f"{name}: {data_type}" for name, data_type in column_types.items()
    )
    records_expr = constant(records, f"array<struct<{fields}>>")
    return spark.range(1, numPartitions=1).selectExpr(f"inline({records_expr})")


def get_distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null values of a column."""
    return df.select(column).where(f"{column} IS NOT NULL").distinct()

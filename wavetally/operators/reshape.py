"""Reshape tables between wide and long formats."""

from collections.abc import Iterable, Mapping, Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavetally.errors import InputError
from wavetally.functions.classify import contains_all
from wavetally.functions.sql import Scalar, Sql, literal, quoted, string_array
from wavetally.operators.frames import project, summarize


def explode_array(
    df: DataFrame, array_col: str, element_col: str, keep: Sql
) -> DataFrame:
    """Explode an array into one row per element matching ``keep``, with its index in ``slot``.

    ``keep`` must reject nulls. The outer explode stops the optimizer from inferring its own
    non-empty filter, which would evaluate the array a second time.
    """
    other_cols = [name for name in df.columns if name != array_col]
    return project(
        df, *other_cols, f"posexplode_outer({array_col}) AS (slot, {element_col})"
    ).where(keep)


def unpivot_traits(df: DataFrame, traits: Sequence[str]) -> DataFrame:
    """Unpivot string columns into ``trait`` and ``trait_value`` rows, dropping nulls."""
    id_cols = [name for name in df.columns if name not in traits]
    return df.unpivot(id_cols, list(traits), "trait", "trait_value").where(
        "trait_value IS NOT NULL"
    )


def collect_pivot_keys(df: DataFrame, key: Sql) -> list[Scalar]:
    """Collect the sorted distinct non-null values of ``key``, enforcing Spark's pivot limit."""
    limit = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    distinct_values = project(df, value=key).where("value IS NOT NULL").distinct()
    pivot_keys = [row.value for row in distinct_values.limit(limit + 1).collect()]
    if len(pivot_keys) > limit:
        raise InputError(
            f"{key} has more values than spark.sql.pivotMaxValues ({limit}) allows"
        )
    return sorted(pivot_keys)


def column_names(labels: Iterable[str], taken: Iterable[str]) -> dict[str, str]:
    """Generate a unique column name for each label and return a name-to-label mapping.

    Spark column names are case-insensitive, so a colliding label gets a suffix: ``python (2)``.
    """
    used_names = {"", *(name.lower() for name in taken)}
    labels_by_name = {}
    for label in labels:
        candidates = (
            label if suffix == 1 else f"{label} ({suffix})" for suffix in count(1)
        )
        name = next(
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
        used_names.add(name.lower())
        labels_by_name[name] = label
    return labels_by_name


def pivot_values(
    df: DataFrame,
    index_cols: Sequence[str],
    pivot_col: str,
    value: Sql,
    columns: Mapping[str, Scalar],
    pick: str = "max",
) -> DataFrame:
    """Pivot ``value`` into one named column per value of ``pivot_col``.

    Cells with no matching row are null. The aggregate function ``pick`` resolves multiple matches.
    """
    aggregations = {
        name: f"{pick}(if({pivot_col} = {literal(pivot_key)}, {value}, NULL))"
        for name, pivot_key in columns.items()
    }
    return (
        summarize(df, index_cols, **aggregations)
        if aggregations
        else df.select(*index_cols).distinct()
    )


def encode_multi_hot(df: DataFrame, array_col: str, keep: bool = False) -> DataFrame:
    """Replace an array of answers with one 0/1 indicator column per distinct answer.

    Each column stores its exact answer as metadata. Set ``keep`` to retain the array column.
    """
    options = column_names(
        collect_pivot_keys(df, f"explode({array_col})"), taken=df.columns
    )
    indicators = (
        F.expr(contains_all(array_col, [option])).alias(
            name, metadata={"answer": option}
        )
        for name, option in options.items()
    )
    encoded = df.select("*", *indicators)
    return encoded if keep else encoded.drop(array_col)


def decode_multi_hot(encoded: DataFrame) -> Sql:
    """Return SQL for the sorted array of answers whose ``encode_multi_hot`` column is 1."""
    answer_exprs = [
        f"if({quoted(field.name)} = 1, {literal(field.metadata['answer'])}, NULL)"
        for field in encoded.schema
        if "answer" in field.metadata
    ]
    return f"array_compact({string_array(answer_exprs)})"

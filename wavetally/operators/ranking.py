"""Ranking and top-N selection per group.

Top-N rows are selected with a filter on ``row_number``, so Spark applies the limit within each
partition before the shuffle and ranking stays cheap for groups of any size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wavetally.functions.sql import Sql, literal, over
from wavetally.operators.frames import project, summarize
from wavetally.operators.joins import with_group_totals
from wavetally.operators.numbering import with_global_row_number

NUM_TOP_ANSWERS = 9
REMAINDER_LABEL = "other"


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sql, size: int
) -> DataFrame:
    """Keep the first ``size`` rows of each group, numbered from 1 in ``place``."""
    return project(df, "*", place=f"row_number() {over(keys, order_by)}").where(
        f"place <= {size}"
    )


def deduplicate_by_key(df: DataFrame, keys: Sequence[str], order_by: Sql) -> DataFrame:
    """Keep the first row per key, so that a lookup join cannot fan out."""
    return top_n_per_group(df, keys, order_by, 1).drop("place")


def with_group_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Sql]
) -> DataFrame:
    """Add ``place``, the 1-based row number within each group by ascending ``order_by``.

    The rows are sorted across partitions, so no group has to fit into a single one.
    """
    numbered = with_global_row_number(df, [*keys, *order_by], "serial")
    with_group_start = with_group_totals(numbered, keys, group_start="min(serial)")
    return project(with_group_start, *df.columns, place="int(serial - group_start + 1)")


def with_group_rank(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Add ``place``, the 1-based rank per group by descending ``order_col``; ties share a rank."""
    numbered = with_group_row_number(
        df, keys, [f"{order_col} IS NULL", f"-{order_col}"]
    )
    ranked = with_group_totals(numbered, [*keys, order_col], tie_start="min(place)")
    return project(ranked, *df.columns, place="tie_start")


def top_answers(
    counts: DataFrame, keys: Sequence[str], size: int = NUM_TOP_ANSWERS
) -> DataFrame:
    """Keep each group's top responses by ``answer_count``, breaking ties by ascending response."""
    return top_n_per_group(counts, keys, "answer_count DESC, response", size)


def top_with_remainder(
    counts: DataFrame, keys: Sequence[str], size: int = NUM_TOP_ANSWERS
) -> DataFrame:
    """Return ``top_answers`` plus a row that sums each group's remaining responses, if any.

    ``merged_count`` is the number of responses a row represents. The remainder is the group
    total minus its top answers, so the long tail is aggregated in parallel and never ranked.
    """
    remainder = f"{size + 1}, {literal(REMAINDER_LABEL)}"
    columns = "(place, response, answer_count, merged_count)"
    top_rows = project(
        top_answers(counts, keys, size),
        *keys,
        f"stack(2, place, response, answer_count, 1, {remainder}, -answer_count, -1) AS {columns}",
    )
    totals = project(
        counts, *keys, f"stack(1, {remainder}, answer_count, 1) AS {columns}"
    )
    merged = summarize(
        top_rows.unionByName(totals),
        [*keys, "place", "response"],
        is_other=f"place > {size}",
        answer_count="sum(answer_count)",
        merged_count="sum(merged_count)",
    )
    return merged.where("merged_count > 0")

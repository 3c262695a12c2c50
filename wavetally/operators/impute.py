"""Group-mean imputation of missing values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavetally.functions.sql import Sql, literal, over
from wavetally.operators.frames import project, summarize


def fill_with_group_means(
    df: DataFrame,
    value_col: str,
    levels: Mapping[str, Sequence[str]],
    eligible: Sql,
    source: str,
) -> DataFrame:
    """Impute nulls in ``value_col`` for eligible rows, using the first level with a non-null mean.

    ``levels`` maps names to grouping keys, from finest to coarsest, each nested in the next.
    Means use observed values only. The new column named by ``source`` contains ``observed``,
    the name of the level used, or ``none``.
    """
    # Salt the rows that are neither observed nor eligible for imputation, to avoid skew.
    salted = project(
        df,
        "*",
        bystander=f"if({value_col} IS NULL AND NOT ({eligible}), xxhash64(*), NULL)",
    ).repartition("bystander", *list(levels.values())[-1])
    candidates = {"observed": value_col} | {
        name: f"if({eligible}, avg({value_col}) {over(['bystander', *keys])}, NULL)"
        for name, keys in levels.items()
    }
    source_cases = " ".join(
        f"WHEN {candidate} IS NOT NULL THEN {literal(name)}"
        for name, candidate in candidates.items()
    )
    updates = {
        value_col: F.expr(f"coalesce({', '.join(candidates.values())})"),
        source: F.expr(f"CASE {source_cases} ELSE 'none' END"),
    }
    return salted.withColumns(updates).drop("bystander")


def impute_sequentially(
    observed: DataFrame, missing: DataFrame, group: str, subgroup: str
) -> DataFrame:
    """Impute rows in order, including earlier imputed values in later means.

    ``observed`` has a ``value`` per row and ``missing`` a unique sequence number, ``turn``. Each
    missing row gets the running mean of its subgroup, falling back to that of its group. Returns
    the ``value`` for each ``turn``. Each group is collected into a single row, so use this only
    for small lookup tables.
    """
    observed_rows = project(
        observed, group, subgroup, "value", turn="CAST(NULL AS BIGINT)"
    )
    missing_rows = project(
        missing, group, subgroup, "turn", value="CAST(NULL AS DOUBLE)"
    )
    entry_expr = f"struct(turn, {subgroup} AS subgroup, value)"
    groups = summarize(
        observed_rows.unionByName(missing_rows),
        [group],
        known=f"collect_list({entry_expr}) FILTER (WHERE turn IS NULL)",
        queue=f"sort_array(collect_list({entry_expr}) FILTER (WHERE turn IS NOT NULL))",
    )
    subgroup_entries = "filter(held, peer -> peer.subgroup = next.subgroup)"
    fill_expr = f"coalesce({_mean_value(subgroup_entries)}, {_mean_value('held')})"
    merge_expr = (
        f"array_append(held, struct(next.turn, next.subgroup, {fill_expr} AS value))"
    )
    imputed = project(
        groups.where("size(known) > 0"),
        f"inline(aggregate(queue, known, (held, next) -> {merge_expr}))",
    )
    return imputed.where("turn IS NOT NULL").select("turn", "value")


def _mean_value(entries: Sql) -> Sql:
    total = f"aggregate({entries}, 0D, (running, entry) -> running + entry.value)"
    return f"try_divide({total}, size({entries}))"

"""Tool co-occurrence analysis. A tool is ``question=answer``; a stack is a set of tools."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from wavetally.functions.sql import Sql
from wavetally.operators.frames import project, summarize
from wavetally.operators.itemsets import frequent_itemsets
from wavetally.operators.joins import (
    as_dimension,
    materialize_summary,
    with_group_totals,
)
from wavetally.sources.tables import load_study
from wavetally.study import HarmonizedForm

MIN_SUPPORT = Fraction(1, 50)


def tool_stack(form: HarmonizedForm) -> Sql:
    """Build the field expression for a respondent's sorted array of tools."""
    return form.tagged_answers(form.settings.tool_questions)


def count_co_occurrences(stacks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count stacks containing both tools of a pair, each tool, and any tool, per group.

    Pairs are generated within each ``stack``, whose size is bounded by the number of form
    options, and partially aggregated before the shuffle. Self-pairs give per-tool user counts
    and first elements give the stack count, so all counts come from a single pass.
    """
    exploded = project(
        stacks, *keys, "stack", "posexplode_outer(stack) AS (slot_a, tool_a)"
    )
    pairs = project(
        exploded,
        *keys,
        "slot_a",
        "tool_a",
        "posexplode_outer(stack) AS (slot_b, tool_b)"
    ).where("slot_a <= slot_b")
    counts = summarize(
        pairs,
        [*keys, "tool_a", "tool_b"],
        both_count="count(*)",
        leads="count_if(slot_b = 0)",
    )
    counts = materialize_summary(project(counts, "*", is_single="tool_a = tool_b"))
    self_pairs = with_group_totals(
        counts.where("is_single"), [*keys, "is_single"], stack_count="sum(leads)"
    )
    tool_counts = as_dimension(
        self_pairs.select(*keys, "tool_a", "both_count", "stack_count")
    )
    counts_a = tool_counts.withColumnRenamed("both_count", "count_a")
    counts_b = project(tool_counts, *keys, tool_b="tool_a", count_b="both_count")
    joined = counts.join(counts_a, [*keys, "tool_a"]).join(counts_b, [*keys, "tool_b"])
    columns = ("tool_a", "tool_b", "both_count", "stack_count", "count_a", "count_b")
    return joined.select(*keys, *columns)


def compute_pair_lift(stacks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute lift and Jaccard similarity for each pair of co-occurring tools."""
    return project(
        count_co_occurrences(stacks, keys).where("tool_a < tool_b"),
        "*",
        lift="double(both_count) * stack_count / (double(count_a) * count_b)",
        jaccard="both_count / (count_a + count_b - both_count)",
    ).drop("stack_count")


def tool_pair_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lift and Jaccard similarity for each pair of co-occurring tools, per wave."""
    return compute_pair_lift(
        load_study(spark, data_dir).sheet(stack=tool_stack), ["surveyed_in"]
    )


def frequent_tool_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent tool itemsets with at least 2% support among tool users."""
    stacks = load_study(spark, data_dir).sheet(stack=tool_stack)
    return frequent_itemsets(stacks, "stack", MIN_SUPPORT).withColumnRenamed(
        "items", "tools"
    )

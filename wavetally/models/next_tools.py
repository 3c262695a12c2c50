"""Tool recommendations based on what similar respondents in data jobs use.

A tool's base score is its share of the cohort's stacks. Each tool a respondent already uses adds
a gain: how much more common the candidate is among that tool's users. The model is stored as two
DataFrames, so even rare tools are included. If the model is small, each task scores its stacks
against an in-memory matrix; otherwise scoring uses a join.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from wavetally.folders import materialize
from wavetally.functions.classify import IS_COHORT
from wavetally.functions.sql import constant_array, literal
from wavetally.operators.frames import create_literal_table, project, summarize
from wavetally.operators.joins import as_dimension, materialize_summary
from wavetally.operators.ranking import top_n_per_group
from wavetally.parallel import run_in_parallel
from wavetally.plans.tools import count_co_occurrences, tool_stack
from wavetally.sources.tables import load_study
from wavetally.study import HarmonizedForm

NUM_SUGGESTIONS = 3
CATCH_ALL_OPTION = "Other"

# Smooth each tool's gains with this many average stacks, so small samples carry little weight.
PRIOR_STACKS = 10
# Tools in a stack are correlated, so their summed gain is divided by a root of the stack size.
OVERLAP_EXPONENT = 0.25

# Maximum number of cells in the gain matrix, and in the score matrix a task holds in memory.
MATRIX_CELLS = 500_000
STACKS_PER_TASK = 20_000


@dataclass(frozen=True)
class ToolModel:
    """The ``popularity`` of each ``tool`` and the ``gain`` of each (``held``, ``tool``) pair."""

    tools: DataFrame
    gains: DataFrame


def fit_tool_model(stacks: DataFrame) -> ToolModel:
    """Fit tool popularity and pairwise gains from co-occurrences in the ``stack`` column."""
    catch_all = literal(f"={CATCH_ALL_OPTION}")
    pairs = materialize_summary(count_co_occurrences(stacks, [])).where(
        f"NOT (endswith(tool_a, {catch_all}) OR endswith(tool_b, {catch_all}))"
    )
    directed_pairs = project(
        pairs.where("tool_a != tool_b"),
        "both_count",
        "stack(2, tool_a, tool_b, count_a, tool_b, tool_a, count_b) AS (held, tool, users)",
        by_chance="count_a / stack_count * count_b",
    )
    gain_expr = f"(both_count - by_chance) / (users + {PRIOR_STACKS})"
    return ToolModel(
        project(
            pairs.where("tool_a = tool_b"),
            tool="tool_a",
            popularity="count_a / stack_count",
        ),
        project(directed_pairs, "held", "tool", gain=gain_expr).where("gain > 0"),
    )


def _select_candidate_gains(
    model: ToolModel, max_stack_size: int, count: int
) -> tuple[DataFrame, list[str]]:
    """Return the gains that can affect a suggestion, and the top tools by descending popularity.

    Every stack lacks at least ``count`` of the top tools. A tool whose maximum possible score is
    below the lowest of their popularities can never be suggested, so it is pruned before the join.
    """
    top_n = max_stack_size + count
    top_tools = model.tools.orderBy(
        ["popularity", "tool"], ascending=[False, True]
    ).take(top_n)
    min_score = top_tools[-1].popularity if len(top_tools) == top_n else 0.0
    gain_bound = f"max(gain) * {literal(max_stack_size ** (1 - OVERLAP_EXPONENT))}"
    candidates = model.tools.join(
        summarize(model.gains, ["tool"], reach=gain_bound), "tool"
    )
    candidates = candidates.where(f"popularity + reach >= {literal(min_score)}")
    return model.gains.join(candidates, "tool", "left_semi"), [
        row.tool for row in top_tools
    ]


def _suggest_by_matrix(
    stacks: DataFrame, gains: pa.Table, tools: pa.Table, count: int
) -> DataFrame:
    """Score stacks without a shuffle by summing one gain matrix row per tool in the stack."""
    tools = tools.sort_by("tool")
    tool_names = tools["tool"].combine_chunks()
    popularity = tools["popularity"].to_numpy()
    source_tools = gains["held"].unique()

    def get_indices(values: pa.Array, vocabulary: pa.Array) -> np.ndarray:
        return pc.index_in(values, vocabulary).fill_null(len(vocabulary)).to_numpy()

    # The last row and column are placeholders for out-of-vocabulary tools.
    matrix = np.zeros((len(source_tools) + 1, len(tool_names) + 1))
    matrix[
        get_indices(gains["held"], source_tools), get_indices(gains["tool"], tool_names)
    ] = gains["gain"].to_numpy()
    base_scores = np.append(popularity, -np.inf)
    batch_size = max(MATRIX_CELLS // matrix.shape[1], 1)

    def score_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        used_tools = batch["stack"].flatten()
        sizes = batch["stack"].value_lengths().to_numpy()
        row_idx = np.arange(len(batch))
        offsets = np.cumsum(sizes) - sizes
        parent_idx = np.repeat(row_idx, sizes)
        source_idx = get_indices(used_tools, source_tools)
        scores = np.zeros((len(batch), len(base_scores)))
        for pos in range(sizes.max()):
            active_rows = np.flatnonzero(sizes > pos)
            scores[active_rows] += matrix[source_idx[offsets[active_rows] + pos]]
        scores = (
            base_scores + scores / (np.maximum(sizes, 1) ** OVERLAP_EXPONENT)[:, None]
        )
        scores[parent_idx, get_indices(used_tools, tool_names)] = -np.inf
        for rank in range(1, count + 1):
            best_idx = scores.argmax(axis=1)
            scaled_gains = np.ceil(
                matrix[source_idx, best_idx[parent_idx]] * 1e9
            ).astype(np.int64)
            packed_max = np.zeros(len(batch), np.int64)
            np.maximum.at(
                packed_max,
                parent_idx,
                scaled_gains * (len(used_tools) + 1) + np.arange(len(used_tools)),
            )
            max_gain, reason_idx = np.divmod(packed_max, len(used_tools) + 1)
            columns = {
                "id": batch["id"],
                "place": np.full(len(batch), rank, np.int32),
                "tool": tool_names.take(
                    pa.array(best_idx, mask=best_idx == len(tool_names))
                ),
                "score": scores[row_idx, best_idx],
                "because_of": used_tools.take(pa.array(reason_idx, mask=max_gain == 0)),
            }
            yield pa.record_batch(columns).filter(np.isfinite(columns["score"]))
            scores[row_idx, best_idx] = -np.inf

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), batch_size):
                yield from score_batch(batch.slice(offset, batch_size))

    id_type = stacks.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, place int, tool string, score double, because_of string"
    return (
        stacks.select("id", "stack")
        .where("stack IS NOT NULL")
        .mapInArrow(score_partition, schema)
    )


def suggest_tools(
    stacks: DataFrame, model: ToolModel, count: int = NUM_SUGGESTIONS
) -> DataFrame:
    """Return the top-scoring tools for each ``id``, excluding those already in its ``stack``.

    ``because_of`` is the respondent's tool that contributes the largest gain, or null if the
    suggestion is based on popularity alone.
    """
    num_stacks, max_stack_size = project(
        stacks, "count(*)", "coalesce(max(size(stack)), 0)"
    ).first()
    gains, top_tools = _select_candidate_gains(model, max_stack_size, count)
    gains = materialize_summary(gains)
    num_sources, num_candidates = project(
        gains, "count(DISTINCT held)", "count(DISTINCT tool)"
    ).first()
    if (num_sources + 1) * (num_candidates + len(top_tools) + 1) <= MATRIX_CELLS:
        top_tools_df = create_literal_table(
            stacks.sparkSession, zip(top_tools), tool="string"
        )
        tools = model.tools.join(
            gains.select("tool").union(top_tools_df), "tool", "left_semi"
        )
        return _suggest_by_matrix(stacks, gains.toArrow(), tools.toArrow(), count)

    fallback = f"slice(array_except({constant_array(top_tools)}, stack), 1, {count})"
    # An explicit partition count stops AQE from coalescing partitions before the explode and join.
    shuffle_partitions = int(
        stacks.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    respondents = stacks.select("id", "stack").repartition(
        max(shuffle_partitions, num_stacks // STACKS_PER_TASK), "id"
    )
    exploded = project(
        respondents, "id", "size(stack) AS size", f"posexplode(stack || {fallback})"
    )
    exploded = project(exploded, "*", held="if(pos < size, col, NULL)")
    candidates = exploded.join(as_dimension(gains), "held", "left")
    candidates = project(
        candidates, "id", "pos", "gain", tool="if(held IS NULL, col, tool)"
    )
    # Pack the gain and its stack position into one number to avoid a sort-based aggregation.
    max_gain_pos = (
        f"max(ceil(gain * 1e9) * {max_stack_size + 1} + pos) % {max_stack_size + 1}"
    )
    total_gains = summarize(
        candidates, ["id", "tool"], gain="sum(gain)", strongest=max_gain_pos
    )
    new_tools = total_gains.join(respondents.hint("shuffle_hash"), "id").where(
        "!array_contains(stack, tool)"
    )
    scored = project(
        new_tools.join(as_dimension(model.tools), "tool"),
        *("id", "tool"),
        score=f"popularity + coalesce(try_divide(gain, pow(size(stack), {OVERLAP_EXPONENT})), 0)",
        because_of="stack[int(strongest)]",
    )
    suggestions = top_n_per_group(scored, ["id"], "score DESC, tool", count)
    return suggestions.select("id", "place", "tool", "score", "because_of")


def next_tool_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest three tools for every respondent to learn next, each with a score and a reason."""
    study = load_study(spark, data_dir)
    cohort = study.sheet(
        stack=tool_stack, job_title_group=HarmonizedForm.job_title_group
    ).where(IS_COHORT)
    stacks, model = run_in_parallel(
        spark,
        lambda: materialize(
            study.respondents(numbered=True, stack=tool_stack).select("id", "stack")
        ),
        lambda: fit_tool_model(cohort),
    )
    return suggest_tools(stacks, model)

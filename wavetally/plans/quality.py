"""Data quality checks on raw submissions: nullified cells, duplicates and survey drop-off."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavetally.folders import materialize
from wavetally.functions.cells import filter_answers, has_any_answer, row_fingerprint
from wavetally.functions.sql import Sql, is_in, over
from wavetally.operators.frames import create_literal_table, project, summarize
from wavetally.sources.tables import load_waves
from wavetally.waves import Cell, Wave, Waves, group_cells

# Duplicates are pre-aggregated in blocks of this many respondents, then merged across blocks.
COPY_BLOCK_SIZE = 100_000


def count_nullified_cells(waves: Waves) -> DataFrame:
    """Count cells that match a missing-value token, and the respondents left with no answer."""
    missing_tokens = waves.settings.missing_tokens
    raw_waves = replace(waves, settings=replace(waves.settings, missing_tokens=()))
    nullified = project(
        raw_waves.melt_in_context().where(is_in("response", missing_tokens)),
        "*",
        token="response",
        is_first="array_position(siblings, response) = sibling_no",
        is_silent=f"size({filter_answers('siblings', missing_tokens)}) = 0",
    )
    return summarize(
        nullified,
        ["surveyed_in", "question_index", "token"],
        cell_count="count(*)",
        respondent_count="count_if(is_first)",
        silenced_count="count_if(is_first AND is_silent)",
    )


def _get_question_cells(waves: Waves, wave: Wave) -> list[Cell]:
    return [
        cell
        for cell in wave.cells
        if cell.question not in waves.settings.duration_codes
    ]


def find_duplicate_submissions(waves: Waves) -> DataFrame:
    """Return duplicate submissions within each wave, with the ID of the first occurrence.

    Only a hash of each row is shuffled. The join key includes the respondent's block to avoid
    skew, so even a heavily duplicated submission is spread across many tasks.
    """
    missing_tokens = waves.settings.missing_tokens

    def build_digest_expr(wave: Wave) -> Sql:
        answers = [cell.sql for cell in _get_question_cells(waves, wave)]
        row_hash = row_fingerprint([cell.sql for cell in wave.cells], missing_tokens)
        return f"if({has_any_answer(answers, missing_tokens)}, {row_hash}, NULL)"

    numbered = waves.numbered(waves.stack(digest=build_digest_expr)).where(
        "digest IS NOT NULL"
    )
    submissions = project(
        materialize(numbered.select("surveyed_in", "respondent_id", "digest")),
        "*",
        block=f"respondent_id DIV {COPY_BLOCK_SIZE}",
    )
    keys = ["surveyed_in", "digest"]
    blocks = summarize(
        submissions, [*keys, "block"], first="min(respondent_id)", size="count(*)"
    )
    duplicate_groups = project(
        blocks,
        *keys,
        "block",
        first_respondent_id=f"min(first) {over(keys)}",
        group_size=f"sum(size) {over(keys)}",
    ).where("group_size > 1")
    return (
        submissions.join(duplicate_groups.hint("merge"), [*keys, "block"])
        .where("respondent_id > first_respondent_id")
        .select("surveyed_in", "respondent_id", "first_respondent_id", "group_size")
    )


def compute_response_funnel(waves: Waves) -> DataFrame:
    """Count the respondents who answered, reached and stopped at each question."""
    keys = ["surveyed_in", "question_index"]
    counts = summarize(
        waves.melt_in_context(partial(_get_question_cells, waves)),
        keys,
        ticks="count(*)",
        answered="count_if(sibling_no = 1)",
        stopped="count_if(is_final)",
    )
    questions = create_literal_table(
        waves.spark,
        [
            (wave.year, code, question_no, wave.extent.size)
            for wave in waves
            for question_no, code in enumerate(
                group_cells(_get_question_cells(waves, wave)), 1
            )
        ],
        surveyed_in="int",
        question_index="string",
        question_no="int",
        base="bigint",
    )
    counts_per_question = F.broadcast(counts)
    return project(
        questions.join(counts_per_question, keys, "left"),
        *questions.columns,
        answered_count="coalesce(answered, 0)",
        response_rate="try_divide(coalesce(answered, 0), base)",
        mean_ticks="ticks / answered",
        stopped_count="coalesce(stopped, 0)",
        reached_count=f"coalesce(sum(stopped) {over(['surveyed_in'], 'question_no DESC')}, 0)",
    )


def missing_token_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report non-empty cells nullified as missing-value tokens, notably the answer "None"."""
    return count_nullified_cells(load_waves(spark, data_dir))


def duplicate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate submissions within each wave."""
    return find_duplicate_submissions(load_waves(spark, data_dir))


def question_response_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report response rate, mean number of selected options and drop-off per wave and question."""
    return compute_response_funnel(load_waves(spark, data_dir))

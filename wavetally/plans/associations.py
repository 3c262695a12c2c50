"""Contingency tables and association measures for the single-choice questions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wavetally.functions.sql import constant_array, string_array
from wavetally.operators.frames import project, summarize
from wavetally.operators.joins import materialize_summary, with_group_totals
from wavetally.sources.tables import load_study

QUESTION_PAIR_COLUMNS = ["question_a", "question_b"]


def build_contingency_tables(
    profiles: DataFrame, questions: Sequence[str]
) -> DataFrame:
    """Count the answer combinations for each pair of questions, with marginal totals.

    All tables are counted in one pass. Pairs are generated within each row, so the work per
    respondent depends only on the number of questions.
    """
    sorted_questions = sorted(questions)
    answer_arrays = project(profiles, answers=string_array(sorted_questions))
    exploded = project(
        answer_arrays, "answers", "posexplode_outer(answers) AS (slot_a, answer_a)"
    )
    pairs = project(
        exploded.where("answer_a IS NOT NULL"),
        "slot_a",
        "answer_a",
        "posexplode_outer(answers) AS (slot_b, answer_b)",
    ).where("slot_a < slot_b AND answer_b IS NOT NULL")
    pair_keys = ["slot_a", "slot_b"]
    cells = summarize(
        pairs, [*pair_keys, "answer_a", "answer_b"], respondent_count="count(*)"
    )
    cells = materialize_summary(cells)
    for name, margin_keys in {
        "total": [],
        "total_a": ["answer_a"],
        "total_b": ["answer_b"],
    }.items():
        cells = with_group_totals(
            cells, [*pair_keys, *margin_keys], **{name: "sum(respondent_count)"}
        )
    return project(
        cells,
        f"{constant_array(sorted_questions)}[slot_a] AS question_a",
        f"{constant_array(sorted_questions)}[slot_b] AS question_b",
        "answer_a",
        "answer_b",
        "respondent_count",
        "total",
        "total_a",
        "total_b",
    )


def compute_crosstab_shares(cells: DataFrame) -> DataFrame:
    """Add each cell's row and column shares and its expected count under independence."""
    return project(
        cells,
        "*",
        share_of_a="respondent_count / total_a",
        share_of_b="respondent_count / total_b",
        expected_count="double(total_a) * total_b / total",
    )


def measure_association(cells: DataFrame) -> DataFrame:
    """Compute Pearson's chi-square and Cramer's V for each contingency table.

    Empty cells contribute their expected counts. Their sum is derived by subtracting the
    non-empty cells from the table total in exact decimals, so empty cells are never generated.
    """
    table_stats = summarize(
        compute_crosstab_shares(cells),
        QUESTION_PAIR_COLUMNS,
        respondents="max(total)",
        levels_a="count(DISTINCT answer_a)",
        levels_b="count(DISTINCT answer_b)",
        filled_part="sum(pow(respondent_count - expected_count, 2) / expected_count)",
        filled_area="sum(CAST(total_a AS DECIMAL(17)) * total_b)",
    )
    empty_margin_products = (
        "CAST(respondents AS DECIMAL(17)) * respondents - filled_area"
    )
    min_dof = "(least(levels_a, levels_b) - 1)"
    return project(
        table_stats,
        *QUESTION_PAIR_COLUMNS,
        "respondents AS respondent_count",
        "levels_a",
        "levels_b",
        chi_square=f"if({min_dof} = 0, 0D, filled_part + double({empty_margin_products}) / respondents)",
        cramers_v=f"sqrt(try_divide(chi_square, double(respondents) * {min_dof}))",
    )


def _build_profile_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    study = load_study(spark, data_dir)
    questions = study.settings.profile_questions
    return build_contingency_tables(study.sheet(*questions), questions)


def profile_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate each pair of single-choice questions."""
    return compute_crosstab_shares(_build_profile_crosstabs(spark, data_dir)).drop(
        "total", "total_a", "total_b"
    )


def profile_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the strength of association between each pair of single-choice questions."""
    return measure_association(_build_profile_crosstabs(spark, data_dir))

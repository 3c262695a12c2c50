"""Compare planned tool adoption with usage in the same year and the following year.

Some questions come in pairs whose codes differ only in their last letter: A asks for the tools
in use and B for those planned.
"""

from pyspark.sql import DataFrame, SparkSession

from wavetally.functions.cells import filter_answers
from wavetally.functions.sql import Sql, constant_array, string_array
from wavetally.operators.frames import project, summarize
from wavetally.operators.joins import as_dimension, materialize_summary
from wavetally.operators.reshape import explode_array
from wavetally.operators.shares import count_choices
from wavetally.plans.questions import list_questions
from wavetally.sources.tables import load_waves
from wavetally.waves import Wave, Waves


def pair_topic_codes(catalog: DataFrame) -> DataFrame:
    """Return each wave's use/plan code pairs, with next year's minimum code for the same text."""
    keys = ["surveyed_in", "use_code", "plan_code"]
    use_codes = project(
        catalog.where("endswith(question_index, 'A')"),
        "surveyed_in",
        "question_description",
        use_code="question_index",
        plan_code="left(use_code, length(use_code) - 1) || 'B'",
    )
    plan_codes = project(catalog, "surveyed_in", plan_code="question_index")
    next_year_codes = project(
        catalog.where("question_description != ''"),
        "question_description",
        surveyed_in="surveyed_in - 1",
        next_code="question_index",
    )
    paired = use_codes.join(plan_codes, ["surveyed_in", "plan_code"], "left_semi")
    with_next_code = paired.join(
        next_year_codes, ["surveyed_in", "question_description"], "left"
    )
    return summarize(with_next_code, keys, next_code="min(next_code)")


def _count_answers(waves: Waves, codes: list[str]) -> DataFrame:
    """Apply ``count_choices`` to the raw answers for ``codes``, reading only their columns."""

    def build_selections(wave: Wave) -> Sql:
        cell_arrays = (string_array(wave.cells_by_code.get(code, [])) for code in codes)
        filtered = (
            filter_answers(cells, waves.settings.missing_tokens)
            for cells in cell_arrays
        )
        return string_array(
            [f"array_distinct({answers})" for answers in filtered] or [string_array([])]
        )

    df = explode_array(
        waves.stack(lists=build_selections),
        "lists",
        "selection",
        keep="size(selection) > 0",
    )
    df = project(
        df, "selection", asked_in="surveyed_in", code=f"{constant_array(codes)}[slot]"
    )
    return count_choices(df, ["asked_in", "code"])


def compare_plans_with_use(waves: Waves) -> DataFrame:
    """Return current, planned and next-year usage shares for each topic and tool.

    Each share is relative to the respondents who answered that question, and null if none did.
    """
    topic_keys = ["surveyed_in", "use_code"]
    source_keys = ["asked_in", "code"]
    roles = project(
        materialize_summary(
            pair_topic_codes(materialize_summary(list_questions(waves)))
        ),
        *topic_keys,
        """stack(3, 'use', surveyed_in, use_code, 'plan', surveyed_in, plan_code,
            'next', surveyed_in + 1, next_code) AS (role, asked_in, code)""",
    )
    codes = project(roles, "sort_array(collect_set(code))").first()[0]
    counts = materialize_summary(_count_answers(waves, codes))

    def sum_by_role(suffix: str) -> dict[str, Sql]:
        return {
            f"{role}_{suffix}": f"sum(if(role = '{role}', respondent_count, 0))"
            for role in ("use", "plan", "next")
        }

    totals = roles.join(counts.where("response IS NULL"), source_keys, "left")
    denominators = summarize(
        totals,
        topic_keys,
        next_code="max(if(role = 'next', code, NULL))",
        **sum_by_role("base"),
    )
    choice_counts = counts.where("response IS NOT NULL").join(
        as_dimension(roles), source_keys
    )
    tools = summarize(choice_counts, [*topic_keys, "response"], **sum_by_role("count"))
    return project(
        tools.where("use_count + plan_count > 0").join(
            as_dimension(denominators), topic_keys
        ),
        *topic_keys,
        "response",
        user_count="use_count",
        planner_count="plan_count",
        use_share="try_divide(use_count, use_base)",
        plan_share="try_divide(plan_count, plan_base)",
        next_code="next_code",
        next_use_share="try_divide(next_count, next_base)",
    )


def planned_tool_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare planned tool adoption with usage in the same year and the following year."""
    return compare_plans_with_use(load_waves(spark, data_dir))

"""Answer shares broken down by profile, task, wave and country."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wavetally.functions.sql import over
from wavetally.operators.frames import project, summarize
from wavetally.operators.joins import materialize_summary, with_group_totals
from wavetally.operators.ranking import NUM_TOP_ANSWERS, top_with_remainder
from wavetally.operators.reshape import explode_array, unpivot_traits
from wavetally.operators.shares import compute_choice_shares, count_choices, group_total
from wavetally.sources.tables import load_study
from wavetally.study import Study

PROFILE_TRAITS = (
    "job_title",
    "coding_exp_years",
    "age",
    "gender",
    "education",
    "company_size",
)
TASK_QUESTION = "job_role"
TASK_TOOL_QUESTIONS = ("prog_lang", "ml_framework", "ml_algo")


def compute_shares_by_trait(
    study: Study, traits: Sequence[str] = PROFILE_TRAITS
) -> DataFrame:
    """Compute the shares of all multi-select answers per wave and trait value."""
    selections = study.selections(*traits, of=study.crosswalk.multi_select_questions)
    keys = ["surveyed_in", "trait", "trait_value", "question_index"]
    return compute_choice_shares(unpivot_traits(selections, traits), keys)


def compute_shares_by_task(
    study: Study, questions: Sequence[str] = TASK_TOOL_QUESTIONS
) -> DataFrame:
    """Compute answer shares for ``questions`` per wave and daily task."""
    selections = study.selections(
        of=questions, tasks=lambda form: form.selection(TASK_QUESTION)
    )
    tasks = explode_array(selections, "tasks", "task", keep="task IS NOT NULL")
    return compute_choice_shares(tasks, ["surveyed_in", "task", "question_index"])


def compute_share_changes(study: Study) -> DataFrame:
    """Compute each answer's share and its change over the waves where its question was answered.

    An answer with no respondents in one of those waves gets a share of 0.
    """
    selections = study.selections(of=study.crosswalk.questions)
    histories = summarize(
        count_choices(selections, ["question_index", "surveyed_in"]),
        ["question_index", "response"],
        history="sort_array(collect_list(struct(surveyed_in, respondent_count)))",
    )
    with_bases = with_group_totals(
        materialize_summary(histories), ["question_index"], bases=group_total("history")
    )
    with_bases = project(
        with_bases.where("response IS NOT NULL"),
        "*",
        counts="map_from_entries(history)",
    )
    shares = project(
        project(with_bases, "*", "inline(bases) AS (surveyed_in, base)"),
        "question_index",
        "response",
        "surveyed_in",
        respondent_count="coalesce(try_element_at(counts, surveyed_in), 0)",
        base="base",
        answer_share="respondent_count / base",
    )
    wave_window = over(["question_index", "response"], "surveyed_in")
    return project(
        shares,
        "*",
        previous_wave=f"lag(surveyed_in) {wave_window}",
        share_change=f"answer_share - lag(answer_share) {wave_window}",
    )


def contrast_countries(study: Study) -> DataFrame:
    """Compare each country's answer shares with those of all other countries combined."""
    questions = [name for name in study.crosswalk.questions if name != "country"]
    selections = study.selections("country", of=questions).where("country IS NOT NULL")
    keys = ["country", "question_index"]
    counts = materialize_summary(count_choices(selections, keys))
    counts = with_group_totals(
        counts, ["question_index", "response"], world="sum(respondent_count)"
    )
    counts = project(counts, "*", rest_count="world - respondent_count")
    bases = {
        "base": group_total("respondent_count"),
        "rest_base": group_total("rest_count"),
    }
    shares = project(
        with_group_totals(counts, keys, **bases),
        *keys,
        "response",
        "respondent_count",
        country_share="respondent_count / base",
        rest_share="try_divide(rest_count, rest_base)",
    ).where("response IS NOT NULL")
    return project(shares, "*", share_ratio="try_divide(country_share, rest_share)")


def rank_answers_by_title(study: Study, top_n: int = NUM_TOP_ANSWERS) -> DataFrame:
    """Rank the answers to every question, including free text, per wave and job title."""
    keys = ["surveyed_in", "job_title", "question_index"]
    answers = study.answers("job_title").where("job_title IS NOT NULL")
    counts = summarize(answers, [*keys, "response"], answer_count="count(*)")
    return top_with_remainder(counts, keys, top_n)


def answers_by_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return multi-select shares by title, experience, age, gender, education and company size."""
    return compute_shares_by_trait(load_study(spark, data_dir))


def tools_by_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usage shares of languages, frameworks and model families by daily task."""
    return compute_shares_by_task(load_study(spark, data_dir))


def answer_share_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each answer's share per wave and its change since the previous wave."""
    return compute_share_changes(load_study(spark, data_dir))


def country_answer_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's answer shares with those of the rest of the world."""
    return contrast_countries(load_study(spark, data_dir))


def top_answers_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top nine answers and a remainder row per job title, question and wave."""
    return rank_answers_by_title(load_study(spark, data_dir))

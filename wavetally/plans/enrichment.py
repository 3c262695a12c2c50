"""Enrich respondents with country economic data and salary plausibility flags."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from wavetally.economy import EconomicData
from wavetally.functions.classify import salary_group, salary_reason
from wavetally.functions.labels import duration_midpoint, range_midpoint
from wavetally.operators.frames import project, summarize
from wavetally.operators.joins import as_dimension
from wavetally.parallel import run_in_parallel
from wavetally.plans.countries import BANDING_GDP, build_country_table
from wavetally.plans.profiles import language_count
from wavetally.plans.scales import rank_experience, rank_salaries
from wavetally.settings import SalaryLimits
from wavetally.sources.tables import load_study_and_economy
from wavetally.study import Field, HarmonizedForm, Study

PAY_QUESTIONS = ("country", "salary", "coding_exp_years")
ECONOMY_COLUMNS = ("area", BANDING_GDP, "gdp_group", "annual_salary")
DERIVED_COLUMNS = (
    "job_title_group",
    "salary_group",
    "lang_count",
    "salary_mean",
    "salary_rank",
    "coding_exp_years_mean",
    "exp_rank",
    *ECONOMY_COLUMNS,
)


def build_country_dimension(study: Study, economy: EconomicData) -> DataFrame:
    """Build a dimension table of economic indicators for the respondents' countries."""
    countries = build_country_table(study.sheet("country"), economy)
    return as_dimension(countries.select("country", *ECONOMY_COLUMNS))


def flag_salaries(
    df: DataFrame, countries: DataFrame, limits: SalaryLimits
) -> DataFrame:
    """Flag implausible salaries in a batch or streaming DataFrame with ``PAY_QUESTIONS`` columns.

    Adds numeric salary and experience, the ``countries`` dimension columns, ``reason`` and
    ``salary_group``.
    """
    with_midpoints = project(
        df,
        "*",
        salary_mean=range_midpoint("salary"),
        coding_exp_years_mean=duration_midpoint("coding_exp_years"),
    )
    return project(
        with_midpoints.join(countries, "country", "left"),
        "*",
        reason=salary_reason(
            "salary_mean", "annual_salary", "coding_exp_years_mean", limits
        ),
        salary_group=salary_group("reason"),
    )


def flag_respondents(
    study: Study,
    economy: EconomicData,
    *questions: str,
    numbered: bool = False,
    **fields: Field,
) -> DataFrame:
    """Apply ``flag_salaries`` to ``Study.respondents``."""
    respondents, countries = run_in_parallel(
        study.spark,
        lambda: study.respondents(
            *questions, *PAY_QUESTIONS, numbered=numbered, **fields
        ),
        lambda: build_country_dimension(study, economy),
    )
    return flag_salaries(respondents, countries, study.settings.salary_limits)


def enrich_profiles(
    study: Study, economy: EconomicData, numbered: bool = True
) -> DataFrame:
    """Return all profiles with the ``DERIVED_COLUMNS``, plus ``id`` if ``numbered`` is set."""
    questions = study.settings.profile_questions
    fields = {
        "job_title_group": HarmonizedForm.job_title_group,
        "lang_count": language_count,
    }
    labels = study.sheet("salary", "coding_exp_years")
    respondents, salary_ranks, exp_ranks = run_in_parallel(
        study.spark,
        lambda: flag_respondents(
            study, economy, *questions, numbered=numbered, **fields
        ),
        lambda: as_dimension(rank_salaries(labels).drop("salary_mean")),
        lambda: as_dimension(rank_experience(labels).drop("coding_exp_years_mean")),
    )
    ranked = respondents.join(salary_ranks, "salary", "left").join(
        exp_ranks, "coding_exp_years", "left"
    )
    keys = ["id", "surveyed_in"] if numbered else ["surveyed_in"]
    return project(ranked, *keys, *questions, *DERIVED_COLUMNS)


def measure_completeness(df: DataFrame, group_col: str) -> DataFrame:
    """Compute the non-null count and share of every other column, grouped by ``group_col``."""
    count_exprs = {name: f"count({name})" for name in df.columns if name != group_col}
    counts = summarize(df, [group_col], respondent_count="count(*)", **count_exprs)
    unpivoted = counts.unpivot(
        [group_col, "respondent_count"], None, "column_name", "filled_count"
    )
    return project(
        unpivoted,
        group_col,
        "column_name",
        "respondent_count",
        "filled_count",
        filled_share="filled_count / respondent_count",
    )


def sweep_salary_limits(
    flagged: DataFrame,
    limits: SalaryLimits,
    low_pcts: Sequence[int] = (80, 90, 100),
    high_pcts: Sequence[int] = (200, 250, 300),
) -> DataFrame:
    """Count respondents by wave and flag reason for each pair of lower and upper limits.

    Pre-aggregates respondents so that only distinct input combinations are reclassified.
    """
    input_cols = ("salary_mean", "annual_salary", "coding_exp_years_mean")
    grouped = summarize(
        flagged, ["surveyed_in", "salary_group", *input_cols], people="count(*)"
    )
    scenario_structs = ", ".join(
        f"struct({low} AS low_pct, {high} AS high_pct, "
        f"{salary_reason(*input_cols, replace(limits, low=low / 100, high=high / 100))} AS reason)"
        for low, high in product(low_pcts, high_pcts)
    )
    return summarize(
        project(grouped, "*", f"inline(array({scenario_structs}))"),
        ["low_pct", "high_pct", "surveyed_in"],
        no_salary_count="sum(if(reason = 'no_salary', people, 0))",
        too_low_count="sum(if(reason = 'too_low', people, 0))",
        too_high_count="sum(if(reason = 'too_high_for_junior', people, 0))",
        valid_count="sum(if(reason = 'valid', people, 0))",
        changed_count=f"sum(if({salary_group('reason')} != salary_group, people, 0))",
    )


def salary_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each salary is plausible for the respondent's country and experience."""
    flagged = flag_respondents(*load_study_and_economy(spark, data_dir), numbered=True)
    return flagged.select(
        "id", "surveyed_in", "salary_mean", "annual_salary", "reason", "salary_group"
    )


def enriched_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the analysis table: profiles with numeric scales, economic data and language count."""
    return enrich_profiles(*load_study_and_economy(spark, data_dir))


def profile_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the analysis table's column completeness for plausible and implausible salaries."""
    profiles = enrich_profiles(*load_study_and_economy(spark, data_dir), numbered=False)
    return measure_completeness(profiles.drop("surveyed_in"), "salary_group")


def salary_flag_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the salaries that remain plausible under looser and stricter limits."""
    study, economy = load_study_and_economy(spark, data_dir)
    return sweep_salary_limits(
        flag_respondents(study, economy), study.settings.salary_limits
    )

"""Ridge regressions of log salary on survey answers, trained on plausible salaries only."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wavetally.folders import join_path, save, scratch_folder, materialize
from wavetally.functions.classify import IS_PLAUSIBLE
from wavetally.functions.sql import literal, string_array
from wavetally.models.features import (
    IS_TRAIN,
    data_split,
    report_test_scores,
    with_token_digest,
)
from wavetally.operators.frames import project, summarize
from wavetally.operators.joins import as_dimension, materialize_summary
from wavetally.operators.quantiles import MEDIAN, describe, histogram
from wavetally.operators.ridge import fit_effects
from wavetally.plans.enrichment import flag_respondents
from wavetally.plans.profiles import language_count
from wavetally.plans.salaries import DEMOGRAPHIC_TRAITS, paid_cohort
from wavetally.plans.tools import tool_stack
from wavetally.sources.tables import load_study_and_economy

PREMIUM_TRAITS = ("surveyed_in", "country", "coding_exp_years", *DEMOGRAPHIC_TRAITS)


def build_salary_examples(
    flagged_respondents: DataFrame, predictors: Sequence[str]
) -> DataFrame:
    """Return each respondent's data split, log salary and one token per predictor, even if null."""
    token_exprs = [
        f"concat_ws('=', {literal(name)}, string({name}))" for name in predictors
    ]
    return project(
        flagged_respondents,
        "id",
        data_split=data_split(IS_PLAUSIBLE),
        log_salary=f"if({IS_PLAUSIBLE}, ln(1 + salary_mean), NULL)",
        tokens=string_array(token_exprs),
    )


def estimate_salaries(examples: DataFrame) -> DataFrame:
    """Add the model's prediction as ``log_estimate`` and the training median as ``baseline``."""
    train = examples.where(f"{IS_TRAIN} AND log_salary < double('inf')")
    bins = histogram(train, ["data_split"], "log_salary")
    mean_expr = "sum(value * frequency) / sum(frequency)"
    summary = describe(bins, ["data_split"], mean=mean_expr, median=MEDIAN).first()
    if summary is None:
        return project(examples, "*", log_estimate="0D", baseline="0D")
    effects = fit_effects(
        project(train, "tokens", y=f"log_salary - {literal(summary.mean)}")
    )

    hashed_examples = with_token_digest(examples)
    tokens = project(
        hashed_examples.select("digest", "tokens").distinct(),
        "digest",
        token="explode(tokens)",
    )
    total_effects = summarize(
        tokens.join(as_dimension(effects), "token"), ["digest"], effect="sum(effect)"
    )
    return project(
        hashed_examples.join(
            as_dimension(materialize_summary(total_effects)), "digest", "left"
        ),
        *examples.columns,
        log_estimate=f"{literal(summary.mean)} + coalesce(effect, 0)",
        baseline=literal(summary.median),
    )


def estimate_pay_factors(
    cohort: DataFrame, traits: Sequence[str] = PREMIUM_TRAITS
) -> DataFrame:
    """Estimate the salary multiplier for each trait value and each tool in ``stack``."""
    tokens_expr = string_array([f"{literal(f'{name}=')} || {name}" for name in traits])
    examples = project(
        cohort, tokens=f"array_compact({tokens_expr}) || stack", y="ln(1 + salary_mean)"
    )
    with scratch_folder(cohort.sparkSession, "premiums") as scratch_dir:
        examples = save(examples, join_path(scratch_dir, "rows"))
        mean = project(examples, "coalesce(avg(y), 0D)").first()[0]
        effects = fit_effects(project(examples, "tokens", y=f"y - {literal(mean)}"))
    return project(
        effects,
        trait="substring_index(token, '=', 1)",
        trait_value="substring(token, length(trait) + 2)",
        respondent_count="holders",
        pay_factor="exp(effect)",
    )


def salary_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pay premiums by tool, job title, country and background, all else being equal."""
    study, economy = load_study_and_economy(spark, data_dir)
    return estimate_pay_factors(
        paid_cohort(study, economy, *DEMOGRAPHIC_TRAITS, stack=tool_stack)
    )


def salary_estimates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate log salary for every respondent, even if their salary is missing or implausible.

    Writes the test MAE of the model and of the median baseline to ``salary_model_scores``.
    """
    study, economy = load_study_and_economy(spark, data_dir)
    questions = [name for name in study.settings.profile_questions if name != "salary"]
    flagged_respondents = flag_respondents(
        study, economy, *questions, numbered=True, lang_count=language_count
    )
    examples = build_salary_examples(
        flagged_respondents, ["surveyed_in", "lang_count", *questions]
    )
    with scratch_folder(spark, "salary-model") as scratch_dir:
        examples = save(examples, join_path(scratch_dir, "examples"))
        estimates = materialize(estimate_salaries(examples).drop("tokens"))
    report_test_scores(
        estimates,
        "salary_model_scores",
        output_dir,
        model_error="avg(abs(log_estimate - log_salary))",
        baseline_error="avg(abs(baseline - log_salary))",
    )
    return estimates.select("id", "data_split", "log_salary", "log_estimate")

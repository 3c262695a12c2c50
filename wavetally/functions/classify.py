"""Expressions for classifying respondents, salaries and countries."""

from collections.abc import Sequence

from wavetally.functions.sql import Sql, literal, is_in
from wavetally.settings import (
    HIGH_INCOME,
    IMPLAUSIBLE,
    IN_COHORT,
    INCOME_CEILINGS,
    OUTSIDE_COHORT,
    PLAUSIBLE,
    UNKNOWN_INCOME,
    SalaryLimits,
)

IS_COHORT: Sql = f"job_title_group = {literal(IN_COHORT)}"
IS_PLAUSIBLE: Sql = f"salary_group = {literal(PLAUSIBLE)}"


def cohort_label(job_title: Sql, cohort_titles: Sequence[str]) -> Sql:
    """Label a job title as inside or outside the data cohort. Null titles are outside."""
    is_member = is_in(job_title, cohort_titles)
    return f"if({is_member}, {literal(IN_COHORT)}, {literal(OUTSIDE_COHORT)})"


def income_band(gdp_per_capita: Sql) -> Sql:
    """Map GDP per capita to an income band; unknown if null or equal to the top threshold."""
    lower_bands = " ".join(
        f"WHEN {gdp_per_capita} < {upper_bound} THEN {literal(band)}"
        for band, upper_bound in INCOME_CEILINGS.items()
    )
    return f"""CASE {lower_bands}
        WHEN {gdp_per_capita} > {max(INCOME_CEILINGS.values())} THEN {literal(HIGH_INCOME)}
        ELSE {literal(UNKNOWN_INCOME)} END"""


def salary_reason(
    salary: Sql, minimum_wage: Sql, experience_years: Sql, limits: SalaryLimits
) -> Sql:
    """Return the reason an annual salary is implausible, or ``valid``.

    Null experience counts as zero. If the minimum wage is null, any non-null salary is valid.
    """
    return f"""CASE WHEN {salary} IS NULL THEN 'no_salary'
        WHEN {salary} < {literal(limits.low)} * {minimum_wage} THEN 'too_low'
        WHEN {salary} > {literal(limits.high)} * {minimum_wage}
            AND coalesce({experience_years}, 0) < {literal(limits.junior_years)} THEN 'too_high_for_junior'
        ELSE 'valid' END"""


def salary_group(reason: Sql) -> Sql:
    """Map the result of ``salary_reason`` to plausible or implausible."""
    return f"if({reason} = 'valid', {literal(PLAUSIBLE)}, {literal(IMPLAUSIBLE)})"


def contains_all(answers: Sql, options: Sequence[str]) -> Sql:
    """Return 1 if an array of answers contains all the options, otherwise 0."""
    condition = " AND ".join(
        f"array_contains({answers}, {literal(option)})" for option in options
    )
    return f"if({condition}, 1, 0)"

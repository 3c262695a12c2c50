"""Survey configuration and output labels used by the jobs."""

from dataclasses import dataclass

# Labels of the job_title_group and salary_group columns.
IN_COHORT = "Data-related"
OUTSIDE_COHORT = "Exclude"
PLAUSIBLE = "correct_info"
IMPLAUSIBLE = "wrong_info"

# Income bands, and the exclusive upper bounds of the lower three (GDP per capita in USD).
LOW_INCOME = "低收入"
LOWER_MIDDLE_INCOME = "中低收入"
UPPER_MIDDLE_INCOME = "中高收入"
HIGH_INCOME = "高收入"
UNKNOWN_INCOME = "Unknown"
INCOME_CEILINGS = {
    LOW_INCOME: 10_000,
    LOWER_MIDDLE_INCOME: 25_000,
    UPPER_MIDDLE_INCOME: 50_000,
}

# Cell values treated as missing answers: the default NA values of pandas' CSV reader.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Uppercased export headers for the survey completion time in seconds.
DURATION_CODES = (
    "ELAPSED",
    "DURATION",
    "TIME FROM START TO FINISH (SECONDS)",
    "DURATION (IN SECONDS)",
)

# Job titles that make up the data cohort.
COHORT_TITLES = (
    "Business Analyst",
    "DBA/Database Engineer",
    "Data Administrator",
    "Data Analyst",
    "Data Architect",
    "Data Engineer",
    "Data Scientist",
    "Software Engineer",
)

# Canonical single-choice questions, one column each in a respondent's profile.
PROFILE_QUESTIONS = (
    "age",
    "gender",
    "country",
    "education",
    "salary",
    "job_title",
    "company_size",
    "ds_team_size",
    "company_uses_ml",
    "coding_exp_years",
    "ml_exp",
    "tup_usage_count",
    "industry",
)

# Canonical multi-select questions, one list column each in the aligned wide table.
LIST_QUESTIONS = (
    "job_role",
    "prog_lang",
    "ide_tool",
    "visualization",
    "ml_framework",
    "ml_algo",
    "cv_tech",
    "nlp_tech",
    "fav_ds_media",
    "ds_course",
    "first_started_helpful",
)

# Multi-select questions whose answers make up a respondent's tool stack.
TOOL_QUESTIONS = ("prog_lang", "ide_tool", "visualization", "ml_framework")


@dataclass(frozen=True)
class AnswerPromotion:
    """A mapping from an answer to a wave-specific question to a canonical question and answer."""

    year: int
    question: str
    answer: str
    to_question: str
    to_answer: str


@dataclass(frozen=True)
class SalaryLimits:
    """Bounds for plausible salaries, as multiples of the country's annual minimum wage.

    The upper bound applies only to respondents with fewer than ``junior_years`` of experience.
    """

    low: float = 0.9
    high: float = 2.5
    junior_years: float = 3.0


# 2022 asked "are you a student?" where earlier waves offered Student as a job title.
STUDENT_PROMOTION = AnswerPromotion(2022, "Q5", "Yes", "job_title", "Student")


@dataclass(frozen=True)
class Settings:
    """Configuration for one survey. Override fields with ``dataclasses.replace``."""

    years: tuple[int, ...] = (2020, 2021, 2022)
    missing_tokens: tuple[str, ...] = MISSING_TOKENS
    duration_codes: tuple[str, ...] = DURATION_CODES
    promotions: tuple[AnswerPromotion, ...] = (STUDENT_PROMOTION,)
    cohort_titles: tuple[str, ...] = COHORT_TITLES
    profile_questions: tuple[str, ...] = PROFILE_QUESTIONS
    list_questions: tuple[str, ...] = LIST_QUESTIONS
    tool_questions: tuple[str, ...] = TOOL_QUESTIONS
    salary_limits: SalaryLimits = SalaryLimits()


DEFAULT_SETTINGS = Settings()

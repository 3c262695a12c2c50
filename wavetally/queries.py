"""All queries in one place. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from wavetally.marts.basic import segment_mart_build
from wavetally.marts.trends import segment_trend_report, trend_report
from wavetally.models.clusters import tool_stack_clusters
from wavetally.models.next_tools import next_tool_suggestions
from wavetally.models.salary import salary_estimates, salary_premiums
from wavetally.models.titles import job_title_classifier
from wavetally.plans.associations import profile_associations, profile_crosstabs
from wavetally.plans.breakdowns import (
    answer_share_change,
    answers_by_profile,
    country_answer_contrast,
    tools_by_task,
    top_answers_by_title,
)
from wavetally.plans.countries import (
    country_gdp,
    country_wages,
    gdp_by_country,
    unmatched_countries,
    wage_fill_in_order,
)
from wavetally.plans.enrichment import (
    enriched_respondents,
    profile_completeness,
    salary_flag_sensitivity,
    salary_flags,
)
from wavetally.plans.quality import (
    duplicate_submissions,
    missing_token_audit,
    question_response_rates,
)
from wavetally.plans.questions import (
    harmonized_questions,
    matching_questions,
    question_catalog,
    wave_headers,
)
from wavetally.plans.rule_audits import (
    answer_domains,
    crosswalk_validation,
    recode_audit,
    students_without_title,
)
from wavetally.plans.sketches import (
    approx_common_selections,
    approx_distinct_answers,
    approx_duration_quantiles,
)
from wavetally.plans.suggestions import harmonization_suggestions
from wavetally.plans.tools import frequent_tool_sets, tool_pair_lift
from wavetally.plans.uptake import planned_tool_uptake
from wavetally.plans.wages import local_wages, wage_conflicts, wage_currencies
from wavetally.plans.weighting import raking_weights, weighted_answer_shares
from wavetally.sources.blocks import large_export_ingest
from wavetally.sources.records import export_record_answers, export_record_validation

__all__ = [
    "answer_domains",
    "answer_share_change",
    "answers_by_profile",
    "approx_common_selections",
    "approx_distinct_answers",
    "approx_duration_quantiles",
    "country_answer_contrast",
    "country_gdp",
    "country_wages",
    "crosswalk_validation",
    "duplicate_submissions",
    "enriched_respondents",
    "export_record_answers",
    "export_record_validation",
    "frequent_tool_sets",
    "gdp_by_country",
    "harmonization_suggestions",
    "harmonized_questions",
    "job_title_classifier",
    "large_export_ingest",
    "local_wages",
    "matching_questions",
    "missing_token_audit",
    "next_tool_suggestions",
    "planned_tool_uptake",
    "profile_associations",
    "profile_completeness",
    "profile_crosstabs",
    "question_catalog",
    "question_response_rates",
    "raking_weights",
    "recode_audit",
    "salary_estimates",
    "salary_flag_sensitivity",
    "salary_flags",
    "salary_premiums",
    "segment_mart_build",
    "segment_trend_report",
    "students_without_title",
    "tool_pair_lift",
    "tool_stack_clusters",
    "tools_by_task",
    "top_answers_by_title",
    "trend_report",
    "unmatched_countries",
    "wage_conflicts",
    "wage_currencies",
    "wage_fill_in_order",
    "wave_headers",
    "weighted_answer_shares",
]

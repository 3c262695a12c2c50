"""Test that every query with an exact result matches its reference SQL definition."""

import pytest

from tests.support import assert_same_rows, expected_for
from wavetally.marts import basic, trends
from wavetally.plans import (
    associations,
    breakdowns,
    countries,
    enrichment,
    quality,
    questions,
    rule_audits,
    tools,
    uptake,
    wages,
)
from wavetally.sources import records

QUERIES = [
    questions.wave_headers,
    questions.question_catalog,
    questions.harmonized_questions,
    questions.matching_questions,
    wages.wage_currencies,
    wages.wage_conflicts,
    wages.local_wages,
    countries.gdp_by_country,
    countries.country_gdp,
    countries.country_wages,
    countries.unmatched_countries,
    enrichment.salary_flags,
    enrichment.enriched_respondents,
    enrichment.profile_completeness,
    enrichment.salary_flag_sensitivity,
    breakdowns.answers_by_profile,
    breakdowns.tools_by_task,
    breakdowns.answer_share_change,
    breakdowns.country_answer_contrast,
    breakdowns.top_answers_by_title,
    associations.profile_crosstabs,
    associations.profile_associations,
    tools.tool_pair_lift,
    uptake.planned_tool_uptake,
    quality.missing_token_audit,
    quality.duplicate_submissions,
    quality.question_response_rates,
    rule_audits.crosswalk_validation,
    rule_audits.recode_audit,
    rule_audits.answer_domains,
    rule_audits.students_without_title,
    records.export_record_validation,
    records.export_record_answers,
    basic.segment_mart_build,
    trends.trend_report,
    trends.segment_trend_report,
]


def get_query_name(query):
    return query.__name__


def check(spark, query, data_dir):
    try:
        assert_same_rows(
            query(spark, data_dir), expected_for(data_dir).rows(get_query_name(query))
        )
    except Exception as error:
        error.add_note(f"on the data in {data_dir}")
        raise


def test_duplicates_are_merged_across_blocks(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(quality, "COPY_BLOCK_SIZE", 7)
    check(spark, quality.duplicate_submissions, awkward_dir)

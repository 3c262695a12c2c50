"""Test scalar expressions against hand-computed expected values."""

import numpy as np
import pytest

from tests.awkward_data import EDGE_CASE_TEXTS
from wavetally.functions import cells, classify, labels, sql
from wavetally.operators.frames import create_literal_table
from wavetally.settings import COHORT_TITLES, MISSING_TOKENS, SalaryLimits
from wavetally.waves import question_code, question_type


def evaluate(spark, expression, inputs, data_type="string"):
    """Map each input to the value of an expression over the column ``x``."""
    df = create_literal_table(spark, [(value,) for value in inputs], x=data_type)
    return dict(df.selectExpr("x", expression).collect())


def test_range_midpoint(spark):
    cases = {
        "0-999": 499.5,
        "300,000-499,999": 399_999.5,
        " 10 - 20 ": 15.0,
        "1,000,000": 1_000_000.0,
        "7,000": 503_500.0,
    } | dict.fromkeys(
        ["$0-999", "28,000-", "-5", "1-2-3", "1–2", "1.5", "5\n", "", None]
    )
    assert evaluate(spark, labels.range_midpoint("x"), cases) == cases


def test_duration_midpoint(spark):
    cases = {
        "I have never written code": 0.0,
        "< 1 years": 1.0,
        "1-3 years": 2.0,
        "5 - 10 years": 7.5,
        "20+ years": 20.0,
    } | dict.fromkeys(["2.5 yrs", "on-and-off", "3-", None])
    assert evaluate(spark, labels.duration_midpoint("x"), cases) == cases


def test_extract_currency_code(spark):
    cases = {
        "Euro (EUR)": "EUR",
        "Rate (manufacturing) Rupee (INR) monthly (net)": "INR",
        "(ab": "ab",
        "no code": None,
        "glued(EUR)": None,
        None: None,
    }
    assert evaluate(spark, labels.extract_currency_code("x"), cases) == cases


def test_truncate_label_counts_code_points(spark):
    emoji = "\N{GRINNING FACE}"
    cases = {
        "Data Analyst": "Data Analyst",
        "Data Engineer": "Data Engin...",
        emoji * 12: emoji * 12,
        emoji * 13: emoji * 10 + "...",
    }
    assert evaluate(spark, labels.truncate_label("x"), cases) == cases


def test_normalize_label_preserves_non_ascii_letters(spark):
    cases = {" Master’s\tDegree\r\n": "master'sdegree", "ÉCOLE": "École"}
    assert evaluate(spark, labels.normalize_label("x"), cases) == cases


def test_income_band_boundaries(spark):
    cases = {
        9_999.0: "低收入",
        10_000.0: "中低收入",
        25_000.0: "中高收入",
        50_000.0: "Unknown",
        50_001.0: "高收入",
        None: "Unknown",
    }
    assert evaluate(spark, classify.income_band("x"), cases, "double") == cases


def test_cohort_label_requires_exact_title_match(spark):
    cases = {
        "Data Analyst": "Data-related",
        "Data Analyst ": "Exclude",
        None: "Exclude",
    }
    assert evaluate(spark, classify.cohort_label("x", COHORT_TITLES), cases) == cases


def test_salary_is_flagged_only_strictly_outside_limits(spark):
    cases = [
        (None, 10_000, 4, "no_salary"),
        (8_999, 10_000, 4, "too_low"),
        (9_000, 10_000, 4, "valid"),
        (25_000, 10_000, 2, "valid"),
        (25_001, 10_000, 2, "too_high_for_junior"),
        (25_001, 10_000, None, "too_high_for_junior"),
        (25_001, 10_000, 3, "valid"),
        (1, None, 0, "valid"),
    ]
    df = create_literal_table(
        spark, cases, pay="double", wage="double", years="double", want="string"
    )
    reason_expr = classify.salary_reason("pay", "wage", "years", SalaryLimits())
    assert [row[0] for row in df.selectExpr(reason_expr).collect()] == [
        case[3] for case in cases
    ]


def test_missing_tokens_match_exactly(spark):
    cases = dict.fromkeys(MISSING_TOKENS, False) | dict.fromkeys(
        ["none", " ", "No / None"], True
    )
    assert evaluate(spark, cells.is_answer("x", MISSING_TOKENS), cases) == cases
    assert evaluate(spark, cells.is_answer("x", ()), ["None", None]) == {
        "None": True,
        None: None,
    }


def test_fingerprint_normalizes_missing_values_and_preserves_cell_boundaries(spark):
    rows = [("a", None), ("a", "N/A"), (None, "a"), ("a,1:b", None), ("a", "b,")]
    df = create_literal_table(spark, rows, first="string", second="string")
    digest_expr = cells.row_fingerprint(["first", "second"], MISSING_TOKENS)
    digests = [row[0] for row in df.selectExpr(f"hex({digest_expr})").collect()]
    assert digests[0] == digests[1]
    assert len(set(digests)) == 4


def test_string_literals_round_trip(spark):
    array_expr = sql.string_array([sql.literal(text) for text in EDGE_CASE_TEXTS])
    row = (
        spark.range(1)
        .selectExpr(array_expr, sql.constant_array(EDGE_CASE_TEXTS))
        .first()
    )
    assert list(row) == [EDGE_CASE_TEXTS, EDGE_CASE_TEXTS]


def test_replacements_do_not_chain(spark):
    cases = {"a": "b", "b": "c", " a": " a", None: None}
    assert (
        evaluate(spark, sql.replace_values("x", {"a": "b", "b": "c"}), cases) == cases
    )


@pytest.mark.parametrize(
    "cuts", [[], [3], [1, 1, 4], [0, 2, 4, 6], [1, 2, 3, 5, 6, 7, 8, 9, 9]]
)
def test_bisect_counts_cut_points_at_or_below_value(spark, cuts):
    expected = {value: sum(cut <= value for cut in cuts) for value in range(-1, 11)}
    assert (
        evaluate(spark, sql.bisect("x", cuts, "bigint"), expected, "bigint") == expected
    )


@pytest.mark.parametrize(
    ("header", "code", "kind"),
    [
        ("Q1", "Q1", "Single Choice"),
        ("Time on form (s)", "Time on form (s)", "Single Choice"),
        ("Q7_OTHER", "Q7", "Multiple selection"),
        ("Q12_1", "Q12", "Multiple selection"),
        ("Q35_B_Part_1", "Q35B", "Multiple selection"),
        ("Q35_B", "Q35B", "Multiple selection"),
        ("Q35_AB_Part_1", "Q35", "Multiple selection"),
        ("Q35__B", "Q35", "Multiple selection"),
    ],
)
def test_parses_question_code_and_type_from_header(header, code, kind):
    assert (question_code(header), question_type(header)) == (code, kind)

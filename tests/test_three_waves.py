"""Tests for cross-wave rules, using a synthetic survey with hand-computed expected results."""

import pytest

from tests.awkward_data import write_table
from tests.support import collect_sorted_tuples
from wavetally import queries
from wavetally.marts import basic
from wavetally.sources.schemas import SCHEMAS, build_crosswalk_schema
from wavetally.sources.tables import load_waves

ANALYST = "Data Analyst"

# Header, question texts, then respondent rows. IDs are 0-6, 7-12 and 13-16; ID 6 has no answers.
WAVES = {
    2020: [
        ("q1", "q5", "q9_a_part_1", "q9_b_part_1"),
        ("Age?", "Job?", "Use? - Slate", "Plan? - Slate"),
        ("a", ANALYST, "Slate", None),
        ("a", ANALYST, "Quill", "Slate"),
        ("b", ANALYST, None, "Zed"),
        ("c", ANALYST, None, "None"),
        ("d", ANALYST, None, None),
        ("z", "Student", None, None),
        (None, "N/A", None, None),
    ],
    2021: [
        ("q1", "q5", "q8", "q10_1"),
        ("Age?", "Job?", "Gender?", "Use? - Slate"),
        ("a ", ANALYST, "x", "Slate"),
        ("e", ANALYST, "x", "Slate"),
        ("f", ANALYST, "y", "Slate"),
        ("g", ANALYST, None, "Fresh"),
        ("h", ANALYST, None, None),
        ("i", ANALYST, None, None),
    ],
    2022: [
        ("q2", "q5", "q23"),
        ("Age?", "Student?", "Job?"),
        ("j", "No", ANALYST),
        ("k", "Yes", ANALYST),
        ("z", "Yes", None),
        ("z", "Yes", "Teacher"),
    ],
}

# Name, then codes for 2022, 2021 and 2020. Two entries map to Q8 in 2021; the first takes priority.
CROSSWALK = [
    ("age", "Q2", "Q1", "Q1"),
    ("job_title", "Q23", "Q5", "Q5"),
    ("gender", "-", "Q8", "-"),
    ("education", "-", "Q8", "-"),
]
RECODES = [("age", "a ", "a"), ("age", "z", "a ")]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("three-waves")
    for year, (header, *records) in WAVES.items():
        rows = [(10 * index, *record) for index, record in enumerate(records)]
        schema = {"file_pos": "bigint"} | dict.fromkeys(header, "string")
        write_table(base_dir, f"wave_{year}", rows[::-1], schema)
    entries = [
        (index, "profile", name, name, "S", None, None, *codes, None)
        for index, (name, *codes) in enumerate(CROSSWALK)
    ]
    write_table(
        base_dir,
        "question_crosswalk",
        entries[::-1],
        build_crosswalk_schema(list(WAVES)),
    )
    for name, schema in SCHEMAS.items():
        write_table(base_dir, name, RECODES if name == "answer_recodes" else [], schema)
    return str(base_dir)


def test_planned_tool_uptake_is_measured_in_next_wave(spark, data_dir):
    assert collect_sorted_tuples(queries.planned_tool_uptake(spark, data_dir)) == [
        (2020, "Q9A", "Quill", 1, 0, 0.5, 0.0, "Q10", 0.0),
        (2020, "Q9A", "Slate", 1, 1, 0.5, 0.5, "Q10", 0.75),
        (2020, "Q9A", "Zed", 0, 1, 0.0, 0.5, "Q10", 0.0),
    ]


def test_control_totals_after_upsert(spark, data_dir, tmp_path):
    mart = basic.upsert_waves(load_waves(spark, data_dir), str(tmp_path))
    assert collect_sorted_tuples(basic.compute_control_totals(mart.responses)) == [
        (2020, "Q1", 6, 6, 6),
        (2020, "Q5", 6, 6, 6),
        (2020, "Q9A", 2, 2, 2),
        (2020, "Q9B", 2, 2, 3),
        (2021, "Q1", 6, 6, 6),
        (2021, "Q10", 4, 4, 4),
        (2021, "Q5", 6, 6, 6),
        (2021, "Q8", 3, 3, 3),
        (2022, "Q2", 4, 4, 4),
        (2022, "Q23", 3, 3, 4),
        (2022, "Q5", 4, 4, 4),
    ]

"""End-to-end test on a small synthetic survey with hand-computed expected results."""

from dataclasses import replace

import pytest

from tests.support import collect_sorted_tuples
from wavetally.marts.basic import DEFAULT_SEGMENT, build_basic_mart
from wavetally.marts.trends import compute_trends
from wavetally.settings import DEFAULT_SETTINGS

SINGLE_WAVE_SETTINGS = replace(DEFAULT_SETTINGS, years=(2020,))

FILES = {
    "wave_2020": [
        "Time from Start to Finish (seconds),Q3,Q5,Q6,Q7_Part_1,Q7_Part_2,Q7_Part_3,Q9_Part_1,Q24",
        "Time,Home?,Job? - Choice,Years?,Code? - Python,Code? - SQL,Code? - None,IDE? - VS,Pay?",
        '510,Taiwan,Data Scientist,1-2 years,Python,SQL,, Visual Studio ,"20,000-24,999"',
        '300,"Iran, Islamic Republic of...",Student,,Python,,,,',
        "120,Viet Nam,Data Analyst,20+ years,,,None,,$0-999",
        "5,,,,,,,,",
    ],
    "question_crosswalk": [
        "分類,排序,欄位,col_eng,question_type,分析方向,question_description,2020,中文翻譯",
        "甲,1,Home,country,S,,,Q3,",
        "甲,2,Job,job_title,S,,,Q5,",
        "甲,3,Years,coding_exp_years,S,,,Q6,",
        "乙,4,Pay,salary,S,,,Q24,",
        "乙,5,Code,prog_lang,M,,,Q7,",
        "乙,6,IDE,ide_tool,M,,,Q9,",
    ],
    "country_areas": [
        "country,area,國家",
        "Taiwan,Asia,台灣",
        "Iran,Asia,",
        "Vietnam,Asia,越南",
    ],
    "geo_entities": [
        "country,name,latitude,longitude",
        "t,Taiwan,,",
        "i,Iran,,",
        "v,Vietnam,,",
    ],
    "gdp_points": [
        "country,time,gdp_pcap",
        "t,2023,60000",
        "i,2023,15000",
        "v,2023,12000",
    ],
    "wage_observations": [
        "ref_area.label,time,classif1.label,obs_value,note_indicator.label",
        '"Taiwan, China",2022,Currency: Local currency,30650,dollar (TWD)',
        "Viet Nam,2022,Currency: Local currency,4720000,dong (VND)",
    ],
}


@pytest.fixture
def input_dir(tmp_path):
    for name, lines in FILES.items():
        encoding = "big5" if name == "country_areas" else "utf-8"
        (tmp_path / f"{name}.csv").write_text("\n".join(lines), encoding=encoding)
    return str(tmp_path)


def test_basic_mart(spark, input_dir, tmp_path):
    mart = build_basic_mart(
        spark, input_dir, str(tmp_path / "all"), settings=SINGLE_WAVE_SETTINGS
    )
    assert (mart.questions.count(), mart.responses.count()) == (7, 18)
    languages_df = compute_trends(mart).where("topic = 'languages'")
    assert collect_sorted_tuples(
        languages_df.select("place", "response", "response_count")
    ) == [
        (1, "SQL", 1),
        (2, "Python", 2),
    ]

    segment_mart = build_basic_mart(
        spark, input_dir, str(tmp_path / "one"), DEFAULT_SEGMENT, SINGLE_WAVE_SETTINGS
    )
    assert collect_sorted_tuples(
        segment_mart.responses.groupBy("respondent_id").count()
    ) == [(1, 8)]

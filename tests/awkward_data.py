"""A small, fully synthetic survey dataset that covers edge cases."""

import random
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wavetally.sources.schemas import get_schema

NAN = float("nan")
YEARS = (2020, 2021, 2022)
ARROW_TYPES_BY_SPARK_TYPE = {
    "string": "string",
    "int": "int32",
    "bigint": "int64",
    "double": "float64",
}

# Synthetic text, deliberately malformed and adversarial, to test quoting and escaping.
EDGE_CASE_TEXTS = [
    " ",
    "  padded  ",
    'say "hi", twice',
    '"',
    '""',
    '"opens only',
    'ends in a quote"',
    ' "quoted after a space"',
    "back\\slash\\",
    '\\"',
    "line\nfeed",
    "carriage\rreturn",
    "both\r\nbreaks\r\n",
    "\n",
    "\r",
    "\ttab\t",
    "nul\0byte, quoted",
    "\0",
    "#comment",
    "it's ${spark.app.name}",
    "\N{ZERO WIDTH NO-BREAK SPACE}mark",
    "\N{LINE SEPARATOR}",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
    "\N{GRINNING FACE}" * 13,
    ",",
    "none",
    "other",
    'long, "long" ' * 1500,
]
NULL_TOKENS = ["", "None", "N/A", "nan", "#N/A N/A"]
COUNTRIES = [
    *["Taiwan"] * 4,
    *[
        "Republic of Alba",
        "Alba",
        "Bex",
        "Bex",
        "Cor",
        "Dun",
        "Eld",
        "Fal",
        "Gor",
        "Hap",
        "Ith",
    ],
    *["taiwan", "Taiwan ", "Other", "Côte d'Orl"],
]
TITLES = [
    *["Data Scientist", "Data Analyst", "Software Engineer"] * 3,
    *["Analyst (data)", "data scientist", "Student", "Teacher", "Zookeeper"],
]
SALARIES = [
    *[
        "$0-999",
        "4,000-6,000",
        "9,000-9,000",
        "12,000-15,999",
        "12000-15999",
        "25,000-25,000",
    ],
    *[
        " 30,000 - 39,999 ",
        "60,000-79,999",
        "> $600,000",
        "7,000",
        "$52,000-63,999",
        "28,000-",
    ],
    *["-5", "1-2-3", "35,000–41,999", "about 40k", "1 000", "5000\n", "1e5", "١٢"],
]
EXPERIENCE = [
    *["never", "< 1 yr", "1 yr", "about 1", "1-2 yrs", "1-3 yrs", "2-4 yrs", "3-6 yrs"],
    *["3 - 6 years", "18+ yrs", "1 0 yrs", "2.5 yrs", "on-and-off", "5-"],
]
DURATIONS = [
    "7",
    "60",
    "061",
    "612",
    "9000",
    "999999999999999999",
    "1" * 19,
    "-1",
    "6.0",
    "8\n",
]
LANGUAGES = ["Python", "SQL", "R", "python", " R ", "C++", "id", "None", "Other"]
EDITORS = [" Quill ", "Quill", "Slate", "it's \\ ${x}", "None"]
COURSES = [f"Course number {number}" for number in range(12)] + ["other"]

# Canonical single-choice questions: the possible answers and the column name in each wave.
SINGLE_CHOICE_QUESTIONS = {
    "age": (["18-21", "22-29", "30+"], "q1", "q2", "q1"),
    "gender": (["Man", "Woman", "Woman’s", "woman 's"], "q2", "q1", "q2"),
    "country": (COUNTRIES, "q3", "q3", "q4"),
    "education": (["Diploma", "Licence", "Papers", "Blank"], "q4", "q4", "q3"),
    "job_title": (TITLES, "q5", "q5", "q23"),
    "coding_exp_years": (EXPERIENCE, "q6", "q6", "q10"),
    "salary": (SALARIES, "q25", "q27", "q30"),
    "company_size": (["one level only"], "q21", "q23", "q26"),
    "industry": (EDGE_CASE_TEXTS[:-1], None, "q22", "q29"),
}

# Canonical multi-select questions: the options and the column prefix in each wave.
MULTI_CHOICE_QUESTIONS = {
    "prog_lang": (LANGUAGES, "q7_part", "q7_part", "q12"),
    "ide_tool": (EDITORS, "q8_part", "q10_part", "q14"),
    "visualization": (["Plots", "Maps"], "q14_part", "q14_part", "q15"),
    "ml_algo": (["Trees", "Nets"], "q17_part", None, "q18"),
    "job_role": (["Analyse", "Build", "Build"], "q23_part", "q24_part", "q28"),
    "ds_course": (COURSES, "q29_a_part", "q32_a_part", None),
    "first_started_helpful": (COURSES, None, None, "q35"),
    "ml_exp": (["Some", "A lot"], "q13_part", None, None),
}

RECODES = [
    ("country", "Republic of Alba", "Alba"),
    ("education", "Diploma", "Licence"),
    ("education", "Licence", "Papers"),
    ("education", "Blank", ""),
    ("job_title", "Analyst (data)", "Data Analyst"),
    ("job_title", "Student", "Undergraduate"),
    ("salary", "$0-999", "0-999"),
    ("salary", "> $600,000", "1,000,000"),
    ("coding_exp_years", "1-2 yrs", "1-3 yrs"),
    ("ide_tool", " Quill ", "Quill"),
    ("ide_tool", "it's \\ ${x}", "None"),
    ("ide_tool", "None", "never fires"),
    ("ide_tool", "Slate", "Slate"),
    ("industry", "it's ${spark.app.name}", 'say "hi", twice'),
    ("Q5", "No", "Not a student"),
    ("no_such_question", "Python", "Snake"),
]
AREAS = [
    ("Taiwan", "Asia", "許功蓋"),
    ("Taiwan", "Asia", "許功蓋"),
    ("Alba", "Europe", None),
    ("Alba", "Europe", "利爾"),
    ("Alba", None, "卡"),
    ("Bex", "Europe", " 西 "),
    ("Cor", "Europe", "洛"),
    ("Dun", "europe", "達"),
    ("Eld", None, "亞"),
    ("Fal", "Africa", "法"),
    ("Gor", "Asia", "加"),
    ("Hap", "europe", "哈"),
    ("Ith", "Asia", "特"),
    ("Unnamed", "Asia", None),
    (None, None, None),
]
GDP_2023 = {
    "Taiwan, Isle": 60_000.0,
    "Alba": 50_001.0,
    "Bex": 70_000.0,
    "Cor": 80_000.0,
    "Dun": 55_000.0,
    "Eld": 90_000.0,
    "Fal": 50_000.0,
    "Gor": 25_000.0,
    "Hap": 52_000.0,
    "Ith": NAN,
    "Côte d'Orl": 10_000.0,
    None: 1.0,
}
LOCAL_CURRENCY_LABEL = "Currency: Local currency"
WAGES = [
    (
        "Isle of Taiwan",
        2022,
        LOCAL_CURRENCY_LABEL,
        1000.0,
        "Paid in: one trade (weaving) plask (QNM) (net)",
    ),
    (
        "Isle of Taiwan",
        2022,
        LOCAL_CURRENCY_LABEL,
        1000.0,
        "Paid in: one trade (weaving) plask (QNM) (net)",
    ),
    ("Isle of Taiwan", 2022, LOCAL_CURRENCY_LABEL, 900.0, "(QNM)"),
    ("Isle of Taiwan", 2023, LOCAL_CURRENCY_LABEL, NAN, "(QNM)"),
    ("Alba", 2022, LOCAL_CURRENCY_LABEL, 400.0, "crown (ZZZ)"),
    ("Alba", 2023, LOCAL_CURRENCY_LABEL, 4.0, "new crown  (AAA)"),
    ("Alba", 2022, LOCAL_CURRENCY_LABEL, 9.0, None),
    ("Bex", 2022, LOCAL_CURRENCY_LABEL, 2000.0, "no code"),
    ("Cor", 2025, LOCAL_CURRENCY_LABEL, 5.0, "()"),
    ("Dun", 2022, LOCAL_CURRENCY_LABEL, 7.0, "(NOR)"),
    ("Eld", 2022, LOCAL_CURRENCY_LABEL, 50.0, "(ZZZ)"),
    ("Fal", 2022, "Currency: Basket units", 3.0, "(ZZZ)"),
    ("Gor", 2021, LOCAL_CURRENCY_LABEL, 3.0, "(ZZZ)"),
    ("Côte d'Orl", 2022, LOCAL_CURRENCY_LABEL, 0.0, "(ZZZ)"),
    ("Unnamed", 2024, LOCAL_CURRENCY_LABEL, None, "(ZZZ)"),
]
CORRECTIONS = [
    ("gdp_name", "Taiwan, Isle", "Taiwan"),
    ("gdp_name", "Taiwan", "never chained"),
    ("wage_name", "Isle of Taiwan", "Taiwan"),
    ("currency", "Bex", "QNM"),
    ("currency", "Alba", "QNM"),
    ("currency", "Hap", "ZZZ"),
]
RATES = [
    (9, "QNM", 0.5),
    (1, "QNM", 99.0),
    (2, "ZZZ", 2.0),
    (3, "NOR", 1.0),
    (4, "NOR", NAN),
]


def write_table(
    folder: Path, name: str, rows: Sequence[Sequence], schema: Mapping[str, str]
):
    """Write rows to ``<name>.parquet``, split into row groups."""
    arrow_schema = pa.schema(
        {column: ARROW_TYPES_BY_SPARK_TYPE[dtype] for column, dtype in schema.items()}
    )
    table = pa.Table.from_pylist([dict(zip(schema, row)) for row in rows], arrow_schema)
    pq.write_table(table, folder / f"{name}.parquet", row_group_size=64)


def _build_column_specs(year: int) -> dict[str, tuple[str | None, list[str], float]]:
    """Map each column of a wave to its header text, possible answers and fill rate."""
    wave_index = YEARS.index(year)
    columns = {"duration" if year == 2022 else "elapsed": ("Seconds", DURATIONS, 0.95)}
    for question, (options, *names) in SINGLE_CHOICE_QUESTIONS.items():
        if names[wave_index]:
            columns[names[wave_index]] = (
                f"Your {question}? - Selected Choice",
                options,
                0.9,
            )
    for question, (options, *prefixes) in MULTI_CHOICE_QUESTIONS.items():
        for number, option in enumerate(options if prefixes[wave_index] else [], 1):
            wording = (
                f"Any {question}?"
                if number == 2 and year == 2021
                else f"Which {question}?"
            )
            header = f"{wording} - Selected Choice - {option}"
            columns[f"{prefixes[wave_index]}_{number}"] = (header, [option], 0.4)
    if year == 2022:
        columns["q5"] = ("Enrolled?", ["Yes", "No", "No", "yes"], 0.9)
    else:
        columns["q29_b_other"] = (None, ["Other"], 0.2)
    columns["q100"] = ("Your job_title?", ["Teacher", "Pilot"], 0.1)
    columns["q40"] = ("Never answered", ["None"], 0.5)
    columns["q41"] = ('Anything else, "on or off topic"?', EDGE_CASE_TEXTS, 0.7)
    return columns


def _generate_wave(
    year: int, size: int, rng: random.Random
) -> tuple[list[list], dict[str, str]]:
    columns = _build_column_specs(year)

    def sample_answer(options: list[str], fill_rate: float) -> str | None:
        if rng.random() < 0.04:
            return rng.choice(NULL_TOKENS)
        return rng.choice(options) if rng.random() < fill_rate else None

    responses: list[list] = []
    for _ in range(size):
        response = [
            sample_answer(options, fill_rate)
            for _, options, fill_rate in columns.values()
        ]
        random_value = rng.random()
        if random_value < 0.08 and responses:
            response = [
                None if value in NULL_TOKENS else value
                for value in rng.choice(responses[:5])
            ]
        elif random_value < 0.25:
            cutoff = rng.choice([0, 1, 1, 4, 20])
            response[cutoff:] = [None] * (len(response) - cutoff)
        elif random_value < 0.28:
            response[:-1] = [None] * (len(response) - 1)
        responses.append(response)

    # File positions start negative and exceed the 32-bit range for the last few records.
    records = [[header for header, _, _ in columns.values()], *responses]
    rows = [
        [7 * index - 20 + (2**45 if index > 0.9 * size else 0), *record]
        for index, record in enumerate(records)
    ]
    rng.shuffle(rows)
    return rows, {"file_pos": "bigint"} | dict.fromkeys(columns, "string")


def _build_crosswalk() -> list[tuple]:
    def to_question_code(column: str | None) -> str:
        return column.removesuffix("_part").replace("_", "").upper() if column else "-"

    entries = [
        (name, "S", *map(to_question_code, names))
        for name, (_, *names) in SINGLE_CHOICE_QUESTIONS.items()
    ]
    entries += [
        (name, "S" if name == "ml_exp" else "M", *map(to_question_code, prefixes))
        for name, (_, *prefixes) in MULTI_CHOICE_QUESTIONS.items()
    ]
    entries += [
        ("old editors", "M", "Q8", "Q77", "-"),
        ("time", "S", "ELAPSED", "-", "-"),
    ]
    categories = ["profile", "tools / kits", "007"]
    rows = [
        (
            index,
            categories[index % 3],
            name.title(),
            name,
            question_type,
            None,
            "",
            *codes[::-1],
            "問",
        )
        for index, (name, question_type, *codes) in enumerate(entries)
    ]
    return rows[::-1]


def write_edge_case_study(
    folder: Path, sizes: Sequence[int] = (170, 220, 190), seed: int = 1
) -> str:
    """Write all input tables, with the given number of respondents in each wave."""
    rng = random.Random(seed)
    for year, size in zip(YEARS, sizes):
        write_table(folder, f"wave_{year}", *_generate_wave(year, size, rng))

    entities = [
        (f"g{index:02}", name, 0.5, None) for index, name in enumerate(GDP_2023)
    ]
    gdp_points = [(code, 2023, GDP_2023[name]) for code, name, _, _ in entities]
    entities += [("zz", "Alba", -0.0, NAN), ("aa", "Bex", 0.0, 1e-9)]
    gdp_points += [
        ("zz", 2023, 1.0),
        ("aa", 1999, 1.0),
        ("g01", 2022, None),
        ("lost", 2022, 5.0),
    ]

    # Synthetic raw export in which most records are deliberately malformed.
    records = [
        '\N{ZERO WIDTH NO-BREAK SPACE}"Time, s",Q29_A_Part_1,Q7_b,Q7_AB',
        'broken "texts',
    ]
    records += [
        "".join(rng.choices('a,,""\\ \n', k=rng.randrange(9)))
        for _ in range(sum(sizes))
    ]
    records += (
        ['None,"NA",,', '"' + 'long, ""long"" ' * 1500 + '",b'] if any(sizes) else []
    )
    lookups = {
        "question_crosswalk": _build_crosswalk(),
        "answer_recodes": RECODES,
        "country_areas": AREAS,
        "country_fixes": CORRECTIONS,
        "usd_rates": RATES,
        "geo_entities": entities,
        "gdp_points": gdp_points,
        "wage_observations": WAGES,
        "export_records": [(index**3, text) for index, text in enumerate(records)][
            ::-1
        ],
    }
    for name, rows in lookups.items():
        write_table(folder, name, rows, get_schema(name, YEARS))
    return str(folder)

"""The basic mart: ``questions`` and ``responses`` tables with raw question codes and answers."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavetally.folders import scratch_folder, new_work_folder
from wavetally.marts.store import TableStore
from wavetally.operators.frames import project, summarize
from wavetally.operators.numbering import count_ids
from wavetally.parallel import run_in_parallel
from wavetally.plans.answers import Segment, long_answers, segment_answers
from wavetally.plans.questions import list_questions
from wavetally.settings import DEFAULT_SETTINGS, Settings
from wavetally.sources.exports import ingest_exports
from wavetally.sources.tables import load_waves
from wavetally.waves import Waves

TABLES = ("questions", "responses")
VIEW = "aggregated_responses"
SEGMENT_PREFIX = "segment_"

# The country question's code in each wave, and the default country segment.
COUNTRY_QUESTION_CODES = {2020: "Q3", 2021: "Q3", 2022: "Q4"}
DEFAULT_SEGMENT = Segment("Taiwan", COUNTRY_QUESTION_CODES)


def aggregate_responses(questions: DataFrame, responses: DataFrame) -> DataFrame:
    """Count answers per wave, question description and response.

    Codes that share a description are merged under the smallest code, and a code with two
    descriptions is counted under each. Answers are pre-aggregated before the join with the
    questions table, which has at most one row per export column.
    """
    join_keys = ["surveyed_in", "question_index"]
    answers = responses.withColumnRenamed("responded_in", "surveyed_in")
    matched_answers = answers.join(F.broadcast(questions), join_keys, "left_semi")
    counts = summarize(matched_answers, [*join_keys, "response"], answers="count(*)")
    merged = summarize(
        counts.join(F.broadcast(questions), join_keys),
        ["surveyed_in", "question_description", "response"],
        question="min(struct(question_index, question_type))",
        response_count="sum(answers)",
    )
    return project(
        merged,
        "surveyed_in",
        "question.*",
        "question_description",
        "response",
        "response_count",
    )


@dataclass(frozen=True)
class BasicMart:
    """The stored tables of a basic mart, and its view of answer counts."""

    questions: DataFrame
    responses: DataFrame
    aggregated_responses: DataFrame


def open_basic_mart(
    spark: SparkSession, mart_dir: str, view_prefix: str = ""
) -> BasicMart:
    """Open a stored mart and create or replace temp views for its tables and answer counts.

    Use ``view_prefix`` to open multiple marts in one session.
    """
    store = TableStore(spark, mart_dir)
    relations = {name: store.read(name) for name in TABLES}
    relations[VIEW] = aggregate_responses(**relations)
    for name, relation in relations.items():
        relation.createOrReplaceTempView(view_prefix + name)
    return BasicMart(**relations)


def write_basic_mart(
    waves: Waves, mart_dir: str, segment: Segment | None = None
) -> BasicMart:
    """Write a mart for all respondents or one segment, overwriting any existing data.

    A segment mart's view names are prefixed with ``segment_``.
    """
    store = TableStore(waves.spark, mart_dir)
    store.start_build()

    def build_responses() -> DataFrame:
        return segment_answers(waves, segment) if segment else long_answers(waves)

    run_in_parallel(
        waves.spark,
        lambda: store.write_by_wave(
            "questions", list_questions(waves), "surveyed_in", waves.years
        ),
        lambda: store.write_by_wave(
            "responses", build_responses(), "responded_in", waves.years
        ),
    )
    return open_basic_mart(waves.spark, mart_dir, SEGMENT_PREFIX if segment else "")


def build_basic_mart(
    spark: SparkSession,
    input_dir: str,
    mart_dir: str,
    segment: Segment | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> BasicMart:
    """Build the mart from a directory with one ``wave_<year>.csv`` export per wave."""
    with scratch_folder(spark, "ingest") as scratch_dir:
        waves = ingest_exports(spark, input_dir, scratch_dir, settings)
        return write_basic_mart(waves, mart_dir, segment)


def upsert_waves(waves: Waves, mart_dir: str) -> BasicMart:
    """Upsert waves into a mart, replacing any existing data for their years.

    A failed upsert leaves the mart unchanged.
    """
    store = TableStore(waves.spark, mart_dir)
    years = waves.years
    questions = list_questions(waves)
    with store.transaction():
        run_in_parallel(
            waves.spark,
            lambda: store.replace_waves("questions", questions, "surveyed_in", years),
            lambda: store.replace_waves(
                "responses", long_answers(waves), "responded_in", years
            ),
        )
    return open_basic_mart(waves.spark, mart_dir)


def load_export(
    spark: SparkSession,
    input_dir: str,
    year: int,
    mart_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> BasicMart:
    """Upsert one wave into a mart from its ``wave_<year>.csv`` export."""
    with scratch_folder(spark, "ingest") as scratch_dir:
        waves = ingest_exports(
            spark, input_dir, scratch_dir, replace(settings, years=(year,))
        )
        return upsert_waves(waves, mart_dir)


def compute_control_totals(responses: DataFrame) -> DataFrame:
    """Return control totals per wave and question, to reconcile a mart with its source data."""
    totals = count_ids(responses, ["responded_in", "question_index"], "respondent_id")
    return totals.withColumnsRenamed(
        {
            "row_count": "answer_count",
            "id_count": "respondent_count",
            "last": "last_respondent_id",
        }
    )


def segment_mart_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    segment: Segment = DEFAULT_SEGMENT,
) -> DataFrame:
    """Build a basic mart for one country's respondents and return its ``responses`` table."""
    mart_dir = output_dir or new_work_folder(spark, "segment-mart")
    return write_basic_mart(load_waves(spark, data_dir), mart_dir, segment).responses

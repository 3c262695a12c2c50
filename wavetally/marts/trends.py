"""Yearly answer counts for selected topics, read from a basic mart."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavetally.folders import join_path, save, new_work_folder
from wavetally.marts.basic import (
    DEFAULT_SEGMENT,
    SEGMENT_PREFIX,
    TABLES,
    BasicMart,
    aggregate_responses,
    open_basic_mart,
    write_basic_mart,
)
from wavetally.marts.store import TableStore
from wavetally.operators.frames import create_literal_table
from wavetally.operators.ranking import with_group_row_number
from wavetally.plans.answers import Segment
from wavetally.sources.tables import load_waves

Topics = Mapping[str, Mapping[int, str]]

# The question code of each topic in each wave.
TOPICS: Topics = {
    "job_titles": {2020: "Q5", 2021: "Q5", 2022: "Q23"},
    "job_tasks": {2020: "Q23", 2021: "Q24", 2022: "Q28"},
    "languages": {2020: "Q7", 2021: "Q7", 2022: "Q12"},
    "databases": {2020: "Q29A", 2021: "Q32A", 2022: "Q35"},
    "visualization": {2020: "Q14", 2021: "Q14", 2022: "Q15"},
    "ml_algorithms": {2020: "Q17", 2021: "Q17", 2022: "Q18"},
}


def compute_trends(mart: BasicMart, topics: Topics = TOPICS) -> DataFrame:
    """Return the mart view's rows for each topic, ranked by ascending response count.

    A filter on question code cannot be pushed down through the view's aggregation, so the view is
    recomputed for only the question descriptions that match the topics' codes.
    """
    join_keys = ["surveyed_in", "question_index"]
    topic_rows = [
        (topic, *wave_code)
        for topic, codes in topics.items()
        for wave_code in codes.items()
    ]
    topic_codes = F.broadcast(
        create_literal_table(
            mart.questions.sparkSession,
            topic_rows,
            topic="string",
            surveyed_in="int",
            question_index="string",
        )
    )
    topic_questions = mart.questions.join(topic_codes, join_keys, "left_semi")
    related_questions = mart.questions.join(
        topic_questions, ["surveyed_in", "question_description"], "left_semi"
    )
    counts = aggregate_responses(related_questions, mart.responses).join(
        topic_codes, join_keys
    )
    group_cols = ["topic", "surveyed_in"]
    value_cols = ["question_type", "response", "response_count"]
    order_cols = ["response_count", "response", "question_type"]
    return with_group_row_number(
        counts.select(*group_cols, *value_cols), group_cols, order_cols
    ).select(*group_cols, "place", *value_cols)


def write_trends(
    mart: BasicMart, output_dir: str, topics: Topics = TOPICS
) -> DataFrame:
    """Write one ``trends/topic=<name>`` partition per topic, sorted by wave and rank.

    A large partition spans several files, whose names follow the sort order.
    """
    sorted_trends = compute_trends(mart, topics).orderBy(
        "topic", "surveyed_in", "place"
    )
    return save(sorted_trends, join_path(output_dir, "trends"), partition_by="topic")


def trend_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    mart_dir: str | None = None,
    segment: Segment | None = None,
) -> DataFrame:
    """Yearly counts of job titles, tasks, languages, databases, chart tools and model families.

    Reads the basic mart in ``mart_dir``, building it from ``data_dir`` first if it is missing.
    """
    mart_dir = mart_dir or new_work_folder(spark, "basic-mart")
    if TableStore(spark, mart_dir).is_complete(*TABLES):
        mart = open_basic_mart(spark, mart_dir, SEGMENT_PREFIX if segment else "")
    else:
        mart = write_basic_mart(load_waves(spark, data_dir), mart_dir, segment)
    return write_trends(mart, output_dir or new_work_folder(spark, "trends"))


def segment_trend_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    mart_dir: str | None = None,
    segment: Segment = DEFAULT_SEGMENT,
) -> DataFrame:
    """Run ``trend_report`` for one country, using that country's mart."""
    return trend_report(spark, data_dir, output_dir, mart_dir, segment)

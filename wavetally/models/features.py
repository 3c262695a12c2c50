"""Shared model helpers: the train/test split, input deduplication key and test metrics."""

import logging

from pyspark.sql import DataFrame

from wavetally.folders import join_path, save, new_work_folder
from wavetally.functions.sql import Sql
from wavetally.operators.frames import project

log = logging.getLogger(__name__)

HOLDOUT_MODULUS = 5
IS_TRAIN: Sql = "data_split = 'train'"
IS_TEST: Sql = "data_split = 'test'"


def data_split(is_labelled: Sql) -> Sql:
    """Hold out every fifth labelled respondent for testing."""
    return f"""CASE WHEN NOT ({is_labelled}) THEN 'unlabelled'
        WHEN id % {HOLDOUT_MODULUS} = 0 THEN 'test' ELSE 'train' END"""


def with_token_digest(df: DataFrame) -> DataFrame:
    """Hash ``tokens`` into ``digest``, so identical inputs are scored once and consistently."""
    return project(df, "*", digest="xxhash64(tokens)")


def report_test_scores(
    predictions: DataFrame, table_name: str, output_dir: str | None, **metrics: Sql
) -> None:
    """Compute metrics on the test set, log them and write them as a single-row table."""
    output_dir = output_dir or new_work_folder(predictions.sparkSession, "scores")
    summary = project(predictions.where(IS_TEST), test_rows="count(*)", **metrics)
    log.info(
        "%s: %s",
        table_name,
        save(summary, join_path(output_dir, table_name)).first().asDict(),
    )

"""A persisted answers table that supports recode rule updates without re-reading the source waves.

A recoded row stores its original label in ``recoded_from``. Rules are always applied to that
label, so they never chain, updates are idempotent, and removing a rule reverts its changes.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavetally.functions.sql import NULL_TEXT, Sql, is_in
from wavetally.marts.store import TableStore
from wavetally.operators.frames import get_distinct_values, project, summarize
from wavetally.plans.answers import clean_answers
from wavetally.rules import Recodes
from wavetally.study import Study

TABLE = "recodable_answers"

_ORIGINAL_LABEL: Sql = "coalesce(recoded_from, response)"


def write_recodable_answers(study: Study, store: TableStore) -> None:
    """Write the harmonized answers with no recode rules applied."""
    answers = clean_answers(replace(study, recodes=Recodes()))
    answers = project(answers, "*", recoded_from=NULL_TEXT)
    store.write_by_wave(TABLE, answers, "surveyed_in", study.waves.years)


def find_outdated_waves(store: TableStore, recodes: Recodes) -> list[int]:
    """Return the waves whose stored answers do not match the recode rules."""
    label = recodes.for_rows("question_index", _ORIGINAL_LABEL)
    outdated = get_distinct_values(
        store.read(TABLE).where(f"response != {label}"), "surveyed_in"
    )
    return sorted(row.surveyed_in for row in outdated.collect())


def apply_recodes(store: TableStore, recodes: Recodes) -> list[int]:
    """Apply the full rule set to the stored answers and return the rewritten waves.

    The update is atomic. If it is interrupted, ``find_outdated_waves`` still returns every one.
    """
    years = find_outdated_waves(store, recodes)
    if years:
        label = recodes.for_rows("question_index", _ORIGINAL_LABEL)
        updates = {
            "response": F.expr(label),
            "recoded_from": F.expr(f"nullif({_ORIGINAL_LABEL}, {label})"),
        }
        store.replace_waves(
            TABLE, store.read(TABLE).withColumns(updates), "surveyed_in", years
        )
    return years


def compute_recode_totals(store: TableStore, recodes: Recodes) -> DataFrame:
    """Count total and recoded answers for the questions that have a recode rule."""
    return summarize(
        store.read(TABLE).where(is_in("question_index", recodes.by_question)),
        ["surveyed_in", "question_index", "response"],
        answer_count="count(*)",
        changed_count="count(recoded_from)",
    )

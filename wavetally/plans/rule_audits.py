"""Validate the crosswalk, recode rules and student promotion against the response data."""

import logging
from collections.abc import Iterator
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavetally.folders import join_path, save, new_work_folder
from wavetally.functions.cells import has_any_answer
from wavetally.functions.labels import normalize_label
from wavetally.functions.sql import Sql, literal, over, string_array
from wavetally.operators.frames import create_literal_table, project, summarize
from wavetally.operators.joins import materialize_summary, with_group_totals
from wavetally.parallel import run_in_parallel
from wavetally.rules import NOT_ASKED, Crosswalk, Recodes
from wavetally.settings import STUDENT_PROMOTION, AnswerPromotion
from wavetally.sources.tables import load_crosswalk, load_study, load_waves
from wavetally.study import Study
from wavetally.waves import (
    MULTIPLE_SELECTION,
    SINGLE_CHOICE,
    Cell,
    Wave,
    Waves,
    question_type,
)

log = logging.getLogger(__name__)

ENTRY_TYPE_TO_COLUMN_TYPE = {"S": SINGLE_CHOICE, "M": MULTIPLE_SELECTION}


def _validate_entries(
    crosswalk: Crosswalk, wave: Wave
) -> Iterator[tuple[str, int, str, str]]:
    column_types: dict[str, set[str]] = {}
    for header, cell in zip(wave.headers, wave.cells, strict=True):
        column_types.setdefault(cell.question, set()).add(question_type(header))
    seen_codes = set()
    for entry in crosswalk.entries:
        code = entry.codes.get(wave.year, NOT_ASKED)
        if code == NOT_ASKED:
            status = "not_asked"
        elif code not in column_types:
            status = "unknown_code"
        elif code in seen_codes:
            status = "shadowed"
        elif column_types[code] != {ENTRY_TYPE_TO_COLUMN_TYPE.get(entry.question_type)}:
            status = "type_mismatch"
        else:
            status = "ok"
        seen_codes.add(code)
        yield entry.name, wave.year, code, status


def validate_crosswalk(waves: Waves, crosswalk: Crosswalk) -> DataFrame:
    """Validate each entry against each wave's columns and count the answers it maps."""

    def get_mapped_cells(wave: Wave) -> list[Cell]:
        names = crosswalk.names(wave.year)
        return [cell for cell in wave.cells if cell.question in names]

    keys = ["surveyed_in", "question_code"]
    answers = waves.melt(get_mapped_cells).withColumnRenamed(
        "question_index", "question_code"
    )
    counts_per_question = F.broadcast(summarize(answers, keys, answers="count(*)"))
    validation_results = create_literal_table(
        waves.spark,
        [result for wave in waves for result in _validate_entries(crosswalk, wave)],
        col_eng="string",
        surveyed_in="int",
        question_code="string",
        verdict="string",
    )
    return project(
        validation_results.join(counts_per_question, keys, "left"),
        *validation_results.columns,
        answer_count="if(verdict IN ('ok', 'type_mismatch'), coalesce(answers, 0), 0)",
    )


def audit_recodes(study: Study) -> DataFrame:
    """Count each rule's matches per wave, and the answers with its source label after recoding."""
    recodes = study.recodes
    raw = replace(study, recodes=Recodes()).answers(only=recodes.by_question)
    counts = summarize(
        raw, ["surveyed_in", "question_index", "response"], answers="count(*)"
    )
    recode_expr = recodes.for_rows("question_index", "response")
    labels = project(
        counts,
        "surveyed_in",
        "answers",
        "question_index AS question",
        f"stack(2, false, response, true, {recode_expr}) AS (is_final, raw_answer)",
    )
    agg_exprs = {
        f"hits_{year}": f"sum(answers) FILTER (WHERE surveyed_in = {year} AND NOT is_final)"
        for year in study.waves.years
    } | {"remaining": "sum(answers) FILTER (WHERE is_final)"}
    rules = create_literal_table(
        study.spark,
        [
            (name, *rule)
            for name, table in recodes.by_question.items()
            for rule in table.items()
        ],
        question="string",
        raw_answer="string",
        clean_answer="string",
    )
    keys = ["question", "raw_answer"]
    return rules.join(
        summarize(labels, keys, **agg_exprs).hint("merge"), keys, "left"
    ).fillna(0)


def list_domains(study: Study) -> DataFrame:
    """List cleaned answers per canonical question, with wave coverage and near-duplicate counts."""
    keys = ["question_index", "response"]
    answers = study.answers(only=study.crosswalk.questions)
    counts = materialize_summary(
        summarize(answers, [*keys, "surveyed_in"], answers="count(*)")
    )
    yearly_counts = with_group_totals(
        counts, ["question_index"], waves_asked="size(collect_set(surveyed_in))"
    )
    labels = summarize(
        yearly_counts,
        keys,
        answer_count="sum(answers)",
        waves="sort_array(collect_list(surveyed_in))",
        in_all_waves="count(*) = max(waves_asked)",
        folded=normalize_label("response"),
    )
    return project(
        labels, "*", twin_count=f"count(*) {over(['question_index', 'folded'])} - 1"
    )


def mark_promoted(
    waves: Waves, crosswalk: Crosswalk, promotion: AnswerPromotion
) -> DataFrame:
    """Flag each respondent in the wave that ``promotion`` applies to.

    ``is_promoted`` marks those who gave the promoted answer, and ``has_own_answer`` marks those
    who answered the target question directly.
    """
    target_entries = [
        entry for entry in crosswalk.entries if entry.name == promotion.to_question
    ]

    def is_promoted(wave: Wave) -> Sql:
        cells = string_array(wave.cells_by_code.get(promotion.question, []))
        return f"coalesce(array_contains({cells}, {literal(promotion.answer)}), false)"

    def has_own_answer(wave: Wave) -> Sql:
        codes = {entry.codes.get(wave.year) for entry in target_entries}
        cells = [cell.sql for cell in wave.cells if cell.question in codes]
        return has_any_answer(cells, waves.settings.missing_tokens)

    return waves.only(promotion.year).stack(
        is_promoted=is_promoted, has_own_answer=has_own_answer
    )


def crosswalk_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the validation status and mapped answer count of each crosswalk entry per wave."""
    return validate_crosswalk(
        load_waves(spark, data_dir), load_crosswalk(spark, data_dir)
    )


def recode_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each recode rule matches and whether its source label remains."""
    return audit_recodes(load_study(spark, data_dir))


def answer_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all cleaned answers, identifying near-duplicates and labels missing from some waves."""
    return list_domains(load_study(spark, data_dir))


def students_without_title(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return students with no job title, for whom "Student" does not overwrite an answer.

    Logs how many students did provide a title and writes the counts to ``student_titles``.
    """
    output_dir = output_dir or new_work_folder(spark, "students")
    waves = load_waves(spark, data_dir)
    flagged = mark_promoted(waves, load_crosswalk(spark, data_dir), STUDENT_PROMOTION)

    def report_overlap() -> None:
        counts = summarize(
            flagged.where("is_promoted"),
            [],
            students="count(*)",
            titled="count_if(has_own_answer)",
        )
        student_count, titled_count = save(
            counts, join_path(output_dir, "student_titles")
        ).first()
        log.info("%d of %d students also gave a job title", titled_count, student_count)

    numbered, _ = run_in_parallel(
        spark, lambda: waves.numbered(flagged), report_overlap
    )
    return numbered.where("is_promoted AND NOT has_own_answer").select(
        "id", "respondent_id"
    )

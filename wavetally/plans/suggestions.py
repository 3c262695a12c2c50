"""Suggest crosswalk entries and recode rules for a new wave.

New questions are matched to canonical ones by text and answer distribution. New labels are
matched to earlier ones by string similarity. Candidate pairs must share a token (token
blocking), and existing rules for the new wave are not used for matching.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from wavetally.errors import InputError
from wavetally.functions.labels import normalize_label
from wavetally.functions.sql import Sql, literal, map_lookup, over
from wavetally.operators.frames import project, summarize
from wavetally.operators.joins import (
    as_dimension,
    materialize_summary,
    with_group_totals,
)
from wavetally.operators.ranking import deduplicate_by_key
from wavetally.operators.reshape import explode_array
from wavetally.parallel import run_in_parallel
from wavetally.plans.questions import list_canonical_questions, list_questions
from wavetally.sources.tables import load_study
from wavetally.study import Study

MIN_QUESTION_SCORE = 0.5
MIN_LABEL_SCORE = 0.45

# Treat a label as a misspelling of an option still on the form only if that option is at least
# this many times as frequent. Otherwise they are distinct options, such as C and C++.
MISSPELLING_RATIO = 20

# Tokens shared by more than this many new labels are salted to avoid join skew.
LABELS_PER_SALT = 1_000


def _compute_label_shares(answers: DataFrame) -> DataFrame:
    counts = materialize_summary(
        summarize(answers, ["question_index", "response"], answers="count(*)")
    )
    return project(
        with_group_totals(counts, ["question_index"], total="sum(answers)"),
        "question_index",
        "response",
        folded=normalize_label("response"),
        share="answers / total",
    )


def _assign_uniform_weights(
    df: DataFrame, columns: Sequence[Sql], tokens: Sql
) -> DataFrame:
    tokenized = project(
        df,
        *columns,
        tokens=f"array_distinct({tokens})",
        weight="try_divide(1, size(tokens))",
    )
    return explode_array(tokenized, "tokens", "token", keep="token IS NOT NULL").drop(
        "slot"
    )


def _compute_similarity(
    new: DataFrame, known: DataFrame, on: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Score weighted token sets by their Bhattacharyya coefficient: 1 if equal, 0 if disjoint."""
    keys = [*on, "token"]
    salts = summarize(new, keys, salts=f"ceil(count(*) / {LABELS_PER_SALT})").where(
        "salts > 1"
    )
    salts = as_dimension(salts)
    salt_expr = f"pmod(xxhash64({', '.join(new.columns)}), coalesce(salts, 1))"
    new = project(new.join(salts, keys, "left"), *new.columns, salt=salt_expr)
    known = project(
        known.join(salts, keys, "left"),
        *known.drop("weight").columns,
        known_weight="weight",
        salt="explode(sequence(0L, coalesce(salts, 1) - 1))",
    )
    shared_tokens = new.join(known, [*keys, "salt"])
    return summarize(shared_tokens, by, score="sum(sqrt(weight * known_weight))")


def match_codes(
    new_questions: DataFrame,
    known_questions: DataFrame,
    new: DataFrame,
    known: DataFrame,
) -> DataFrame:
    """Match each new code to a canonical ``question``, keeping only mutual best matches."""

    def tokenize(questions: DataFrame, id_col: str) -> DataFrame:
        text_col = f"{id_col}_text"
        texts = project(
            questions,
            f"question_index AS {id_col}",
            f"question_description AS {text_col}",
        )
        words_expr = rf"regexp_extract_all(lower({text_col}), r'[\p{{L}}\p{{N}}]+', 0)"
        return _assign_uniform_weights(texts.distinct(), [id_col, text_col], words_expr)

    def sum_shares(labels: DataFrame, id_col: str) -> DataFrame:
        tokens = project(labels, f"question_index AS {id_col}", "share", token="folded")
        return summarize(tokens, [id_col, "token"], weight="sum(share)")

    keys = ["code", "question"]
    text_scores = _compute_similarity(
        tokenize(new_questions, "code"),
        tokenize(known_questions, "question"),
        on=[],
        by=[*keys, "code_text", "question_text"],
    )
    answer_scores = _compute_similarity(
        sum_shares(new, "code"), sum_shares(known, "question"), [], keys
    )
    scores = summarize(text_scores, keys, score="max(score)").unionByName(answer_scores)
    ranked = project(
        summarize(scores, keys, score="bround(sum(score) / 2, 6)"),
        "*",
        for_code=f"row_number() {over(['code'], 'score DESC, question')}",
        for_question=f"row_number() {over(['question'], 'score DESC, code')}",
    )
    match_filter = (
        f"for_code = 1 AND for_question = 1 AND score >= {literal(MIN_QUESTION_SCORE)}"
    )
    return ranked.where(match_filter).select(*keys, "score")


def match_labels(matches: DataFrame, new: DataFrame, known: DataFrame) -> DataFrame:
    """Map the labels of each matched question to their equivalents in earlier waves.

    A label maps to the most frequent earlier label that differs only in case, spacing or
    apostrophes. Remaining labels, however rare, are fuzzy-matched to the most similar earlier
    label that is either absent from the new wave or much more frequent in it.
    """
    keys = ["question", "folded"]
    codes = as_dimension(project(matches, "question", question_index="code"))
    labels = new.join(codes, "question_index")
    targets = deduplicate_by_key(
        project(
            known, "folded", "share", question="question_index", proposal="response"
        ),
        keys,
        "share DESC, proposal",
    )
    exact_matches = project(
        labels.join(targets, keys), "question", "response", "proposal", score="1D"
    )

    def extract_trigrams(df: DataFrame, *columns: str) -> DataFrame:
        trigrams = "regexp_extract_all(folded, '(?=(...))', 1)"
        return _assign_uniform_weights(
            materialize_summary(df), ["question", *columns], trigrams
        )

    current_shares = summarize(labels, keys, share_now="sum(share)")
    fuzzy_matches = _compute_similarity(
        extract_trigrams(labels.join(targets, keys, "left_anti"), "response", "share"),
        extract_trigrams(
            targets.join(current_shares, keys, "left"), "proposal", "share_now"
        ),
        on=["question"],
        by=["question", "response", "share", "proposal", "share_now"],
    ).where(f"share_now IS NULL OR share_now >= {MISSPELLING_RATIO} * share")
    candidates = exact_matches.union(fuzzy_matches.select(exact_matches.columns))
    scored = project(
        candidates, "question", "response", "proposal", score="bround(score, 6)"
    )
    best_matches = deduplicate_by_key(
        scored, ["question", "response"], "score DESC, proposal"
    )
    return best_matches.where(
        f"response != proposal AND score >= {literal(MIN_LABEL_SCORE)}"
    )


def suggest_rules(study: Study, year: int) -> DataFrame:
    """Suggest harmonization rules for a wave based on earlier waves.

    A ``crosswalk`` row maps the code in ``source`` to a canonical question, and a ``recode``
    row maps a raw answer to a cleaned one. ``status`` compares the proposal with the study's
    rules: ``new``, ``listed`` or ``conflict``.
    """
    wave = study.waves.only(year)
    earlier = replace(
        study.waves, members=[other for other in study.waves if other.year < year]
    )
    if not (wave.members and earlier.members):
        raise InputError(f"proposing rules takes the wave of {year} and an earlier one")
    question_names = study.crosswalk.questions
    canonical = list_canonical_questions(earlier, study.crosswalk)
    new_questions, known_questions, new, known = run_in_parallel(
        study.spark,
        lambda: materialize_summary(list_questions(wave)),
        lambda: materialize_summary(
            canonical.where(canonical.question_index.isin(question_names))
        ),
        lambda: _compute_label_shares(wave.melt()),
        lambda: _compute_label_shares(
            replace(study, waves=earlier).answers(only=question_names)
        ),
    )
    matches = materialize_summary(
        match_codes(new_questions, known_questions, new, known)
    )
    crosswalk_entries = project(
        matches,
        "question",
        "score",
        kind="'crosswalk'",
        source="code",
        proposal="question",
        present=map_lookup("code", study.crosswalk.names(year)),
    )
    recodes = project(
        match_labels(matches, new, known),
        "question",
        "score",
        "proposal",
        kind="'recode'",
        source="response",
        present=f"nullif({study.recodes.for_rows('question', 'response')}, response)",
    )
    return project(
        crosswalk_entries.unionByName(recodes),
        "kind",
        f"{year} AS surveyed_in",
        "question",
        "source",
        "proposal",
        "score",
        status="""CASE WHEN present IS NULL THEN 'new'
            WHEN present = proposal THEN 'listed' ELSE 'conflict' END""",
    )


def harmonization_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return suggested crosswalk entries and recode rules for the latest wave, with scores."""
    study = load_study(spark, data_dir)
    return suggest_rules(study, study.waves.years[-1])

"""Incrementally load a wave into a harmonized mart, without needing earlier waves' exports."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wavetally.economy import EconomicData
from wavetally.errors import IncompleteTableError, InputError
from wavetally.folders import join_path, save, scratch_folder
from wavetally.marts.harmonized import (
    PEOPLE_TABLES,
    TABLES,
    inputs_from_files,
    placed_profiles,
    rules_digest,
    wave_facts,
    write_people_tables,
)
from wavetally.marts.store import TableStore
from wavetally.operators.frames import project
from wavetally.operators.joins import join_respondents
from wavetally.parallel import run_in_parallel
from wavetally.plans.answers import clean_answers
from wavetally.plans.profiles import build_profiles, languages
from wavetally.plans.questions import list_canonical_questions
from wavetally.rules import Rules
from wavetally.settings import DEFAULT_SETTINGS, Settings
from wavetally.study import Study

REVISED_COLUMNS = ("salary_rank", "annual_salary", "salary_group")


def _get_earlier_waves(store: TableStore, year: int) -> dict[int, dict]:
    if not store.is_complete(*TABLES):
        raise IncompleteTableError(f"{store.root} holds no complete harmonized mart")
    stored_waves = {
        int(wave_year): metadata for wave_year, metadata in store.facts["waves"].items()
    }
    if year < max(stored_waves):
        raise InputError(
            f"{year} precedes a stored wave, whose ids would change; rebuild the mart"
        )
    return {
        wave_year: metadata
        for wave_year, metadata in stored_waves.items()
        if wave_year < year
    }


def upsert_wave(study: Study, economy: EconomicData, store: TableStore) -> None:
    """Append a study's single wave to a mart, or replace it if it is the mart's latest wave.

    The result matches a full rebuild. Earlier answers and ids are preserved, while scales,
    countries and all salary flags are recomputed. The update is atomic for readers. Raises
    ``InputError`` if the rules would clean the earlier answers differently.
    """
    (year,) = study.waves.years
    earlier_waves = _get_earlier_waves(store, year)
    if any(
        metadata["rules"] != rules_digest(study, wave_year)
        for wave_year, metadata in earlier_waves.items()
    ):
        raise InputError(f"{store.root} was built with other rules; rebuild the mart")
    first_id = sum(metadata["size"] for metadata in earlier_waves.values())
    study = replace(study, waves=replace(study.waves, first_id=first_id))

    def union_with_history(table_name: str, new_df: DataFrame) -> DataFrame:
        return (
            store.read(table_name)
            .where(f"surveyed_in < {year}")
            .select(new_df.columns)
            .union(new_df)
        )

    def write_people(scratch_dir: str) -> None:
        new_profiles = save(
            build_profiles(study, languages=languages), join_path(scratch_dir, "people")
        )
        profiles = union_with_history("profiles", new_profiles.drop("languages"))
        skills = union_with_history(
            "skills", new_profiles.select("id", "surveyed_in", "languages")
        )
        write_people_tables(
            store, PEOPLE_TABLES, profiles, skills, economy, study.settings
        )

    questions = union_with_history(
        "questions", list_canonical_questions(study.waves, study.crosswalk)
    )
    with store.transaction(), scratch_folder(study.spark, "new-wave") as scratch_dir:
        run_in_parallel(
            study.spark,
            lambda: store.replace_waves(
                "answers", clean_answers(study), "surveyed_in", [year]
            ),
            partial(store.write, "crosswalk", study.crosswalk.table),
            partial(store.write, "questions", questions),
            partial(write_people, scratch_dir),
        )
        store.note(waves=store.facts["waves"] | wave_facts(study))


def add_wave(
    spark: SparkSession,
    input_dir: str,
    year: int,
    rules: Rules,
    mart_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> TableStore:
    """Run ``upsert_wave`` on ``wave_<year>.csv`` and the lookup files in ``input_dir``."""
    store = TableStore(spark, mart_dir)
    settings = replace(settings, years=(*_get_earlier_waves(store, year), year))
    if store.facts["segment"] is not None:
        raise InputError(f"{mart_dir} is the mart of a segment, which must be rebuilt")
    with inputs_from_files(spark, input_dir, rules, settings, [year]) as (
        study,
        economy,
    ):
        upsert_wave(study, economy, store)
    return store


def compare_revisions(snapshot: DataFrame, store: TableStore) -> DataFrame:
    """Join stored respondents to their ranks and flags in a prior ``with_dimensions`` snapshot."""
    previous = project(
        snapshot, "id", **{f"previous_{name}": name for name in REVISED_COLUMNS}
    )
    current = placed_profiles(store).select(
        *("id", "surveyed_in", "salary_group", "lang_count"),
        *("salary_rank", "exp_rank", "annual_salary", "answer_count"),
    )
    return join_respondents(current, previous)

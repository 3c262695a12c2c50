"""Column metadata and question catalogs for each wave, and question matching across waves."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavetally.functions.labels import extract_question_text
from wavetally.functions.sql import Sql, constant_array, replace_values, switch
from wavetally.operators.frames import project, union_all
from wavetally.operators.reshape import pivot_values
from wavetally.rules import CODE_PREFIX, Crosswalk
from wavetally.sources.tables import load_crosswalk, load_waves
from wavetally.waves import Wave, Waves, question_type

CATALOG_COLUMNS = (
    "surveyed_in",
    "question_index",
    "question_type",
    "question_description",
)


def describe_columns(waves: Waves) -> DataFrame:
    """Return one row per answer column, with its question code, type and text."""

    def build_lookup(get_labels: Callable[[Wave], Iterable[str]]) -> Sql:
        arrays = {
            wave.year: f"{constant_array(get_labels(wave))}[column_no - 1]"
            for wave in waves
        }
        return switch("surveyed_in", arrays)

    return project(
        union_all(
            project(wave.texts, "*", surveyed_in=str(wave.year)) for wave in waves
        ),
        "surveyed_in",
        "column_no",
        column_name=build_lookup(lambda wave: wave.headers),
        header_text="coalesce(header_text, '')",
        question_index=build_lookup(
            lambda wave: [cell.question for cell in wave.cells]
        ),
        question_type=build_lookup(lambda wave: map(question_type, wave.headers)),
        question_description=extract_question_text("coalesce(header_text, '')"),
    )


def list_questions(waves: Waves) -> DataFrame:
    """Deduplicate column metadata to one row per wave, question code, type and text."""
    return describe_columns(waves).select(*CATALOG_COLUMNS).distinct()


def list_canonical_questions(waves: Waves, crosswalk: Crosswalk) -> DataFrame:
    """List questions by canonical name, leaving codes absent from the crosswalk unchanged."""
    names = {
        year: replace_values("question_index", crosswalk.names(year))
        for year in waves.years
    }
    columns = describe_columns(waves).select(*CATALOG_COLUMNS)
    return columns.withColumn(
        "question_index", F.expr(switch("surveyed_in", names))
    ).distinct()


def match_questions(catalog: DataFrame, years: Sequence[int]) -> DataFrame:
    """Return each question text present in all ``years``, with its minimum code per year."""
    columns = {f"{CODE_PREFIX}{year}": year for year in years}
    codes = pivot_values(
        catalog,
        ["question_description"],
        "surveyed_in",
        "question_index",
        columns,
        pick="min",
    )
    return codes.dropna()


def wave_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the question code, type and text for every column of every wave."""
    return describe_columns(load_waves(spark, data_dir))


def question_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wave's questions with their original codes."""
    return list_questions(load_waves(spark, data_dir))


def harmonized_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wave's questions with their canonical names."""
    return list_canonical_questions(
        load_waves(spark, data_dir), load_crosswalk(spark, data_dir)
    )


def matching_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return questions with identical text in all waves, as a starting point for a crosswalk."""
    waves = load_waves(spark, data_dir)
    return match_questions(describe_columns(waves), waves.years)

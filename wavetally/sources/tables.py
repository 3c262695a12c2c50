"""Loaders for input tables stored as ``<name>.parquet`` in a data directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wavetally.economy import EconomicData
from wavetally.folders import join_path
from wavetally.parallel import run_in_parallel
from wavetally.rules import (
    CountryFixes,
    Crosswalk,
    Recodes,
    Rules,
    usd_rates_from_table,
)
from wavetally.settings import DEFAULT_SETTINGS, Settings
from wavetally.sources.schemas import CROSSWALK, to_ddl, get_schema
from wavetally.study import Study
from wavetally.waves import Wave, Waves


def wave_name(year: int) -> str:
    """Return the base name of a wave's table, export or inbox."""
    return f"wave_{year}"


def read_table(
    spark: SparkSession, data_dir: str, name: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Read an input table using its declared schema."""
    schema = to_ddl(get_schema(name, settings.years))
    return spark.read.schema(schema).parquet(join_path(data_dir, f"{name}.parquet"))


def read_wave_table(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    """Read a wave's wide table, including the question text row."""
    return spark.read.parquet(join_path(data_dir, f"{wave_name(year)}.parquet"))


def load_wave(spark: SparkSession, data_dir: str, year: int) -> Wave:
    """Load one wave."""
    return Wave.from_table(year, read_wave_table(spark, data_dir, year))


def load_waves(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> Waves:
    """Load all waves listed in ``settings.years``."""
    tasks = [partial(load_wave, spark, data_dir, year) for year in settings.years]
    return Waves(run_in_parallel(spark, *tasks), settings)


def load_crosswalk(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> Crosswalk:
    """Load the crosswalk."""
    return Crosswalk.from_table(read_table(spark, data_dir, CROSSWALK, settings))


def load_recodes(spark: SparkSession, data_dir: str) -> Recodes:
    """Load the answer recodes."""
    return Recodes.from_table(read_table(spark, data_dir, "answer_recodes"))


def load_country_fixes(spark: SparkSession, data_dir: str) -> CountryFixes:
    """Load the country name and currency corrections."""
    return CountryFixes.from_table(read_table(spark, data_dir, "country_fixes"))


def load_usd_rates(spark: SparkSession, data_dir: str) -> dict[str, float]:
    """Load the exchange rates."""
    return usd_rates_from_table(read_table(spark, data_dir, "usd_rates"))


def load_rules(spark: SparkSession, data_dir: str) -> Rules:
    """Load the recodes, the country corrections and the exchange rates."""
    loaders = (load_recodes, load_country_fixes, load_usd_rates)
    return Rules(
        *run_in_parallel(
            spark, *(partial(loader, spark, data_dir) for loader in loaders)
        )
    )


def load_study(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> Study:
    """Load the waves with their crosswalk and recodes."""
    return Study(
        *run_in_parallel(
            spark,
            partial(load_waves, spark, data_dir, settings),
            partial(load_crosswalk, spark, data_dir, settings),
            partial(load_recodes, spark, data_dir),
        )
    )


def load_economy(spark: SparkSession, data_dir: str) -> EconomicData:
    """Load the country lookup tables."""
    lookup_tables = ("country_areas", "geo_entities", "gdp_points", "wage_observations")
    return EconomicData(
        *run_in_parallel(
            spark,
            *(partial(read_table, spark, data_dir, name) for name in lookup_tables),
            partial(load_country_fixes, spark, data_dir),
            partial(load_usd_rates, spark, data_dir),
        )
    )


def load_study_and_economy(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> tuple[Study, EconomicData]:
    """Load the study and economic data required by the salary analyses."""
    study, economic_data = run_in_parallel(
        spark,
        partial(load_study, spark, data_dir, settings),
        partial(load_economy, spark, data_dir),
    )
    return study, economic_data

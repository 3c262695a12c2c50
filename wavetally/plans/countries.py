"""The country dimension: region, GDP, income band and annual minimum wage in USD."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavetally.economy import EconomicData
from wavetally.folders import materialize
from wavetally.functions.classify import income_band
from wavetally.functions.sql import constant_array, literal, map_lookup, replace_values
from wavetally.operators.frames import (
    get_distinct_values,
    project,
    summarize,
    union_all,
)
from wavetally.operators.impute import impute_sequentially, fill_with_group_means
from wavetally.operators.joins import as_dimension
from wavetally.operators.numbering import with_global_row_number
from wavetally.operators.ranking import deduplicate_by_key
from wavetally.operators.reshape import collect_pivot_keys, pivot_values
from wavetally.parallel import run_in_parallel
from wavetally.plans.wages import (
    BASE_WAGE,
    BASE_YEAR,
    REPORTED_YEARS,
    filter_recent_local_wages,
    pivot_wages_by_country,
)
from wavetally.rules import CountryFixes
from wavetally.sources.tables import (
    load_country_fixes,
    load_study_and_economy,
    read_table,
)

GDP_YEARS = {"gdp_2022": 2022, "gdp_2023": 2023}
BANDING_GDP = "gdp_2023"
MONTHS_PER_YEAR = 12

WAGE_COLUMNS = (
    "country",
    "area",
    "gdp_group",
    "currency_unit",
    BASE_WAGE,
    "usd_exchange_rate",
    "minimum_wage_in_usd",
    "annual_salary",
    "wage_source",
)


def pivot_recent_gdp(
    gdp_points: DataFrame, geo_entities: DataFrame, fixes: CountryFixes
) -> DataFrame:
    """Pivot recent GDP years into columns, keeping the lowest ``geo_code`` per country name."""
    country_names = project(
        geo_entities.where("geo_name IS NOT NULL"),
        "geo_code",
        country=replace_values("geo_name", fixes.gdp_names),
    )
    recent_gdp = gdp_points.where(F.col("obs_year").isin(*GDP_YEARS.values())).join(
        country_names, "geo_code"
    )
    pivoted = pivot_values(
        recent_gdp.repartition("country"),
        ["country", "geo_code"],
        "obs_year",
        "nanvl(gdp_pcap, NULL)",
        GDP_YEARS,
    )
    return deduplicate_by_key(pivoted, ["country"], "geo_code")


def join_country_lookups(
    countries: DataFrame, economy: EconomicData, *extra_lookups: DataFrame
) -> DataFrame:
    """Add region, local name, GDP, income band and ``extra_lookups`` to each ``country``."""
    areas = deduplicate_by_key(
        economy.country_areas, ["country"], "area NULLS LAST, local_name NULLS LAST"
    )
    gdp = pivot_recent_gdp(
        economy.gdp_points, economy.geo_entities, economy.fixes
    ).drop("geo_code")
    loaders = (partial(as_dimension, lookup) for lookup in (areas, gdp, *extra_lookups))
    for lookup in run_in_parallel(countries.sparkSession, *loaders):
        countries = countries.join(lookup, "country", "left")
    extra_cols = [
        name for lookup in extra_lookups for name in lookup.drop("country").columns
    ]
    band_expr = f"{income_band(BANDING_GDP)} AS gdp_group"
    return project(
        countries, *countries.drop(*extra_cols).columns, band_expr, *extra_cols
    )


def enrich_countries(
    countries: DataFrame,
    economy: EconomicData,
    wage_years: Sequence[int] = (BASE_YEAR,),
) -> DataFrame:
    """Extend ``join_country_lookups`` with minimum wages and the base year's annual wage in USD.

    For a country with a region but no wage, impute the mean of the input countries in the same
    region and income band, falling back to the mean of the income band.
    """
    observed = filter_recent_local_wages(economy.wage_observations, economy.fixes)
    currency_expr = (
        f"coalesce(currency_unit, {map_lookup('country', economy.fixes.currencies)})"
    )
    local_wages = join_country_lookups(
        countries, economy, pivot_wages_by_country(observed, wage_years)
    )
    local_wages = local_wages.withColumn("currency_unit", F.expr(currency_expr))
    usd_wages = project(
        local_wages,
        "*",
        usd_exchange_rate=map_lookup("currency_unit", economy.usd_rates, "double"),
        minimum_wage_in_usd=f"nanvl({BASE_WAGE} * usd_exchange_rate, NULL)",
        annual_salary=f"minimum_wage_in_usd * {MONTHS_PER_YEAR}",
    )
    return fill_with_group_means(
        usd_wages,
        "annual_salary",
        levels={"area_band": ["gdp_group", "area"], "band": ["gdp_group"]},
        eligible="area IS NOT NULL",
        source="wage_source",
    )


def build_country_table(profiles: DataFrame, economy: EconomicData) -> DataFrame:
    """Build the country dimension for the distinct countries in ``profiles``."""
    return enrich_countries(get_distinct_values(profiles, "country"), economy)


def build_country_history(profiles: DataFrame, economy: EconomicData) -> DataFrame:
    """Build the country dimension with a wage column per reported year and later observed year."""
    observed_years = collect_pivot_keys(
        filter_recent_local_wages(economy.wage_observations, economy.fixes), "obs_year"
    )
    years = sorted({*REPORTED_YEARS, *observed_years})
    return enrich_countries(get_distinct_values(profiles, "country"), economy, years)


def impute_wages_sequentially(
    submissions: DataFrame, economy: EconomicData
) -> DataFrame:
    """Impute wages in the order countries first appear, and compare with group-mean imputation.

    Only countries in the wage or region lookup are used, which bounds the sequential step.
    """
    with_country = submissions.where("country IS NOT NULL")
    per_wave = summarize(
        with_country, ["country", "surveyed_in"], file_pos="min(file_pos)"
    )
    first_seen = summarize(
        per_wave, ["country"], first_seen="min(struct(surveyed_in, file_pos))"
    )
    countries = materialize(enrich_countries(first_seen, economy))

    observed = project(
        countries.where("wage_source = 'observed'"), "*", value="annual_salary"
    )
    missing = countries.where("wage_source != 'observed' AND area IS NOT NULL")
    pending = with_global_row_number(missing, ["first_seen"], "turn")
    imputed = impute_sequentially(observed, pending, group="gdp_group", subgroup="area")
    imputed_by_country = pending.select("country", "turn").join(imputed, "turn", "left")
    salary_expr = "if(wage_source = 'observed', annual_salary, value)"
    return project(
        countries.join(imputed_by_country, "country", "left"),
        "country",
        fill_no="int(turn)",
        annual_salary=salary_expr,
        difference_ratio=f"try_divide({salary_expr}, annual_salary)",
    )


def find_unmatched_countries(profiles: DataFrame, economy: EconomicData) -> DataFrame:
    """For each lookup, list the country names found only in the survey or only in the lookup."""
    lookups = {"area": economy.country_areas}
    for variant, fixes in {"raw": CountryFixes(), "fixed": economy.fixes}.items():
        lookups[f"gdp_{variant}"] = pivot_recent_gdp(
            economy.gdp_points, economy.geo_entities, fixes
        )
        lookups[f"wage_{variant}"] = filter_recent_local_wages(
            economy.wage_observations, fixes
        )
    country_names = union_all(
        project(table, "country", lookup=literal(name))
        for name, table in lookups.items()
    )
    lookup_countries = summarize(
        country_names, ["country"], listed_in="collect_set(lookup)"
    )
    survey_countries = summarize(profiles, ["country"], respondents="count(*)")
    missing_from = (
        f"array_except({constant_array(lookups)}, coalesce(listed_in, array()))"
    )
    return project(
        survey_countries.join(lookup_countries, "country", "full").where(
            "country IS NOT NULL"
        ),
        f"explode(if(respondents IS NULL, listed_in, {missing_from})) AS lookup",
        "country",
        side="if(respondents IS NULL, 'lookup_only', 'survey_only')",
        respondent_count="coalesce(respondents, 0)",
    )


def gdp_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 2022 and 2023 GDP per capita by country, using the questionnaire's country names."""
    return pivot_recent_gdp(
        read_table(spark, data_dir, "gdp_points"),
        read_table(spark, data_dir, "geo_entities"),
        load_country_fixes(spark, data_dir),
    )


def country_gdp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the region, local name, GDP per capita and income band of each surveyed country."""
    study, economy = load_study_and_economy(spark, data_dir)
    return join_country_lookups(
        get_distinct_values(study.sheet("country"), "country"), economy
    )


def country_wages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each surveyed country's annual minimum wage in USD, imputing missing values."""
    study, economy = load_study_and_economy(spark, data_dir)
    return build_country_table(study.sheet("country"), economy).select(*WAGE_COLUMNS)


def wage_fill_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return minimum wages imputed sequentially, with earlier imputations feeding later ones."""
    study, economy = load_study_and_economy(spark, data_dir)
    return impute_wages_sequentially(study.sheet("country"), economy)


def unmatched_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmatched country names for each lookup, before and after the spelling fixes."""
    study, economy = load_study_and_economy(spark, data_dir)
    return find_unmatched_countries(study.sheet("country"), economy)

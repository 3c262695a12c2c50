"""Minimum wages by country, from a long-format table of observations in multiple units."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wavetally.folders import join_path, save, new_work_folder
from wavetally.functions.labels import extract_currency_code
from wavetally.functions.sql import literal, replace_values
from wavetally.operators.frames import project, summarize
from wavetally.operators.ranking import deduplicate_by_key
from wavetally.operators.reshape import collect_pivot_keys, pivot_values
from wavetally.parallel import run_in_parallel
from wavetally.rules import CountryFixes
from wavetally.sources.tables import load_country_fixes, read_table

log = logging.getLogger(__name__)

LOCAL_CURRENCY = "Currency: Local currency"
BASE_YEAR = 2022
BASE_WAGE = f"wage_{BASE_YEAR}"
REPORTED_YEARS = (2022, 2023, 2024)


def filter_recent_local_wages(
    observations: DataFrame, fixes: CountryFixes
) -> DataFrame:
    """Return local-currency wages from the base year onward, with their currency codes."""
    return project(
        observations.where(
            f"obs_year >= {BASE_YEAR} AND classif1_label = {literal(LOCAL_CURRENCY)}"
        ),
        country=replace_values("ref_area_label", fixes.wage_names),
        obs_year="obs_year",
        obs_value="nanvl(obs_value, NULL)",
        currency_unit=extract_currency_code("note_indicator_label"),
    )


def pivot_wages_by_country(
    wages: DataFrame, years: Sequence[int] = REPORTED_YEARS
) -> DataFrame:
    """Pivot to one row per country with a ``wage_<year>`` column per year, in a single currency.

    Prefers a currency with a base-year value, breaking ties alphabetically by currency code.
    """
    wage_cols = {f"wage_{year}": year for year in years}
    keys = ["country", "currency_unit"]
    pivot_cols = wage_cols | {BASE_WAGE: BASE_YEAR}
    pivoted = pivot_values(
        wages.repartition("country"), keys, "obs_year", "obs_value", pivot_cols
    )
    deduplicated = deduplicate_by_key(
        pivoted, ["country"], f"{BASE_WAGE} IS NULL, currency_unit NULLS LAST"
    )
    return deduplicated.select(*keys, *wage_cols)


def find_wage_conflicts(wages: DataFrame) -> DataFrame:
    """List countries with currency or value conflicts that ``pivot_wages_by_country`` resolves."""
    conflict_flags = summarize(
        wages,
        ["country", "currency_unit", "obs_year"],
        disputed="min(obs_value) < max(obs_value)",
    )
    countries = summarize(
        conflict_flags,
        ["country"],
        currencies="sort_array(collect_set(currency_unit))",
        has_unnamed_currency="bool_or(currency_unit IS NULL)",
        disputed_years="sort_array(collect_set(obs_year) FILTER (WHERE disputed))",
    )
    return countries.where(
        "size(currencies) + int(has_unnamed_currency) > 1 OR size(disputed_years) > 0"
    )


def wage_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recent local-currency minimum wages, with currency codes parsed from their notes."""
    observations = read_table(spark, data_dir, "wage_observations")
    return filter_recent_local_wages(observations, load_country_fixes(spark, data_dir))


def wage_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return countries with wages in multiple currencies or conflicting values for a year."""
    return find_wage_conflicts(wage_currencies(spark, data_dir))


def local_wages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each country's currency and monthly minimum wage by year.

    Writes ``local_wages`` with a column for every year found, and ``wage_conflicts``.
    """
    output_dir = output_dir or new_work_folder(spark, "wages")
    wages = wage_currencies(spark, data_dir)

    def write_all_years() -> None:
        years = collect_pivot_keys(wages, "obs_year")
        save(pivot_wages_by_country(wages, years), join_path(output_dir, "local_wages"))

    def report_conflicts() -> None:
        path = join_path(output_dir, "wage_conflicts")
        conflicts = save(find_wage_conflicts(wages), path)
        log.info(
            "%d countries have conflicting wage data; see %s", conflicts.count(), path
        )

    run_in_parallel(spark, write_all_years, report_conflicts)
    return pivot_wages_by_country(wages)

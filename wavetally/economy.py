"""Country-level lookup tables that provide economic context for salaries."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wavetally.rules import CountryFixes


@dataclass(frozen=True)
class EconomicData:
    """Region, GDP and minimum wage lookups, with corrections to reconcile their sources."""

    country_areas: DataFrame
    geo_entities: DataFrame
    gdp_points: DataFrame
    wage_observations: DataFrame
    fixes: CountryFixes
    usd_rates: Mapping[str, float]

"""Iterative proportional fitting (raking) of weights to marginal totals.

Respondents with identical traits share a weight, so the fit runs on a table of cells: the
``people`` count per group and combination of non-null traits. A cell's weight is the product of
one factor per trait. The cells are read-only, and each step recomputes one trait's factors.
"""

from collections.abc import Mapping
from itertools import product

from pyspark.sql import DataFrame

from wavetally.folders import join_path, scratch_folder, materialize
from wavetally.operators.frames import project, summarize
from wavetally.operators.joins import as_dimension


def rake(
    cells: DataFrame,
    group_col: str,
    targets: Mapping[str, DataFrame],
    num_iterations: int,
) -> DataFrame:
    """Compute a ``weight`` for each materialized cell, adjusting every trait once per iteration.

    ``targets`` maps each trait to a table with the ``target`` total per group and trait value.
    """
    factors: dict[str, DataFrame] = {}

    def apply_factors() -> DataFrame:
        df = cells
        for trait, trait_factors in factors.items():
            df = df.join(trait_factors, [group_col, trait], "left")
        return project(
            df, "*", weight=" * ".join(["1D", *(f"by_{name}" for name in factors)])
        )

    with scratch_folder(cells.sparkSession, "raking") as scratch_dir:
        for iteration, trait in product(range(num_iterations), targets):
            factors.pop(trait, None)
            weighted_counts = project(
                apply_factors(), group_col, trait, mass="weight * people"
            )
            combined = weighted_counts.unionByName(
                targets[trait], allowMissingColumns=True
            )
            new_factors = summarize(
                combined,
                [group_col, trait],
                **{f"by_{trait}": "sum(target) / sum(mass)"},
            )
            factors[trait] = as_dimension(
                new_factors, join_path(scratch_dir, f"{iteration}-{trait}")
            )
        return materialize(apply_factors().select(group_col, *targets, "weight"))

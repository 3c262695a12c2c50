"""Raking weights that align demographics across waves, so that trends are comparable."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wavetally.folders import join_path, save, scratch_folder, materialize
from wavetally.functions.sql import over
from wavetally.operators.frames import project, summarize
from wavetally.operators.joins import (
    as_dimension,
    materialize_summary,
    with_group_totals,
)
from wavetally.operators.raking import rake
from wavetally.operators.shares import compute_choice_shares
from wavetally.parallel import run_in_parallel
from wavetally.sources.tables import load_study

RAKING_TRAITS = ("age", "gender", "country")
RAKING_ITERATIONS = 20


def _margin_names(traits: Sequence[str]) -> list[str]:
    return [f"{trait}_margin" for trait in traits]


def _with_margin_keys(df: DataFrame, traits: Sequence[str]) -> DataFrame:
    """Add a non-null join key per trait, treating missing answers as a separate category."""
    key_exprs = (f"coalesce('=' || {trait}, '')" for trait in traits)
    return project(df, "*", **dict(zip(_margin_names(traits), key_exprs, strict=True)))


def fit_weights(
    profiles: DataFrame,
    traits: Sequence[str] = RAKING_TRAITS,
    iterations: int = RAKING_ITERATIONS,
) -> DataFrame:
    """Compute a weight for each wave and combination of traits.

    Each wave keeps its sample size and is raked towards the pooled distribution of all waves,
    restricted to the categories present in that wave.
    """
    margins = _margin_names(traits)
    keyed_df = _with_margin_keys(profiles, traits)
    with scratch_folder(profiles.sparkSession, "weights") as scratch_dir:
        counts_df = summarize(keyed_df, ["surveyed_in", *margins], people="count(*)")
        counts_df = save(counts_df, join_path(scratch_dir, "cells"))
        tasks = (
            partial(_compute_margin_targets, counts_df, margin) for margin in margins
        )
        targets = dict(
            zip(margins, run_in_parallel(profiles.sparkSession, *tasks), strict=True)
        )
        return rake(counts_df, "surveyed_in", targets, iterations)


def _compute_margin_targets(cells: DataFrame, margin: str) -> DataFrame:
    """Compute target counts by scaling a trait's pooled distribution to each wave's size."""
    keys = ["surveyed_in", margin]
    totals_df = summarize(cells, keys, total="sum(people)")
    pooled_df = materialize_summary(
        project(totals_df, "*", pooled=f"sum(total) {over([margin])}")
    )
    scaled_df = with_group_totals(
        pooled_df, ["surveyed_in"], scale="sum(total) / sum(pooled)"
    )
    return materialize_summary(project(scaled_df, *keys, target="scale * pooled"))


def attach_weights(
    df: DataFrame, weights: DataFrame, traits: Sequence[str] = RAKING_TRAITS
) -> DataFrame:
    """Left-join the ``weight`` column from ``fit_weights`` on wave and traits."""
    margins = _margin_names(traits)
    keyed_df = _with_margin_keys(df, traits)
    return keyed_df.join(as_dimension(weights), ["surveyed_in", *margins], "left").drop(
        *margins
    )


def raking_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weight per respondent that balances age, gender and country across waves."""
    respondents = load_study(spark, data_dir).respondents(*RAKING_TRAITS, numbered=True)
    profiles = materialize(respondents.select("id", "surveyed_in", *RAKING_TRAITS))
    return attach_weights(profiles, fit_weights(profiles)).select(
        "id", "surveyed_in", "weight"
    )


def weighted_answer_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each answer's share per wave, with and without raking weights.

    A trend that disappears after weighting reflects sample composition rather than behavior.
    """
    study = load_study(spark, data_dir)
    weights = fit_weights(study.respondents(*RAKING_TRAITS))
    selections = study.selections(
        *RAKING_TRAITS,
        of=study.crosswalk.questions,
        prepare=lambda df: attach_weights(df, weights),
    )
    return compute_choice_shares(
        selections, ["surveyed_in", "question_index"], weight="weight"
    )

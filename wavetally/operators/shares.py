"""Answer shares among the respondents who answered a question."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wavetally.functions.sql import Sql
from wavetally.operators.frames import project, summarize
from wavetally.operators.joins import materialize_summary, with_group_totals


def count_choices(
    selections: DataFrame, keys: Sequence[str], **measures: Sql
) -> DataFrame:
    """Count the non-empty ``selection`` arrays that contain each ``response``, per group.

    Each group also gets a total row with a null response that counts all its selections, so
    numerators and denominators come from a single pass over the respondents.
    """
    choices = project(
        selections, "*", response="explode(array_append(selection, NULL))"
    )
    return summarize(
        choices, [*keys, "response"], respondent_count="count(*)", **measures
    )


def group_total(measure: Sql) -> Sql:
    """Return an aggregate that reads ``measure`` from a ``count_choices`` null-response row."""
    return f"max(if(response IS NULL, {measure}, NULL))"


def compute_choice_shares(
    selections: DataFrame, keys: Sequence[str], weight: Sql | None = None
) -> DataFrame:
    """Compute each response's ``respondent_count``, ``base`` and ``answer_share`` per group.

    If ``weight`` is given, the result also includes ``weighted_share``.
    """
    measures = {}
    shares = {}
    totals = {"base": group_total("respondent_count")}
    if weight:
        measures["mass"] = f"sum({weight})"
        totals["total_mass"] = group_total("mass")
        shares["weighted_share"] = "mass / total_mass"
    counts = materialize_summary(count_choices(selections, keys, **measures))
    return project(
        with_group_totals(counts, keys, **totals),
        *keys,
        "response",
        "respondent_count",
        "base",
        answer_share="respondent_count / base",
        **shares,
    ).where("response IS NOT NULL")

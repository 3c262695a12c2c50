"""Approximate single-pass profiling of an export using fixed-size, mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession

from wavetally.functions.sql import Sql, literal
from wavetally.operators.frames import project, summarize
from wavetally.sources.tables import load_study, load_waves
from wavetally.study import HarmonizedForm, Study
from wavetally.waves import Waves

# Sketches are sized for a rank error of about 0.1%, a standard error of 0.8% on distinct counts,
# and a frequency error below 0.1% of the total count.
QUANTILE_SKETCH_SIZE = 2_500
DISTINCT_SKETCH_BITS = 14
TRACKED_SELECTIONS = 3_000

DURATION_QUANTILES = {"seconds_p05": 0.05, "seconds_p50": 0.5, "seconds_p95": 0.95}

# Midpoint between a 1% share, which must be reported, and a 0.5% share, which must be excluded.
COMMON_SELECTION_SHARE = 0.0075


def estimate_duration_quantiles(study: Study) -> DataFrame:
    """Estimate duration quantiles per wave and country, using only unsigned integer values."""
    valid_durations = study.sheet("country", duration=HarmonizedForm.duration).where(
        r"country IS NOT NULL AND duration RLIKE r'\A[0-9]{1,18}\z'"
    )
    sketches = summarize(
        valid_durations,
        ["surveyed_in", "country"],
        respondent_count="count(*)",
        sketch=f"kll_sketch_agg_bigint(bigint(duration), {QUANTILE_SKETCH_SIZE})",
    )
    quantiles = {
        name: f"kll_sketch_get_quantile_bigint(sketch, {literal(probability)})"
        for name, probability in DURATION_QUANTILES.items()
    }
    return project(sketches, "*", **quantiles).drop("sketch")


def estimate_distinct_counts(waves: Waves) -> DataFrame:
    """Estimate the number of distinct responses and selections per wave and question."""

    def estimate_cardinality(hash_col: Sql) -> Sql:
        return (
            f"hll_sketch_estimate(hll_sketch_agg({hash_col}, {DISTINCT_SKETCH_BITS}))"
        )

    hashes = project(
        waves.melt_in_context(),
        "question_index",
        responded_in="surveyed_in",
        response="xxhash64(response)",
        selection="if(sibling_no = 1, xxhash64(sort_array(array_distinct(siblings))), NULL)",
    )
    return summarize(
        hashes,
        ["responded_in", "question_index"],
        answer_count="count(*)",
        distinct_responses=estimate_cardinality("response"),
        distinct_selections=estimate_cardinality("selection"),
    )


def find_frequent_selections(
    study: Study, min_share: float = COMMON_SELECTION_SHARE
) -> DataFrame:
    """Find option combinations with an estimated share of at least ``min_share``.

    Each combination is a respondent's full selection. Shares are per wave and question.
    """
    keys = ["surveyed_in", "question_index"]
    top_k = int(2 / min_share)
    sketches = summarize(
        study.selections(of=study.crosswalk.multi_select_questions),
        keys,
        base="count(*)",
        leaders=f"approx_top_k(to_json(selection), {top_k}, {max(top_k, TRACKED_SELECTIONS)})",
    )
    top_items = project(
        sketches, *keys, "base", "inline(leaders) AS (item, estimated_count)"
    )
    return project(
        top_items.where(f"estimated_count >= {literal(min_share)} * base"),
        *keys,
        "from_json(item, 'array<string>') AS selection",
        "base",
        "estimated_count",
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate duration quantiles per wave and country to detect rushed or abandoned forms."""
    return estimate_duration_quantiles(load_study(spark, data_dir))


def approx_distinct_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct answers and selections for each question."""
    return estimate_distinct_counts(load_waves(spark, data_dir))


def approx_common_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate counts of the most frequent option combinations per multi-select question."""
    return find_frequent_selections(load_study(spark, data_dir))

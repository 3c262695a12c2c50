"""A single-pass naive Bayes classifier that predicts job titles from multi-select answers."""

from pyspark.sql import DataFrame, SparkSession

from wavetally.folders import join_path, save, scratch_folder, materialize
from wavetally.functions.sql import constant_array
from wavetally.models.features import (
    IS_TRAIN,
    data_split,
    report_test_scores,
    with_token_digest,
)
from wavetally.operators.frames import repartition_by_keys, project, summarize
from wavetally.operators.joins import as_dimension
from wavetally.parallel import run_in_parallel
from wavetally.sources.tables import load_study
from wavetally.study import Study

# Bounds aggregation state: each task holds one sum per (input, title) pair.
INPUTS_PER_TASK = 40_000


def build_title_examples(study: Study) -> DataFrame:
    """Return each respondent's data split, job title and one token per multi-select answer."""
    questions = study.crosswalk.multi_select_questions
    respondents = study.respondents(
        "job_title", numbered=True, tokens=lambda form: form.tagged_answers(questions)
    )
    split_expr = data_split("job_title IS NOT NULL")
    return project(
        respondents, "id", f"{split_expr} AS data_split", "job_title", "tokens"
    )


def _select_best_titles(
    inputs: DataFrame, uses: DataFrame, title_counts: DataFrame, scratch_dir: str
) -> DataFrame:
    """Return the most likely title for each input, among the titles that share a token with it.

    With add-one smoothing, a token never observed with a title contributes zero to the summed
    weights, so only observed (token, title) pairs need to be joined.
    """
    vocab_size = uses.select("token").distinct().count()
    weights = project(uses, "token", "job_title", weight="ln(uses + 1)")
    tokens = project(inputs, "digest", length="size(tokens)", token="explode(tokens)")
    total_weights = summarize(
        tokens.join(as_dimension(weights, join_path(scratch_dir, "weights")), "token"),
        ["digest", "length", "job_title"],
        evidence="sum(weight)",
    )
    score_expr = f"ln(people) + evidence - length * ln(answers + {vocab_size}L)"
    return summarize(
        total_weights.join(
            as_dimension(title_counts, join_path(scratch_dir, "priors")), "job_title"
        ),
        ["digest"],
        best=f"min_by(job_title, struct(-round({score_expr}, 9), job_title))",
    )


def predict_titles(examples: DataFrame) -> DataFrame:
    """Replace ``tokens`` with ``predicted_title`` and ``baseline``, the training majority class.

    The model is stored as count tables, so no title or token is dropped. Rows with no token seen
    in training fall back to the baseline.
    """
    spark = examples.sparkSession
    with scratch_folder(spark, "titles") as scratch_dir:
        hashed_examples = save(
            with_token_digest(examples), join_path(scratch_dir, "examples")
        )
        train = hashed_examples.where(IS_TRAIN)
        exploded = project(train, "job_title", token="explode(tokens)")
        token_counts = summarize(exploded, ["token", "job_title"], uses="count(*)")
        title_counts = summarize(
            train, ["job_title"], people="count(*)", answers="sum(size(tokens))"
        )
        token_counts, title_counts = run_in_parallel(
            spark,
            lambda: save(token_counts, join_path(scratch_dir, "uses")),
            lambda: save(title_counts, join_path(scratch_dir, "titles")),
        )
        most_common_title = project(
            title_counts, "min_by(job_title, struct(-people, job_title))"
        ).first()
        num_partitions = hashed_examples.count() // INPUTS_PER_TASK + 1
        inputs = repartition_by_keys(
            hashed_examples.select("digest", "tokens"), ["digest"], num_partitions
        ).distinct()
        best_titles = save(
            _select_best_titles(inputs, token_counts, title_counts, scratch_dir),
            join_path(scratch_dir, "best"),
        )
        predictions = project(
            hashed_examples.join(best_titles.hint("merge"), "digest", "left"),
            *examples.drop("tokens").columns,
            baseline=f"{constant_array(most_common_title)}[0]",
            predicted_title="coalesce(best, baseline)",
        )
        return materialize(predictions)


def job_title_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each respondent's job title from their tasks, tools and skills.

    Writes the test accuracy of the model and the majority-class baseline to ``title_model_scores``.
    """
    predictions = predict_titles(build_title_examples(load_study(spark, data_dir)))
    report_test_scores(
        predictions,
        "title_model_scores",
        output_dir,
        model_accuracy="avg(int(predicted_title = job_title))",
        baseline_accuracy="avg(int(baseline = job_title))",
    )
    return predictions.select("id", "data_split", "job_title", "predicted_title")

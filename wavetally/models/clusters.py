"""K-means clustering of respondents by tool stack."""

from itertools import count

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession

from wavetally.folders import join_path, save, scratch_folder, materialize
from wavetally.functions.sql import constant_array, literal
from wavetally.operators.frames import project, summarize
from wavetally.operators.joins import as_dimension
from wavetally.operators.reshape import pivot_values
from wavetally.plans.tools import tool_stack
from wavetally.sources.tables import load_study

NUM_CLUSTERS = 6
MIN_CONVERGED_SHARE = 0.96

# Initialization uses hashed features to save iterations. Convergence is checked on exact features.
HASH_DIMENSIONS = 1 << 14
INIT_TOLERANCE = 0.05

_EPSILON = 1e-9


def cluster_stacks(stacks: DataFrame, clusters: int = NUM_CLUSTERS) -> DataFrame:
    """Return the cluster and squared centroid distance of each ``id`` with a non-empty ``stack``.

    Identical stacks are deduplicated into one point, weighted by respondent count. After
    initialization, iterates over all tools until no cluster is avoidably empty and at least
    ``MIN_CONVERGED_SHARE`` of respondents are assigned to their nearest centroid. Each iteration
    reduces the sum of squared distances, which guarantees termination.
    """
    with scratch_folder(stacks.sparkSession, "clusters") as scratch_dir:
        stacks = save(stacks, join_path(scratch_dir, "stacks"))
        distinct_stacks = save(
            summarize(stacks, ["stack"], people="count(*)"),
            join_path(scratch_dir, "kinds"),
        )
        clusters = max(min(clusters, distinct_stacks.count()), 1)
        assignments = _initialize_clusters(distinct_stacks, clusters)
        for iteration in count():
            distances = _compute_centroid_distances(
                assignments, clusters, join_path(scratch_dir, f"step-{iteration}")
            )
            assignments = _reassign_clusters(distances, clusters)
            if assignments is None:
                break
        members = stacks.join(distances.drop("distances").hint("merge"), "stack")
        columns = ("id", "size(stack) AS tool_count", "cluster_no", "squared_distance")
        return materialize(project(members, *columns))


def _initialize_clusters(distinct_stacks: DataFrame, clusters: int) -> DataFrame:
    if clusters == 1:
        return project(distinct_stacks, "*", cluster_no="0")
    hashing_tf = HashingTF(
        inputCol="stack", outputCol="features", numFeatures=HASH_DIMENSIONS
    )
    points = hashing_tf.transform(distinct_stacks)
    model = KMeans(
        k=clusters,
        weightCol="people",
        predictionCol="cluster_no",
        initMode="random",
        seed=0,
        maxIter=100,
        tol=INIT_TOLERANCE,
    ).fit(points)
    return model.transform(points).drop("features")


def _compute_centroid_distances(
    assignments: DataFrame, clusters: int, iteration_dir: str
) -> DataFrame:
    """Compute each stack's squared ``distances`` to all centroids (null for an empty cluster).

    A centroid's coordinates are the tools' shares in the cluster. For a binary vector the squared
    distance is its tool count, minus twice its tools' shares, plus the centroid's squared norm.
    """
    cluster_sizes = dict(
        summarize(assignments, ["cluster_no"], size="sum(people)").collect()
    )
    size_expr = f"{constant_array(map(cluster_sizes.get, range(clusters)), 'bigint')}[cluster_no]"
    share_cols = {f"share_{cluster_no}": cluster_no for cluster_no in range(clusters)}
    tools = project(assignments, "*", tool="explode(stack)")
    shares = summarize(
        tools, ["tool", "cluster_no"], share=f"sum(people) / {size_expr}"
    )
    centroids = pivot_values(
        shares, ["tool"], "cluster_no", "share", share_cols
    ).fillna(0.0)
    centroids = save(centroids, join_path(iteration_dir, "means"))

    squared_norms = project(
        centroids, *(f"sum({name} * {name})" for name in share_cols)
    ).first()
    distance_exprs = ", ".join(
        (
            f"greatest(count(*) - 2 * sum({name}) + {literal(squared_norm)}, 0D)"
            if squared_norm
            else "NULL"
        )
        for name, squared_norm in zip(share_cols, squared_norms, strict=True)
    )
    distances = summarize(
        tools.join(
            as_dimension(centroids, join_path(iteration_dir, "lookup")), "tool", "left"
        ),
        ["stack", "people", "cluster_no"],
        distances=f"CAST(array({distance_exprs}) AS ARRAY<DOUBLE>)",
    )
    distances = project(distances, "*", squared_distance="distances[cluster_no]")
    return save(distances, join_path(iteration_dir, "measured"))


def _reassign_clusters(distances: DataFrame, clusters: int) -> DataFrame | None:
    """Return the next cluster assignments, or ``None`` if they have converged.

    If a cluster is empty, reseed it with the stack farthest from its own centroid. Otherwise,
    assign every stack to its nearest centroid.
    """
    is_converged = f"squared_distance <= array_min(distances) + {literal(_EPSILON)}"
    used_clusters, converged_share, farthest_stack = project(
        distances,
        "collect_set(cluster_no)",
        f"sum(if({is_converged}, people, 0)) / sum(people)",
        "max(struct(squared_distance, stack)).stack",
    ).first()
    if 0 < len(used_clusters) < clusters:
        empty_cluster = min(set(range(clusters)).difference(used_clusters))
        cluster_expr = (
            f"if(stack = {constant_array(farthest_stack)}, {empty_cluster}, cluster_no)"
        )
    elif used_clusters and converged_share < MIN_CONVERGED_SHARE:
        cluster_expr = "int(array_position(distances, array_min(distances))) - 1"
    else:
        return None
    return project(distances, "stack", "people", cluster_no=cluster_expr)


def tool_stack_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tool users into six clusters, with each one's squared distance to their centroid."""
    study = load_study(spark, data_dir)
    respondents = study.waves.numbered(study.sheet(stack=tool_stack))
    return cluster_stacks(respondents.where("size(stack) > 0").select("id", "stack"))

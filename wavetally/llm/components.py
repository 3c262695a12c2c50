"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from itertools import count

from pyspark.sql import DataFrame

from wavetally.llm.corpus import checkpoint_table
from wavetally.operators.frames import project, summarize


def _with_min_parent(edges: DataFrame, join_key: str, how: str) -> DataFrame:
    """Join each edge to the minimum parent of its ``join_key`` endpoint."""
    min_parents = summarize(edges, ["node"], least="min(parent)").withColumnRenamed(
        "node", join_key
    )
    return edges.join(min_parents.hint("merge"), join_key, how)


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each child to its parent's minimum parent, if there is one."""
    joined = _with_min_parent(edges, "parent", "left")
    return project(joined, "node", parent="coalesce(least, parent)").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to the node's minimum parent."""
    joined = _with_min_parent(edges, "node", "inner")
    return project(
        joined, node="if(parent = least, node, parent)", parent="least"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every child has exactly one parent and that parent is a root."""
    endpoints = edges.selectExpr("stack(2, node, 1, parent, 0) AS (node, is_child)")
    degrees = summarize(endpoints, ["node"], parents="sum(is_child)", edges="count(*)")
    return degrees.where("parents > 0 AND edges > 1").count() == 0


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """Return ``(node, component_id)`` for every node connected to a node with a smaller ID.

    ``edges`` has columns ``a`` and ``b``. The component ID is the component's minimum node ID.
    The number of iterations is logarithmic in the length of the longest chain, and each
    iteration is checkpointed to ``folder``.
    """
    edges = project(
        edges.where("a != b"), node="greatest(a, b)", parent="least(a, b)"
    ).distinct()
    for iteration in count():
        edges = checkpoint_table(edges, folder, f"stars-{iteration}")
        if _has_converged(edges):
            break
        edges = _small_star(_large_star(edges))
    return project(edges, "node", component_id="parent")

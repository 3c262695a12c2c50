"""Exact ridge regression on token sets, for any vocabulary size.

A single pass counts token co-occurrences, which gives the normal equations as a sparse table.
These are solved on DataFrames by the conjugate gradient method with a block Jacobi
preconditioner: tokens are split into blocks by descending frequency, and each block is solved
independently in a task. Rare tokens barely interact, so few iterations are needed.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wavetally.folders import join_path, save, scratch_folder, materialize
from wavetally.functions.sql import literal
from wavetally.operators.frames import project, summarize
from wavetally.operators.joins import as_dimension
from wavetally.operators.numbering import with_global_row_number

BLOCK_TOKENS = 1024
RESIDUAL_TOLERANCE = 1e-11


def fit_effects(df: DataFrame, l2_penalty: float = 1.0) -> DataFrame:
    """Return each ``token`` with its row count (``holders``) and fitted coefficient (``effect``).

    Input rows have a numeric ``y`` and an array of distinct ``tokens``. The fit minimises the
    squared error between ``y`` and the sum of a row's effects, plus ``l2_penalty`` times the
    squared effects. There is no intercept.
    """
    with scratch_folder(df.sparkSession, "ridge") as scratch_dir:
        occurrences = project(df, "y", token="explode(tokens)")
        tokens = summarize(
            occurrences, ["token"], holders="count(*)", residual="sum(y)"
        )
        tokens = with_global_row_number(
            tokens, ["-holders", "token"], "slot", join_path(scratch_dir, "tokens")
        )
        matrix = save(
            _build_normal_matrix(df, tokens, l2_penalty),
            join_path(scratch_dir, "matrix"),
        )
        return materialize(_solve_conjugate_gradient(matrix, tokens, scratch_dir))


def _build_normal_matrix(
    df: DataFrame, tokens: DataFrame, l2_penalty: float
) -> DataFrame:
    """Build the matrix as ``(slot, other, entry)`` rows, aggregating pairs before the shuffle."""
    exploded = project(df, "tokens", a="explode_outer(tokens)")
    pairs = project(exploded, "a", b="explode_outer(tokens)").where("a <= b")
    triangle = summarize(
        pairs, ["a", "b"], entry=f"count(*) + if(a = b, {literal(l2_penalty)}, 0)"
    )
    token_index = as_dimension(tokens.select("token", "slot"))
    triangle = triangle.join(token_index.toDF("a", "slot"), "a").join(
        token_index.toDF("b", "other"), "b"
    )
    symmetric_indices = "array_distinct(array(struct(slot, other), struct(other AS slot, slot AS other)))"
    return project(triangle, f"inline({symmetric_indices})", "entry")


def _precondition(matrix: DataFrame, state: DataFrame) -> DataFrame:
    """Add the preconditioned residual, ``guess``, by solving each diagonal block independently."""

    def solve_block(entries: pa.Table, block: pa.Table) -> pa.Table:
        block = block.sort_by("slot")
        offset = block["slot"][0].as_py()
        dense = np.zeros((len(block), len(block)))
        row_indices, col_indices = (
            entries[name].to_numpy() - offset for name in ("slot", "other")
        )
        dense[row_indices, col_indices] = entries["entry"].to_numpy()
        solution = np.linalg.solve(dense, block["residual"].to_numpy())
        return block.drop_columns("block").append_column("guess", [solution])

    block_index = f"(slot - 1) DIV {BLOCK_TOKENS}"
    block_diagonal = project(matrix, "*", block=block_index).where(
        f"block = (other - 1) DIV {BLOCK_TOKENS}"
    )
    blocks = block_diagonal.groupBy("block").cogroup(
        project(state, "*", block=block_index).groupBy("block")
    )
    return blocks.applyInArrow(
        solve_block, project(state, "*", guess="double(NULL)").schema
    )


def _solve_conjugate_gradient(
    matrix: DataFrame, tokens: DataFrame, scratch_dir: str
) -> DataFrame:
    def dot_product(df: DataFrame, product_expr: str) -> float:
        return project(df, f"coalesce(sum({product_expr}), 0D)").first()[0]

    token_cols = ("token", "holders", "slot")
    state = project(tokens, *token_cols, "residual", effect="0D", direction="0D")
    squared_norms: list[float] = []
    for iteration in count():
        state = save(
            _precondition(matrix, state), join_path(scratch_dir, f"guessed-{iteration}")
        )
        squared_norms.append(dot_product(state, "residual * guess"))
        if not squared_norms[-1] > RESIDUAL_TOLERANCE**2 * squared_norms[0]:
            break
        direction = (
            f"guess + {literal(squared_norms[-1] / squared_norms[-2])} * direction"
            if iteration
            else "guess"
        )
        state = project(state, *token_cols, "residual", "effect", direction=direction)
        terms = matrix.join(project(state, "direction", other="slot"), "other")
        matvec = summarize(terms, ["slot"], change="sum(entry * direction)")
        state = save(
            state.join(matvec, "slot"), join_path(scratch_dir, f"moved-{iteration}")
        )
        step_size = literal(
            squared_norms[-1] / dot_product(state, "direction * change")
        )
        state = project(
            state,
            *token_cols,
            "direction",
            residual=f"residual - {step_size} * change",
            effect=f"effect + {step_size} * direction",
        )
    return state.select("token", "holders", "effect")

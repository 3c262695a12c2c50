"""Join helpers that choose a strategy from measured table sizes.

Spark estimates sizes from compressed files, and sparse answers expand a hundredfold when
read. Without hints it may broadcast a respondent table, or shuffle one on a skewed key just
to join a few dozen countries, so these joins always specify their strategy.
"""

from collections.abc import Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavetally.errors import InputError
from wavetally.folders import materialize, materialize_or_collect
from wavetally.functions.sql import Sql, quoted
from wavetally.operators.frames import repartition_by_keys, project, summarize

MAX_BROADCAST_ROWS = 50_000
MAX_BROADCAST_BYTES = 16 * 1024 * 1024

RESPONDENTS_PER_TASK = 200_000

_BLOCK_BITS = 10
_BATCHES_PER_CHUNK = 16


def _collect_if_small(table: DataFrame) -> DataFrame | None:
    """Collect a table into driver memory, or return ``None`` if it exceeds the broadcast limits."""
    head = table.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if head.num_rows > MAX_BROADCAST_ROWS or head.nbytes > MAX_BROADCAST_BYTES:
        return None
    return table.sparkSession.createDataFrame(head, table.schema)


def materialize_summary(table: DataFrame) -> DataFrame:
    """Materialize a summary that several branches of a plan read, in memory if it is small.

    The size is checked after writing, so the input is read only once regardless of size.
    """
    return materialize_or_collect(table, _collect_if_small)


def as_dimension(table: DataFrame, path: str | None = None) -> DataFrame:
    """Prepare the right side of a lookup join.

    A small table is broadcast. A larger one is staged, at ``path`` if given, and sort-merge
    joined: with a plain scan on this side, AQE can split a skewed key on the other. Staging
    recomputes the table, so pass an expensive one through ``materialize_summary`` first.
    """
    collected = _collect_if_small(table)
    return (
        materialize(table, path).hint("merge")
        if collected is None
        else F.broadcast(collected)
    )


def with_group_totals(
    counts: DataFrame, keys: Sequence[str], **totals: Sql
) -> DataFrame:
    """Add group-level aggregates to each row of a materialized table, including null-key groups.

    A window would give the same result, but would send all rows of a group to a single task.
    """
    keyed = project(counts, "*", total_key=f"struct({', '.join(keys)})")
    group_totals = as_dimension(summarize(keyed, ["total_key"], **totals))
    return keyed.join(group_totals, "total_key", "left").drop("total_key")


def join_respondents(df: DataFrame, other: DataFrame, how: str = "left") -> DataFrame:
    """Sort-merge join two respondent-scale tables on their evenly distributed ``id``."""
    return df.join(other.hint("merge"), "id", how)


def partition_by_respondent(df: DataFrame) -> DataFrame:
    """Repartition a stored table for ``join_respondents`` so each partition sorts in memory."""
    return repartition_by_keys(df, ["id"], df.count() // RESPONDENTS_PER_TASK + 1)


def _pack_ids_by_block(df: DataFrame, offsets_col: str, copies: str) -> DataFrame:
    """Pack the ids of otherwise identical rows into arrays of offsets within an ``id_block``.

    Each task aggregates a few batches at a time; ``collect_list`` would sort all its rows first.
    """
    value_cols = df.drop("id").columns
    keys = [*value_cols, "id_block"]
    extra_batches = _BATCHES_PER_CHUNK - 1

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch, *islice(batches, extra_batches)])
            counts = table.group_by([*keys, offsets_col], use_threads=False).aggregate(
                [(copies, "sum")]
            )
            counts = counts.rename_columns({f"{copies}_sum": copies})
            by_label = counts.group_by([*keys, copies], use_threads=False)
            packed = by_label.aggregate([(offsets_col, "list")])
            yield from packed.rename_columns(
                {f"{offsets_col}_list": offsets_col}
            ).to_batches()

    split_ids = project(
        df.where("id IS NOT NULL"),
        *map(quoted, value_cols),
        id_block=f"shiftright(id, {_BLOCK_BITS})",
        **{copies: "1L", offsets_col: f"smallint(id & {(1 << _BLOCK_BITS) - 1})"},
    )
    return split_ids.mapInArrow(
        pack_batches,
        split_ids.withColumn(offsets_col, F.array(offsets_col)).schema.toNullable(),
    )


def join_labels(df: DataFrame, other: DataFrame) -> DataFrame:
    """Inner join on ``id`` two long tables with low-cardinality values, such as labels.

    Each label is shuffled once per block of adjacent ids, plus two bytes for each id that has it.
    """
    left = _pack_ids_by_block(df, "slots", "copies")
    right = _pack_ids_by_block(other, "matches", "repeats")
    matched_offsets = (
        "flatten(array_repeat(array_intersect(matches, slots), int(copies * repeats)))"
    )
    value_cols = [*map(quoted, df.drop("id").columns + other.drop("id").columns)]
    blocks = left.join(right.hint("merge"), "id_block")
    pairs = project(
        blocks, "id_block", *value_cols, id_slot=f"explode({matched_offsets})"
    )
    return project(
        pairs, f"shiftleft(id_block, {_BLOCK_BITS}) + id_slot AS id", *value_cols
    )


def require_unique_key(table: DataFrame, key: str) -> None:
    """Raise ``InputError`` on null or duplicate join keys, which would drop or multiply rows."""
    counts = summarize(table, [key], copies="count(*)")
    violation = counts.where(f"copies > 1 OR {key} IS NULL").first()
    if violation is not None:
        raise InputError(
            f"{key} must be unique and never null, "
            f"but {violation[key]!r} occurs {violation.copies} time(s)"
        )

"""Consecutive row numbering without moving a large table into a single partition."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavetally.folders import materialize
from wavetally.functions.sql import Sql, bisect, constant_array, over, switch
from wavetally.operators.frames import repartition_by_keys, project, summarize

ROWS_PER_TASK = 100_000
# Ranges are hash-partitioned, so tasks are balanced only if each gets several ranges.
ROWS_PER_RANGE = ROWS_PER_TASK // 5
RANGES_PER_CORE = 4
MAX_RANGES = 50_000
SAMPLES_PER_RANGE = 100
MAX_SKEW_RATIO = 4

# monotonically_increasing_id() stores the row offset within a partition in its lowest 33 bits.
ROW_OFFSET_BITS = 33


@dataclass(frozen=True)
class FileExtent:
    """A file's row count (``size``) and the interval ``(after, last]`` of its unique positions."""

    size: int
    after: int
    last: int

    @property
    def has_gaps(self) -> bool:
        """Whether any position in the extent is unused."""
        return self.last - self.after != self.size


@dataclass(frozen=True)
class NumberingPlan:
    """A plan for numbering the rows of each group from 1, ordered by ``file_pos``.

    Positions are split into ranges of similar size. A row's number is its rank within its
    range plus the row count of all earlier ranges. Bounds and counts are constants in the plan,
    so task retries produce the same numbers. Rows that need ranking are shuffled on
    ``range_key`` into ``tasks`` partitions, a number that scales with the row count.
    """

    range_no: Sql
    number: Sql
    range_key: Sql | None = None
    tasks: int = 0

    def apply(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add row numbers to ``df``, which must hold exactly the rows the plan was built from."""
        bucketed = project(df, "*", range_no=self.range_no)
        if self.range_key:
            bucketed = repartition_by_keys(
                project(bucketed, "*", range_key=self.range_key),
                ["range_key"],
                self.tasks,
            )
        return project(bucketed, "*", **{output_col: self.number}).drop(
            "range_no", "range_key"
        )


def plan_numbering(
    positions: DataFrame, group_col: str, extents: Mapping[int, FileExtent]
) -> NumberingPlan:
    """Build a numbering plan from the distribution of ``file_pos`` within each group.

    Positions without gaps need only a subtraction. Otherwise equal-width ranges are
    tried first, falling back to quantiles if they are skewed.
    """
    if not any(extent.has_gaps for extent in extents.values()):
        start_offset = switch(
            group_col, {key: f"{extent.after}L" for key, extent in extents.items()}
        )
        return NumberingPlan(range_no="0", number=f"file_pos - {start_offset}")

    total_rows = sum(extent.size for extent in extents.values())
    num_cores = positions.sparkSession.sparkContext.defaultParallelism
    num_ranges = min(
        max(total_rows // ROWS_PER_RANGE, num_cores * RANGES_PER_CORE), MAX_RANGES
    )
    bounds = _compute_equal_width_bounds(list(extents.values()), num_ranges)
    range_sizes = _count_rows_per_range(positions, group_col, bounds)
    target_size = max(total_rows / num_ranges, SAMPLES_PER_RANGE)
    if max(range_sizes.values(), default=0) > MAX_SKEW_RATIO * target_size:
        bounds = estimate_quantile_bounds(positions, total_rows, num_ranges)
        range_sizes = _count_rows_per_range(positions, group_col, bounds)

    range_offsets = {}
    for key in extents:
        preceding_sizes = (
            range_sizes.get((key, range_no), 0) for range_no in range(len(bounds))
        )
        range_offsets[key] = (
            f"{constant_array(accumulate(preceding_sizes, initial=0), 'bigint')}[range_no]"
        )
    # Partitioning the window by group lets a later filter on it be pushed below the shuffle.
    row_number = f"{switch(group_col, range_offsets)} + row_number() {over(['range_key', group_col], 'file_pos')}"
    # Use a single key: Spark would drop a constant group from the window and then shuffle twice.
    range_key = f"bigint({group_col}) * {num_ranges} + range_no"
    num_tasks = min(total_rows // ROWS_PER_TASK + 1, MAX_RANGES)
    return NumberingPlan(
        bisect("file_pos", bounds, "bigint"), row_number, range_key, num_tasks
    )


def _compute_equal_width_bounds(
    extents: Sequence[FileExtent], num_ranges: int
) -> list[int]:
    lower_bound = min(extent.after for extent in extents)
    span = max(extent.last for extent in extents) - lower_bound
    return [lower_bound + span * i // num_ranges for i in range(1, num_ranges)]


def estimate_quantile_bounds(
    positions: DataFrame, total_rows: int, num_ranges: int
) -> list[int]:
    """Estimate ``file_pos`` bounds for equal-sized ranges. Accuracy affects only task sizes."""
    if num_ranges < 2:
        return []
    sample = positions.select("file_pos").sample(
        min(1.0, num_ranges * SAMPLES_PER_RANGE / total_rows), 0
    )
    probabilities = constant_array(
        (i / num_ranges for i in range(1, num_ranges)), "double"
    )
    return project(
        sample, f"percentile_approx(file_pos, {probabilities}, {10 * num_ranges})"
    ).first()[0]


def _count_rows_per_range(
    positions: DataFrame, group_col: str, bounds: list[int]
) -> dict[tuple[int, int], int]:
    bucketed = project(
        positions, group_col, range_no=bisect("file_pos", bounds, "bigint")
    )
    counts = summarize(bucketed, [group_col, "range_no"], size="count(*)")
    return {(key, range_no): size for key, range_no, size in counts.collect()}


def renumber_consecutively(df: DataFrame, id_col: str) -> tuple[DataFrame, int]:
    """Renumber a materialized id column from 1 without a shuffle; also return the row count.

    The ids must follow the layout of ``monotonically_increasing_id()``: the index of a run
    (a file or a partition) in the high bits, and consecutive values within the run.
    """
    run_no = f"int(shiftright({id_col}, {ROW_OFFSET_BITS}))"
    runs = summarize(
        project(df, id_col, run_no=run_no),
        ["run_no"],
        start=f"min({id_col})",
        size="count(*)",
    )
    offset_by_run, total_rows = {}, 0
    for run, start, size in sorted(runs.collect()):
        offset_by_run[run] = total_rows + 1 - start
        total_rows += size
    offsets = map(offset_by_run.get, range(max(offset_by_run, default=0) + 1))
    renumbered = F.expr(f"{id_col} + {constant_array(offsets, 'bigint')}[{run_no}]")
    return df.withColumn(id_col, renumbered), total_rows


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Sql], output_col: str, path: str | None = None
) -> DataFrame:
    """Number all rows from 1 in ascending order of ``order_by``, which must have no ties.

    The rows are sorted across partitions and staged, at ``path`` if given, for stable numbering.
    """
    ordered = df.orderBy(*map(F.expr, order_by)).withColumn(
        output_col, F.monotonically_increasing_id()
    )
    numbered, _ = renumber_consecutively(materialize(ordered, path), output_col)
    return numbered


def count_ids(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Return each group's ``row_count``, exact distinct ``id_count`` and maximum id (``last``).

    Ids are dense, so up to 64 of them are shuffled as a single bitmask.
    """
    bitmasks = summarize(
        project(df, *keys, id_col, word=f"shiftright({id_col}, 6)"),
        [*keys, "word"],
        size="count(*)",
        mask=f"bit_or(shiftleft(1L, int({id_col} & 63)))",
        last=f"max({id_col})",
    )
    return summarize(
        bitmasks,
        keys,
        row_count="coalesce(sum(size), 0)",
        id_count="coalesce(sum(bit_count(mask)), 0)",
        last="max(last)",
    )

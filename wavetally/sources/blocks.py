"""Parallel parsing of CSV exports that are too large for one task.

The input is a sequence of text blocks split at arbitrary offsets. Record boundaries in a block
depend on the *parser state* after the preceding text. There are only four states, so each block
is first parsed from all four to build a transition summary: the end state and the number of
records started, per start state. A prefix scan over these summaries then determines each
block's actual start state and first record number.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wavetally.errors import InputError
from wavetally.folders import join_path, save, scratch_folder, new_work_folder
from wavetally.functions.sql import (
    Sql,
    constant_array,
    let,
    literal,
    quoted,
    string_array,
)
from wavetally.operators.frames import project, summarize
from wavetally.operators.joins import as_dimension
from wavetally.operators.numbering import with_global_row_number
from wavetally.operators.reshape import column_names
from wavetally.parallel import run_in_parallel
from wavetally.sources.csv_files import BYTE_ORDER_MARK, split_fields, unquoted
from wavetally.sources.exports import RESPONDENTS_TABLE, TEXTS_TABLE
from wavetally.sources.records import IS_ACCEPTED, IS_REJECTED, RecordExport
from wavetally.sources.tables import read_table

SUMMARIES_PER_ROW = 256

# Prefixes that put the parser in each state: between records, at the start of a field,
# in an unquoted field and in a quoted field.
_PARSER_STATES = constant_array(["\n", ",", "x", '"'])

_UNQUOTED_PATTERN = r'(?:[^",\r\n][^,\r\n]*+)?+'
_QUOTED_PATTERN = r'(?:"[^"]*+")*+'
_FIELD_PATTERN = rf'(?:"[^"]*+"?+)*+{_UNQUOTED_PATTERN}'
_RECORD_PATTERN = literal(rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+")
_FIRST_UNFINISHED_PATTERN = literal(
    rf"(?s)\A(?:{_QUOTED_PATTERN}{_UNQUOTED_PATTERN}[,\r\n])*+{_QUOTED_PATTERN}(.?)"
)


def _compute_transitions(text: Sql) -> Sql:
    """Compute the end state (``leaves``) and new record count (``starts``) per start state."""
    end_state = rf"""CASE regexp_extract(seen, {_FIRST_UNFINISHED_PATTERN}, 1)
        WHEN '' THEN if(endswith(seen, '\n') OR endswith(seen, '\r'), 0, 1)
        WHEN '"' THEN 3 ELSE 2 END"""
    record_count = f"bigint(regexp_count(seen, {_RECORD_PATTERN}) - int(context > 0))"
    transition = let(
        "seen",
        f"lead_in || {text}",
        f"struct({end_state} AS leaves, {record_count} AS starts)",
    )
    return f"transform({_PARSER_STATES}, (lead_in, context) -> {transition})"


def _apply_transitions(summaries: Sql, before: Sql) -> Sql:
    """Apply consecutive transition summaries to the parser state and record count in ``before``."""
    merge_expr = "struct(one[at.leaves].leaves AS leaves, at.starts + one[at.leaves].starts AS starts)"
    return f"aggregate({summaries}, {before}, (at, one) -> {merge_expr})"


def _prefix_scan(summaries: DataFrame, size: int, folder: str) -> DataFrame:
    """Compute an exclusive prefix scan (``before``) of summaries by zero-based ``number``."""
    if size <= 1:
        return project(summaries, "number", before="struct(0 AS leaves, 0L AS starts)")
    children = project(summaries, "*", parent=f"number DIV {SUMMARIES_PER_ROW}")
    members_expr = "sort_array(collect_list(struct(number, summary))).summary"
    parents = summarize(children, ["parent"], members=members_expr).withColumnRenamed(
        "parent", "number"
    )
    parents = save(parents, join_path(folder, f"above-{size}"))

    combined_expr = _apply_transitions(
        "members", "struct(context AS leaves, 0L AS starts)"
    )
    merged_df = project(
        parents,
        "number",
        summary=f"transform({_PARSER_STATES}, (_, context) -> {combined_expr})",
    )
    scanned_df = parents.join(
        _prefix_scan(merged_df, -(-size // SUMMARIES_PER_ROW), folder), "number"
    )
    prefixes_expr = f"transform(members, (_, slot) -> {_apply_transitions('slice(members, 1, slot)', 'before')})"
    exploded_df = project(
        scanned_df, "number", f"posexplode({prefixes_expr}) AS (slot, before)"
    )
    return project(exploded_df, "before", number=f"number * {SUMMARIES_PER_ROW} + slot")


def split_records(blocks: DataFrame, folder: str) -> DataFrame:
    """Split blocks (``block_pos``, ``block_text``) into non-empty CSV records.

    Records are numbered from 1 in ``file_pos``. A record ends at a CR or LF outside quotes.
    Quotes open only at the start of a field.
    """
    blocks = blocks.where("block_text != ''")
    first_block = as_dimension(
        project(blocks, block_pos="min(block_pos)", is_first="true")
    )
    strip_bom_expr = f"regexp_replace(block_text, {literal('^' + BYTE_ORDER_MARK)}, '')"
    texts = project(
        blocks.join(first_block, "block_pos", "left"),
        "block_pos",
        text=f"if(is_first, {strip_bom_expr}, block_text)",
    )
    summaries = save(
        project(texts, "block_pos", summary=_compute_transitions("text")),
        join_path(folder, "read"),
    )
    ranked_df = with_global_row_number(
        summaries, ["block_pos"], "place", join_path(folder, "ranked")
    )
    ranked_df = project(ranked_df, "block_pos", "summary", number="place - 1")
    start_states = ranked_df.drop("summary").join(
        _prefix_scan(ranked_df, ranked_df.count(), folder), "number"
    )

    matches_expr = f"regexp_extract_all({_PARSER_STATES}[before.leaves] || text, {_RECORD_PATTERN}, 0)"
    joined_df = texts.join(
        as_dimension(start_states, join_path(folder, "starts")), "block_pos"
    )
    fragments = project(
        project(
            joined_df,
            "number",
            "before.*",
            f"posexplode({matches_expr}) AS (slot, piece)",
        ),
        "number",
        file_pos="starts + slot + int(leaves = 0)",
        piece="if(slot = 0 AND leaves > 0, substring(piece, 2), piece)",
    )
    concat_expr = (
        "array_join(sort_array(collect_list(struct(number, piece))).piece, '')"
    )
    return save(
        summarize(fragments, ["file_pos"], record_text=concat_expr),
        join_path(folder, "records"),
    )


def read_blocks(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """Read a single UTF-8 file in parallel, producing one block per line."""
    lines = spark.read.text(path, lineSep="\n")
    if len(lines.inputFiles()) != 1:
        raise InputError(f"{path} must be a single file")
    position_expr = (
        "struct(_metadata.file_block_start, monotonically_increasing_id() AS serial)"
    )
    # Input split boundaries depend on the available cores, so scan the file only once.
    lines = project(lines, "value", "_metadata.file_size", block_pos=position_expr)
    lines = save(lines, join_path(folder, "lines"))

    # Spark strips newlines and the BOM. Compare byte counts to detect a missing trailing newline.
    unterminated_expr = "max(file_size) - sum(octet_length(value) + 1) IN (-1, 2)"
    last_line = as_dimension(
        project(lines, block_pos="max(block_pos)", is_unended=unterminated_expr)
    )
    text = r"if(is_unended, value, value || '\n')"
    return project(
        lines.join(last_line, "block_pos", "left"), "block_pos", block_text=text
    )


def ingest_large_export(
    spark: SparkSession, export: DataFrame | str, output_dir: str
) -> DataFrame:
    """Ingest an export from a DataFrame of blocks or a file path, overwriting existing output.

    Writes ``question_texts``, ``respondents`` (``record_no`` and a string column per header field,
    with short records padded) and ``quarantine`` (raw records with invalid quoting or too many
    fields). Returns each respondent's ``record_no``, ``verdict`` and stored ``cells``.
    """
    with scratch_folder(spark, "large-export") as scratch_dir:
        blocks = (
            read_blocks(spark, export, scratch_dir)
            if isinstance(export, str)
            else export
        )
        records = split_records(blocks, scratch_dir)
        record_export = RecordExport.from_table(records)
        columns = list(
            column_names(record_export.header, taken=["record_no", "verdict"])
        )

        def parse_fields(fields: Sql) -> Sql:
            return f"transform({fields}, field -> nullif({unquoted('field')}, ''))"

        validated_df = project(
            record_export.check(),
            "*",
            record_no="file_pos - 2",
            cells=parse_fields("fields"),
        )
        validated_df = save(
            validated_df.drop("fields"), join_path(scratch_dir, "checked")
        )
        question_texts = project(
            records.where("file_pos = 2"),
            cells=parse_fields(split_fields("record_text")),
        )
        numbered_df = project(
            question_texts, "cells", column_no=f"explode(sequence(1, {len(columns)}))"
        )
        cell_exprs = {
            name: f"get(cells, {index})" for index, name in enumerate(columns)
        }
        tables = {
            TEXTS_TABLE: project(
                numbered_df, "column_no", header_text="get(cells, column_no - 1)"
            ),
            RESPONDENTS_TABLE: project(
                validated_df.where(IS_ACCEPTED), "record_no", "verdict", **cell_exprs
            ),
            "quarantine": validated_df.where(IS_REJECTED).select(
                "record_no", "verdict", "record_text"
            ),
        }
        write_tasks = (
            partial(save, table, join_path(output_dir, name))
            for name, table in tables.items()
        )
        _, accepted_df, rejected_df = run_in_parallel(spark, *write_tasks)

    array_expr = let(
        "stored", string_array([quoted(name) for name in columns]), "stored"
    )
    return project(accepted_df, "record_no", "verdict", cells=array_expr).unionByName(
        rejected_df.drop("record_text"), allowMissingColumns=True
    )


def large_export_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse ``export_blocks`` into records, save the accepted ones and quarantine the rest."""
    blocks = read_table(spark, data_dir, "export_blocks")
    return ingest_large_export(
        spark, blocks, output_dir or new_work_folder(spark, "large-export")
    )

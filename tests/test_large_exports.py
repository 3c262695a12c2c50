"""Test parallel parsing of large CSV exports. The malformed exports are synthetic."""

import random
import re
from itertools import pairwise

import pytest

from tests.support import expected_for, collect_sorted_tuples
from wavetally.cli import main
from wavetally.errors import InputError
from wavetally.operators.frames import create_literal_table
from wavetally.sources import blocks
from wavetally.sources.blocks import ingest_large_export, large_export_ingest
from wavetally.sources.schemas import SCHEMAS

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"


def reference_parse_records(text):
    """Parse CSV text into records of raw fields, one character at a time."""
    records = [[""]]
    in_quotes = False
    can_open_quote = True
    for char in text.removeprefix(BOM):
        if not in_quotes and char in "\r\n":
            records.append([""])
        elif not in_quotes and char == ",":
            records[-1].append("")
        else:
            records[-1][-1] += char
        toggles_quoting = char == '"' and (in_quotes or can_open_quote)
        in_quotes ^= toggles_quoting
        can_open_quote = toggles_quoting or char in ",\r\n"
    return [fields for fields in records if fields != [""]]


def reference_validate_records(text):
    header, _, *records = reference_parse_records(text)
    for record_no, fields in enumerate(records, 1):
        if any(
            field[:1] == '"' and not re.fullmatch(r'("[^"]*")+', field)
            for field in fields
        ):
            yield record_no, "bad_quoting", None
        elif len(fields) > len(header):
            yield record_no, "too_many_fields", None
        else:
            cells = [
                field[1:-1].replace('""', '"') if field[:1] == '"' else field
                for field in fields
            ]
            padding = [None] * (len(header) - len(fields))
            yield record_no, "short" if padding else "ok", [
                cell or None for cell in cells
            ] + padding


def make_malformed_export(seed):
    body = "".join(random.Random(seed).choices('aé😀,,"""\r\n\\ ', k=3000))
    return f'{BOM}"Q1\r\n",q2,Q2\r\n\r\nFirst?,"Second,""?"\n{body}\n"open'


def make_blocks_df(spark, text, n_splits):
    offsets = sorted(random.Random(n_splits).choices(range(len(text) + 1), k=n_splits))
    chunks = [text[start:end] for start, end in pairwise([0, 0, *offsets, len(text)])]
    rows = [(2**33 * i - 5, chunk) for i, chunk in enumerate(chunks)]
    return create_literal_table(spark, rows[::-1], **SCHEMAS["export_blocks"])


@pytest.mark.parametrize("cuts", [0, 2500])
def test_result_is_independent_of_block_boundaries(spark, tmp_path, monkeypatch, cuts):
    monkeypatch.setattr(blocks, "SUMMARIES_PER_ROW", 16)
    text = make_malformed_export(cuts)
    ingested_df = ingest_large_export(
        spark, make_blocks_df(spark, text, cuts), str(tmp_path)
    )
    assert collect_sorted_tuples(ingested_df) == list(reference_validate_records(text))

    records = reference_parse_records(text)
    rejected = [
        (n, status, ",".join(records[n + 1]))
        for n, status, cells in reference_validate_records(text)
        if not cells
    ]
    assert (
        collect_sorted_tuples(spark.read.parquet(str(tmp_path / "quarantine")))
        == rejected
    )
    question_texts = collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "question_texts"))
    )
    assert question_texts == [(1, "First?"), (2, 'Second,"?'), (3, None)]


def test_reads_single_file_in_multiple_splits(spark, tmp_path):
    text = make_malformed_export(7)
    (tmp_path / "export.csv").write_bytes(text.encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        main(["large-export", str(tmp_path / "export.csv"), str(tmp_path)])
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    accepted = [
        (record_no, status, *cells)
        for record_no, status, cells in reference_validate_records(text)
        if cells
    ]
    assert (
        collect_sorted_tuples(spark.read.parquet(str(tmp_path / "respondents")))
        == accepted
    )
    *_, last_rejected = collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "quarantine"))
    )
    assert last_rejected[-1].endswith('"open')


def test_malformed_header_quoting_raises_input_error(spark, tmp_path):
    with pytest.raises(InputError, match="header"):
        ingest_large_export(
            spark, make_blocks_df(spark, '"Q1"x,Q2\na,b\n', 2), str(tmp_path)
        )


def test_query_matches_sequential_reference_parser(spark, small_dir):
    full_text_sql = "SELECT string_agg(block_text, '' ORDER BY block_pos) AS text FROM export_blocks"
    (export,) = expected_for(small_dir).query(full_text_sql)
    assert collect_sorted_tuples(large_export_ingest(spark, small_dir)) == list(
        reference_validate_records(export["text"])
    )

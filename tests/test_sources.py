"""Tests for CSV exports, lookup files and raw records. All file contents are synthetic."""

import csv
import gzip
import io
import re
from pathlib import Path

import pytest
from tests.support import assert_same_rows, expected_for, collect_sorted_tuples
from wavetally.errors import InputError
from wavetally.operators.frames import create_literal_table
from wavetally.sources.records import (
    RecordExport,
    export_record_answers,
    export_record_validation,
)
from wavetally.sources.schemas import SCHEMAS
from wavetally.sources.tables import read_table


def to_csv_text(records, line_terminator="\n"):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(records)
    return buffer.getvalue()


def read_output_bytes(output_dir: Path) -> bytes:
    return b"".join(file.read_bytes() for file in sorted(output_dir.glob("part-*")))


def parse_csv_strict(text):
    """Parse one record with Python's CSV reader, masking line breaks so they do not end it."""
    try:
        return (
            next(csv.reader([re.sub("[\r\n]", "_", text)], strict=True), None) or None
        )
    except csv.Error:
        return None


def test_field_counts_match_strict_csv_reader(spark, awkward_dir):
    records = sorted(read_table(spark, awkward_dir, "export_records").collect())[2:]
    expected = [
        (pos, (fields := parse_csv_strict(text)) and len(fields))
        for pos, text in records
    ]
    validation_df = export_record_validation(spark, awkward_dir)
    assert (
        collect_sorted_tuples(validation_df.select("file_pos", "field_count"))
        == expected
    )
    assert validation_df.select("verdict").distinct().count() == 5


@pytest.mark.parametrize("job", [export_record_validation, export_record_answers])
def test_malformed_records_are_quarantined_unchanged(spark, awkward_dir, tmp_path, job):
    job(spark, awkward_dir, str(tmp_path))
    expected = expected_for(awkward_dir).rows(
        "export_record_validation",
        "file_pos, verdict, record_text",
        "NATURAL JOIN export_records WHERE verdict IN ('bad_quoting', 'too_many_fields')",
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "quarantine")), expected)


@pytest.mark.parametrize(
    "header", [[], [""], ["\N{ZERO WIDTH NO-BREAK SPACE}"], ['"Q1,Q2']]
)
def test_missing_or_malformed_header_is_rejected(spark, header):
    records_df = create_literal_table(
        spark, enumerate(header), **SCHEMAS["export_records"]
    )
    with pytest.raises(InputError, match="header"):
        RecordExport.from_table(records_df)

"""Parsing of exports delivered as a table of raw, possibly malformed CSV records.

The table has ``file_pos`` and ``record_text``. The first record is the header and the second
holds the question texts. Records are validated and split by regular expressions in the JVM.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wavetally.errors import InputError
from wavetally.folders import join_path, save, materialize, new_work_folder
from wavetally.functions.cells import is_answer
from wavetally.functions.sql import Sql, constant_array, literal, is_in
from wavetally.operators.frames import project
from wavetally.operators.numbering import FileExtent, plan_numbering
from wavetally.operators.reshape import explode_array
from wavetally.parallel import run_in_parallel
from wavetally.settings import MISSING_TOKENS
from wavetally.sources.csv_files import BYTE_ORDER_MARK, split_fields, unquoted
from wavetally.sources.tables import read_table
from wavetally.waves import question_code, question_type

IS_ACCEPTED: Sql = is_in("verdict", ("ok", "short"))
IS_REJECTED: Sql = is_in("verdict", ("bad_quoting", "too_many_fields"))


@dataclass(frozen=True)
class RecordExport:
    """An export's header fields, and the data records that follow the question text row."""

    header: list[str]
    body: DataFrame

    @classmethod
    def from_table(cls, records: DataFrame) -> "RecordExport":
        """Read the columns from the header record, which must be present and correctly quoted."""
        strip_bom_expr = (
            f"regexp_replace(record_text, {literal('^' + BYTE_ORDER_MARK)}, '')"
        )
        header_rows = project(
            records.orderBy("file_pos").limit(2),
            "file_pos",
            fields=f"transform({split_fields(strip_bom_expr)}, field -> {unquoted('field')})",
        ).collect()
        if not header_rows or header_rows[0].fields is None:
            raise InputError(
                "the export's header record is absent, empty or badly quoted"
            )
        return cls(
            header_rows[0].fields,
            records.where(f"file_pos > {header_rows[-1].file_pos}L"),
        )

    def check(self) -> DataFrame:
        """Return each record's ``verdict``, with its fields if accepted or raw text if rejected."""
        num_columns = len(self.header)
        validated_df = project(
            self.body,
            "*",
            fields=split_fields("record_text"),
            field_count="array_size(fields)",
            verdict=f"""CASE WHEN record_text = '' THEN 'empty'
                WHEN fields IS NULL THEN 'bad_quoting'
                WHEN field_count > {num_columns} THEN 'too_many_fields'
                WHEN field_count < {num_columns} THEN 'short'
                ELSE 'ok' END""",
        )
        return project(
            validated_df,
            "file_pos",
            "verdict",
            "field_count",
            fields=f"if({IS_ACCEPTED}, fields, NULL)",
            record_text=f"if({IS_REJECTED}, record_text, NULL)",
        )


def quarantine_records(validated_df: DataFrame, path: str) -> DataFrame:
    """Write the rejected records unchanged, with their position and validation result."""
    return save(
        validated_df.where(IS_REJECTED).select("file_pos", "verdict", "record_text"),
        path,
    )


def melt_records(
    validated_df: DataFrame,
    header: list[str],
    missing_tokens: tuple[str, ...] = MISSING_TOKENS,
) -> DataFrame:
    """Assign respondent IDs to accepted records and unpivot to one row per answered field."""
    accepted_df = project(
        validated_df.where(IS_ACCEPTED), "file_pos", "fields", export_no="0"
    )
    extent = accepted_df.selectExpr(
        "count(*)", "coalesce(min(file_pos) - 1, 0)", "coalesce(max(file_pos), 0)"
    ).first()
    numbering = plan_numbering(accepted_df, "export_no", {0: FileExtent(*extent)})
    fields = explode_array(
        numbering.apply(accepted_df, "respondent_id"), "fields", "field", "field != ''"
    )
    return project(
        fields,
        "respondent_id",
        column_no="slot + 1",
        question_index=f"{constant_array(map(question_code, header))}[slot]",
        question_type=f"{constant_array(map(question_type, header))}[slot]",
        response=unquoted("field"),
    ).where(is_answer("response", missing_tokens))


def export_record_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each record's field count and quoting. Write malformed ones to ``quarantine``."""
    export = RecordExport.from_table(read_table(spark, data_dir, "export_records"))
    validated_df = materialize(export.check().drop("fields"))
    quarantine_records(
        validated_df,
        join_path(output_dir or new_work_folder(spark, "records"), "quarantine"),
    )
    return validated_df.drop("record_text")


def export_record_answers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return accepted records' answers in long format. Write malformed ones to ``quarantine``."""
    export = RecordExport.from_table(read_table(spark, data_dir, "export_records"))
    validated_df = materialize(export.check())
    path = join_path(output_dir or new_work_folder(spark, "records"), "quarantine")
    answers, _ = run_in_parallel(
        spark,
        lambda: melt_records(validated_df, export.header),
        lambda: quarantine_records(validated_df, path),
    )
    return answers

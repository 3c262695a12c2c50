"""Column names and types for input tables with a fixed schema."""

from collections.abc import Mapping, Sequence

from wavetally.functions.sql import quoted
from wavetally.rules import CODE_PREFIX

Schema = Mapping[str, str]

CROSSWALK = "question_crosswalk"

SCHEMAS: Mapping[str, Schema] = {
    "answer_recodes": {
        "question": "string",
        "raw_answer": "string",
        "clean_answer": "string",
    },
    "country_areas": {"country": "string", "area": "string", "local_name": "string"},
    "country_fixes": {
        "fix_kind": "string",
        "country_name": "string",
        "fix_value": "string",
    },
    "export_blocks": {"block_pos": "bigint", "block_text": "string"},
    "export_records": {"file_pos": "bigint", "record_text": "string"},
    "gdp_points": {"geo_code": "string", "obs_year": "int", "gdp_pcap": "double"},
    "geo_entities": {
        "geo_code": "string",
        "geo_name": "string",
        "latitude": "double",
        "longitude": "double",
    },
    "usd_rates": {
        "entry_no": "bigint",
        "currency_unit": "string",
        "usd_per_unit": "double",
    },
    "wage_observations": {
        "ref_area_label": "string",
        "obs_year": "int",
        "classif1_label": "string",
        "obs_value": "double",
        "note_indicator_label": "string",
    },
}


def build_crosswalk_schema(years: Sequence[int]) -> Schema:
    """Build the crosswalk schema, which includes one code column per wave."""
    return {
        "sort_no": "bigint",
        "category": "string",
        "display_name": "string",
        "col_eng": "string",
        "question_type": "string",
        "analysis_note": "string",
        "question_description": "string",
        **{f"{CODE_PREFIX}{year}": "string" for year in sorted(years, reverse=True)},
        "local_text": "string",
    }


def get_schema(table_name: str, years: Sequence[int]) -> Schema:
    """Return the table's schema for a study with the given wave years."""
    return (
        build_crosswalk_schema(years)
        if table_name == CROSSWALK
        else SCHEMAS[table_name]
    )


def to_ddl(schema: Schema) -> str:
    """Format a schema as a DDL string for Spark readers."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in schema.items()
    )

"""Manually maintained study rules: the crosswalk, answer recodes and country corrections.

Rules are job parameters. They determine which columns a plan reads and are inlined as literals
in its expressions, so they need no join and also work on streaming DataFrames.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, Row

from wavetally.errors import InputError
from wavetally.functions.sql import Sql, replace_values, switch

MAX_RULES = 100_000
NOT_ASKED = "-"
CODE_PREFIX = "code_"


def _collect_rule_rows(table: DataFrame) -> list[Row]:
    rows = table.limit(MAX_RULES + 1).collect()
    if len(rows) > MAX_RULES:
        raise InputError(
            f"the rule table {table.columns} has more than {MAX_RULES} rows"
        )
    return rows


@dataclass(frozen=True)
class CrosswalkEntry:
    """A canonical question of type S (single) or M (multi-select), with its code by year."""

    name: str
    category: str
    display_name: str
    question_type: str
    codes: Mapping[int, str]


@dataclass(frozen=True)
class Crosswalk:
    """The canonical questions in order of precedence, and their source table."""

    entries: Sequence[CrosswalkEntry]
    table: DataFrame

    @classmethod
    def from_table(cls, table: DataFrame) -> "Crosswalk":
        """Read a table with one ``code_<year>`` column per wave, ordered by ``sort_no``."""
        year_by_column = {
            column: int(column.removeprefix(CODE_PREFIX))
            for column in table.columns
            if column.startswith(CODE_PREFIX)
        }
        entries = [
            CrosswalkEntry(
                name=row.col_eng,
                category=row.category,
                display_name=row.display_name,
                question_type=row.question_type,
                codes={
                    year: row[column]
                    for column, year in year_by_column.items()
                    if row[column] != NOT_ASKED
                },
            )
            for row in sorted(_collect_rule_rows(table), key=lambda row: row.sort_no)
        ]
        return cls(entries, table)

    @cached_property
    def by_name(self) -> dict[str, CrosswalkEntry]:
        """The first entry for each canonical question, keyed by name."""
        return {entry.name: entry for entry in reversed(self.entries)}

    @property
    def questions(self) -> list[str]:
        """The names of all canonical questions."""
        return sorted(self.by_name)

    @property
    def multi_select_questions(self) -> list[str]:
        """The names of the canonical multi-select questions."""
        return sorted(
            {entry.name for entry in self.entries if entry.question_type == "M"}
        )

    def names(self, year: int) -> dict[str, str]:
        """Map a wave's codes to canonical names, using the first entry for duplicate codes."""
        wave_entries = [entry for entry in self.entries if year in entry.codes]
        return {entry.codes[year]: entry.name for entry in reversed(wave_entries)}


@dataclass(frozen=True)
class Recodes:
    """Exact-match answer replacements per canonical question, applied once without chaining."""

    by_question: Mapping[str, Mapping[str, str]] = field(default_factory=dict)

    @classmethod
    def from_table(cls, table: DataFrame) -> "Recodes":
        """Read a table of ``question``, ``raw_answer`` and ``clean_answer``."""
        by_question: dict[str, dict[str, str]] = {}
        for row in _collect_rule_rows(table):
            by_question.setdefault(row.question, {})[row.raw_answer] = row.clean_answer
        return cls(by_question)

    def for_question(self, question: str, answer: Sql) -> Sql:
        """Build an expression that recodes answers to the given question."""
        return replace_values(answer, self.by_question.get(question, {}))

    def for_rows(self, question: Sql, answer: Sql) -> Sql:
        """Build a recode expression for a long-format table, where the question varies by row."""
        branches = {name: self.for_question(name, answer) for name in self.by_question}
        return switch(question, branches, default=answer)


@dataclass(frozen=True)
class CountryFixes:
    """Mappings from external country names to the survey's names, and fallback currencies."""

    gdp_names: Mapping[str, str] = field(default_factory=dict)
    wage_names: Mapping[str, str] = field(default_factory=dict)
    currencies: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_table(cls, table: DataFrame) -> "CountryFixes":
        """Read a table of ``fix_kind``, ``country_name`` and ``fix_value``."""
        rows = _collect_rule_rows(table)

        def get_fixes(kind: str) -> dict[str, str]:
            return {
                row.country_name: row.fix_value for row in rows if row.fix_kind == kind
            }

        return cls(get_fixes("gdp_name"), get_fixes("wage_name"), get_fixes("currency"))


def usd_rates_from_table(table: DataFrame) -> dict[str, float]:
    """Read each currency's latest USD-per-unit rate, omitting the currency if that rate is NaN."""
    entries = sorted(_collect_rule_rows(table), key=lambda row: row.entry_no)
    latest_rates = {row.currency_unit: row.usd_per_unit for row in entries}
    return {
        currency: rate
        for currency, rate in latest_rates.items()
        if not math.isnan(rate)
    }


@dataclass(frozen=True)
class Rules:
    """The inputs to a harmonized build that are passed as parameters rather than as files."""

    recodes: Recodes = field(default_factory=Recodes)
    country_fixes: CountryFixes = field(default_factory=CountryFixes)
    usd_rates: Mapping[str, float] = field(default_factory=dict)

"""The raw data model: one wide table per wave of the questionnaire."""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavetally.functions.cells import join_answers, pack_answers, split_answers
from wavetally.functions.sql import (
    Sql,
    constant_array,
    quoted,
    replace_values,
    switch,
    string_array,
)
from wavetally.operators.codebooks import learn_codebooks, swap_codes
from wavetally.operators.frames import project, union_all
from wavetally.operators.numbering import FileExtent, NumberingPlan, plan_numbering
from wavetally.settings import DEFAULT_SETTINGS, Settings

SINGLE_CHOICE = "Single Choice"
MULTIPLE_SELECTION = "Multiple selection"

Step = Callable[[DataFrame], DataFrame]

_HEADER_PATTERN = re.compile(r"(?P<number>[^_]*)(?:_(?P<letter>[A-Z])(?=_|\Z))?")


def question_code(header: str) -> str:
    """Extract a header's question code: Q7 for ``Q7_Part_1``, Q29A for ``Q29_A_Part_1``."""
    return "".join(_HEADER_PATTERN.match(header).groups(default=""))


def question_type(header: str) -> str:
    """Classify a header as a single-choice question or an option of a multi-select question."""
    return MULTIPLE_SELECTION if "_" in header else SINGLE_CHOICE


@dataclass(frozen=True)
class Cell:
    """An expression over a wave's row that may hold an answer to ``question``."""

    question: str
    sql: Sql


@dataclass(frozen=True)
class Wave:
    """One year's survey export.

    ``respondents`` has ``file_pos`` and one string column per question or option. ``texts``
    holds the ``header_text`` of each ``column_no``. A streaming wave has neither ``texts``
    nor an ``extent``, so it cannot be catalogued or numbered.
    """

    year: int
    respondents: DataFrame
    texts: DataFrame | None = None
    extent: FileExtent | None = None

    @classmethod
    def from_table(cls, year: int, df: DataFrame) -> "Wave":
        """Split a wide table into header texts (the first row by ``file_pos``) and respondents."""
        row_count, min_pos, max_pos = df.selectExpr(
            "count(*)", "coalesce(min(file_pos), 0)", "coalesce(max(file_pos), 0)"
        ).first()
        cells = string_array(
            [quoted(name) for name in df.columns if name != "file_pos"]
        )
        # Positions are unique, so the scan can stop at the first match.
        header_df = project(df.where(f"file_pos = {min_pos}L"), cells=cells).limit(1)
        texts_df = project(header_df, "posexplode(cells) AS (slot, header_text)")
        return cls(
            year,
            respondents=df.where(f"file_pos > {min_pos}L"),
            texts=project(texts_df, "slot + 1 AS column_no", "header_text"),
            extent=FileExtent(size=max(row_count - 1, 0), after=min_pos, last=max_pos),
        )

    def where(self, condition: Sql) -> "Wave":
        """Return the wave filtered to matching respondents, with its extent size updated."""
        df = self.respondents.where(condition)
        return replace(
            self, respondents=df, extent=replace(self.extent, size=df.count())
        )

    @cached_property
    def headers(self) -> list[str]:
        """The names of the answer columns, in table order."""
        return [name for name in self.respondents.columns if name != "file_pos"]

    @cached_property
    def cells(self) -> list[Cell]:
        """The answer columns paired with their question codes, in table order."""
        return [
            Cell(question_code(name.upper()), quoted(name)) for name in self.headers
        ]

    @cached_property
    def cells_by_code(self) -> dict[str, list[Sql]]:
        """The answer columns grouped by question code, in order of first appearance."""
        return group_cells(self.cells)


WaveField = Callable[[Wave], Sql]
Cells = Callable[[Wave], Sequence[Cell]]


def group_cells(cells: Sequence[Cell]) -> dict[str, list[Sql]]:
    """Group cell expressions by question, preserving their order."""
    grouped: dict[str, list[Sql]] = {}
    for cell in cells:
        grouped.setdefault(cell.question, []).append(cell.sql)
    return grouped


def with_sentinel_row(df: DataFrame) -> DataFrame:
    """Step for ``Waves.melt``: add a null-question sentinel row per respondent for counting."""
    struct_args = (
        f"'{name}', array_append(packed.{name}, NULL)" for name in ("tags", "responses")
    )
    return df.withColumn("packed", F.expr(f"named_struct({', '.join(struct_args)})"))


@dataclass(frozen=True)
class Waves:
    """The waves of one questionnaire, read as a single table whose ids start at ``first_id``."""

    members: Sequence[Wave]
    settings: Settings = DEFAULT_SETTINGS
    first_id: int = 0

    def __iter__(self) -> Iterator[Wave]:
        return iter(sorted(self.members, key=lambda wave: wave.year))

    @property
    def spark(self) -> SparkSession:
        """The session that the waves belong to."""
        return self.members[0].respondents.sparkSession

    @property
    def years(self) -> list[int]:
        """The years of the waves, ascending."""
        return [wave.year for wave in self]

    def only(self, year: int) -> "Waves":
        """Filter the collection to the wave for ``year``."""
        return replace(self, members=[wave for wave in self if wave.year == year])

    def stack(self, **fields: WaveField) -> DataFrame:
        """Union the waves into one row per respondent: ``surveyed_in``, ``file_pos`` and fields.

        Each field's expression is built per wave schema, and only referenced columns are read.
        """
        return union_all(
            project(
                wave.respondents,
                f"{wave.year} AS surveyed_in",
                "file_pos",
                **{name: field(wave) for name, field in fields.items()},
            )
            for wave in self
        )

    @cached_property
    def numbering(self) -> NumberingPlan:
        """The plan for numbering respondents within each wave, computed on first access."""
        extents = {wave.year: wave.extent for wave in self}
        return plan_numbering(self.stack(), "surveyed_in", extents)

    def numbered(self, stacked_df: DataFrame) -> DataFrame:
        """Add ``respondent_id`` (1-based per wave) and a global ``id`` to an unfiltered stack."""
        id_offsets, next_id = {}, self.first_id
        for wave in self:
            id_offsets[wave.year] = f"{next_id}L"
            next_id += wave.extent.size
        df = self.numbering.apply(stacked_df, "respondent_id")
        return project(
            df, "*", id=f"{switch('surveyed_in', id_offsets)} + respondent_id - 1"
        )

    def _by_wave(self, stacked_df: DataFrame) -> list[DataFrame]:
        return [stacked_df.where(f"surveyed_in = {year}") for year in self.years]

    def number_labelled(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Apply ``numbered``, dictionary-encoding common labels in ``columns`` for the shuffle."""
        if not (columns and self.numbering.range_key):
            return self.numbered(df)
        codebooks = learn_codebooks(
            self._by_wave(df), string_array([*map(quoted, columns)])
        )
        swap_exprs = {
            name: F.expr(replace_values(quoted(name), codebook))
            for name, codebook in zip(columns, codebooks, strict=False)
        }
        return self.numbered(df.withColumns(swap_exprs)).withColumns(swap_exprs)

    def pack(
        self, grouped: Mapping[str, Sequence[Sql]], questions: Sequence[str]
    ) -> Sql:
        """Pack the answered cells of a row, tagging each with its index in ``questions``."""
        tags = [
            questions.index(question)
            for question, group in grouped.items()
            for _ in group
        ]
        cell_exprs = [cell for group in grouped.values() for cell in group]
        return pack_answers(cell_exprs, tags, self.settings.missing_tokens)

    def number_packed(self, df: DataFrame) -> DataFrame:
        """Step for ``melt``: apply ``numbered``, shuffling a respondent's answers as one string."""
        if not self.numbering.range_key:
            return self.numbered(df)
        codebooks = learn_codebooks(
            self._by_wave(df), "packed.responses", "packed.tags[at]"
        )
        codes = swap_codes("packed.responses", codebooks, "packed.tags[at]")
        coded_df = project(df, "*", tags="packed.tags", texts=join_answers(codes))
        responses = swap_codes(split_answers("texts"), codebooks, "tags[at]")
        sql = f"named_struct('tags', tags, 'responses', {responses})"
        return project(self.numbered(coded_df.drop("packed")), "*", packed=sql).drop(
            "tags", "texts"
        )

    def melt(
        self,
        cells: Cells = lambda wave: wave.cells,
        prepare: Step = lambda df: df,
        only_if: WaveField = lambda wave: "true",
        **fields: WaveField,
    ) -> DataFrame:
        """Unpivot the stack to one row per answered cell, with ``question_index`` and ``response``.

        ``prepare`` runs while there is still one row per respondent, when numbering, filtering
        and joining are cheapest. Respondents who fail ``only_if`` are still passed to
        ``prepare``, but with their answers set to null.
        """
        return self._unpacked(cells, prepare, only_if, fields).drop(
            "packed", "slot", "tag"
        )

    def melt_in_context(self, cells: Cells = lambda wave: wave.cells) -> DataFrame:
        """Melt the waves, adding each answer's position among the respondent's answers.

        ``siblings`` holds all their answers to the question, ``sibling_no`` is this answer's
        1-based position in it, and ``is_final`` marks the last answer to their last question.
        """
        start = "int(array_position(packed.tags, tag))"
        length = "size(packed.tags) - size(array_remove(packed.tags, tag))"
        return project(
            self._unpacked(cells, lambda df: df, lambda wave: "true", {}),
            "surveyed_in",
            "question_index",
            "response",
            siblings=f"slice(packed.responses, {start}, {length})",
            sibling_no=f"slot + 2 - {start}",
            is_final="slot + 1 = size(packed.tags)",
        )

    def _unpacked(
        self,
        cells: Cells,
        prepare: Step,
        only_if: WaveField,
        fields: dict[str, WaveField],
    ) -> DataFrame:
        cells_by_year = {wave.year: group_cells(cells(wave)) for wave in self}
        questions = sorted(set().union(*cells_by_year.values()))

        def build_packed_expr(wave: Wave) -> Sql:
            return f"if({only_if(wave)}, {self.pack(cells_by_year[wave.year], questions)}, NULL)"

        prepared_df = prepare(self.stack(**fields, packed=build_packed_expr))
        answers_df = project(
            prepared_df, "*", "posexplode(packed.responses) AS (slot, response)"
        )
        question_expr = f"{constant_array(questions)}[tag]"
        return project(
            answers_df, "*", tag="packed.tags[slot]", question_index=question_expr
        )

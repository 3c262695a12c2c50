"""The harmonized data model: waves with a crosswalk and recode rules applied.

A wide row already holds all of a respondent's answers. Profiles, selections and tool
stacks are therefore expressions over that row, and none of them needs a shuffle.
"""

from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavetally.functions.cells import filter_answers, has_any_answer, is_answer
from wavetally.functions.classify import cohort_label
from wavetally.functions.sql import (
    NULL_TEXT,
    Sql,
    constant_array,
    literal,
    string_array,
)
from wavetally.operators.frames import project
from wavetally.operators.reshape import explode_array
from wavetally.rules import Crosswalk, Recodes
from wavetally.settings import AnswerPromotion, Settings
from wavetally.waves import Cell, Step, Wave, WaveField, Waves, group_cells


def _split_promoted_cells(
    cells: Sequence[Cell], promotion: AnswerPromotion
) -> Iterator[Cell]:
    """Split each source question cell in two, moving the promoted answer to its target question."""
    answer = literal(promotion.answer)
    new_answer = literal(promotion.to_answer)
    for cell in cells:
        if cell.question == promotion.question:
            yield Cell(cell.question, f"if({cell.sql} = {answer}, NULL, {cell.sql})")
            yield Cell(
                promotion.to_question, f"if({cell.sql} = {answer}, {new_answer}, NULL)"
            )
        else:
            yield cell


class HarmonizedForm:
    """SQL expressions that extract harmonized answers from a row of one wave."""

    def __init__(
        self, wave: Wave, crosswalk: Crosswalk, recodes: Recodes, settings: Settings
    ):
        self._recodes = recodes
        self.settings = settings
        self._durations = [
            cell for cell in wave.cells if cell.question in settings.duration_codes
        ]
        names_by_code = crosswalk.names(wave.year)
        self.cells = [
            Cell(names_by_code.get(cell.question, cell.question), cell.sql)
            for cell in wave.cells
            if cell not in self._durations
        ]
        for promotion in settings.promotions:
            if promotion.year == wave.year:
                self.cells = list(_split_promoted_cells(self.cells, promotion))
        self._by_question = group_cells(self.cells)

    def duration(self) -> Sql:
        """Return the seconds spent on the form, as a raw string."""
        return self._durations[0].sql if self._durations else NULL_TEXT

    def has_answers(self) -> Sql:
        """Return whether the respondent answered any question, ignoring the duration."""
        return has_any_answer(
            [cell.sql for cell in self.cells], self.settings.missing_tokens
        )

    def answer(self, question: str) -> Sql:
        """Return a question's cleaned answer: null if missing, the minimum if there are several."""
        cleaned = [
            f"if({is_answer(cell, self.settings.missing_tokens)}, "
            f"{self._recodes.for_question(question, cell)}, NULL)"
            for cell in self._by_question.get(question, [NULL_TEXT])
        ]
        return cleaned[0] if len(cleaned) == 1 else f"least({', '.join(cleaned)})"

    def job_title_group(self) -> Sql:
        """Return a label indicating whether the respondent's job title is in the data cohort."""
        return cohort_label(self.answer("job_title"), self.settings.cohort_titles)

    def selection(self, question: str) -> Sql:
        """Return the distinct cleaned answers to a question, as a sorted array."""
        cleaned = self._cleaned(question)
        has_multiple_cells = len(self._by_question.get(question, [])) > 1
        return (
            f"sort_array(array_distinct({cleaned}))" if has_multiple_cells else cleaned
        )

    def tagged_answers(self, questions: Sequence[str]) -> Sql:
        """Return the distinct answers to ``questions`` as a sorted array of ``question=answer``."""
        arrays = [
            self._cleaned(question, prefix=f"{question}=") for question in questions
        ]
        return f"sort_array(array_distinct(concat({', '.join(arrays or [string_array([])])})))"

    def _cleaned(self, question: str, prefix: str = "") -> Sql:
        cells = string_array(self._by_question.get(question, []))
        answers = filter_answers(cells, self.settings.missing_tokens)
        label = self._recodes.for_question(question, "given")
        if prefix:
            label = f"{literal(prefix)} || {label}"
        return (
            answers if label == "given" else f"transform({answers}, given -> {label})"
        )


Field = Callable[[HarmonizedForm], Sql]


@dataclass(frozen=True)
class Study:
    """Survey waves and the rules that harmonize them.

    Its methods take the names of single-choice questions, each of which becomes a column,
    and additional named fields defined as functions of a ``HarmonizedForm``.
    """

    waves: Waves
    crosswalk: Crosswalk
    recodes: Recodes

    @property
    def spark(self) -> SparkSession:
        """The session that the study belongs to."""
        return self.waves.spark

    @property
    def settings(self) -> Settings:
        """The questionnaire settings."""
        return self.waves.settings

    @cached_property
    def _forms(self) -> dict[int, HarmonizedForm]:
        return {
            wave.year: HarmonizedForm(wave, self.crosswalk, self.recodes, self.settings)
            for wave in self.waves
        }

    def _wave_fields(
        self, questions: Sequence[str], fields: dict[str, Field]
    ) -> dict[str, WaveField]:
        def to_wave_field(field: Field) -> WaveField:
            return lambda wave: field(self._forms[wave.year])

        answer_fields = {
            name: partial(HarmonizedForm.answer, question=name) for name in questions
        }
        return {
            name: to_wave_field(field)
            for name, field in (answer_fields | fields).items()
        }

    def sheet(self, *questions: str, **fields: Field) -> DataFrame:
        """Return one row per submission, including empty ones, reading only required columns."""
        return self.waves.stack(**self._wave_fields(questions, fields))

    def respondents(
        self, *questions: str, numbered: bool = False, **fields: Field
    ) -> DataFrame:
        """Return the ``sheet`` without empty submissions, adding ids if ``numbered``.

        Detecting empty submissions reads every column. A plan that later filters on an
        answer anyway should start from ``sheet``.
        """
        df = self.sheet(*questions, **fields, has_answers=HarmonizedForm.has_answers)
        if numbered:
            df = self.waves.number_labelled(df, questions)
        return df.where("has_answers").drop("has_answers")

    def answers(
        self,
        *questions: str,
        only: Collection[str] | None = None,
        prepare: Step = lambda df: df,
        **fields: Field,
    ) -> DataFrame:
        """Melt the ``sheet`` to one row per cleaned answer, for all questions or those in ``only``.

        ``prepare`` is applied to the sheet before it is melted, as in ``Waves.melt``.
        """

        def select_cells(wave: Wave) -> list[Cell]:
            all_cells = self._forms[wave.year].cells
            return [cell for cell in all_cells if only is None or cell.question in only]

        melted_df = self.waves.melt(
            select_cells, prepare, **self._wave_fields(questions, fields)
        )
        recode_expr = self.recodes.for_rows("question_index", "response")
        return melted_df.withColumn("response", F.expr(recode_expr))

    def selections(
        self,
        *questions: str,
        of: Sequence[str],
        prepare: Step = lambda df: df,
        **fields: Field,
    ) -> DataFrame:
        """Explode the ``sheet`` to one row and ``selection`` per answered question in ``of``."""

        def pack_selections(form: HarmonizedForm) -> Sql:
            return string_array(
                [form.selection(question) for question in of] or [string_array([])]
            )

        packed_df = self.sheet(*questions, **fields, lists=pack_selections)
        df = explode_array(
            prepare(packed_df), "lists", "selection", keep="size(selection) > 0"
        )
        return project(df, "*", question_index=f"{constant_array(of)}[slot]").drop(
            "slot"
        )

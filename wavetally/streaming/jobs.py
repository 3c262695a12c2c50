"""Tables that are updated incrementally as submissions arrive.

The jobs use the same expressions as the batch plans. Late submissions are always accepted, so
there are no watermarks; the only state is one count per distinct answer.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wavetally.folders import join_path
from wavetally.functions.classify import IS_COHORT
from wavetally.functions.sql import NULL_TEXT, over
from wavetally.operators.frames import project, summarize
from wavetally.operators.joins import as_dimension
from wavetally.operators.ranking import top_answers
from wavetally.plans.enrichment import PAY_QUESTIONS, flag_salaries
from wavetally.session import temporary_conf
from wavetally.streaming.sinks import BatchFolders, UpsertTable
from wavetally.study import HarmonizedForm, Study
from wavetally.waves import Waves


class StreamingTable(ABC):
    """Base class for a streaming query and its output table.

    ``output_dir`` holds the data in ``table`` and the checkpoint in ``progress``. A job restarted
    on the same directory resumes from the checkpoint and processes each submission exactly once.
    """

    def __init__(self, stream_df: DataFrame, output_dir: str):
        self.rows = stream_df
        self.table_dir = join_path(output_dir, "table")
        self.progress_dir = join_path(output_dir, "progress")

    @property
    def spark(self) -> SparkSession:
        """The session that runs the stream."""
        return self.rows.sparkSession

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the last committed batch."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Return a stream writer configured with the sink."""

    def start(
        self, interval: str = "1 minute", partitions: int | None = None
    ) -> StreamingQuery:
        """Start a background query that updates the table every ``interval``.

        ``partitions`` sets the number of state store partitions, which cannot change after the
        first run. It defaults to the session's number of shuffle partitions.
        """
        return self._start(partitions, processingTime=interval)

    def catch_up(self, partitions: int | None = None) -> None:
        """Process all currently available data, then stop."""
        self._start(partitions, availableNow=True).awaitTermination()

    def _start(self, partitions: int | None, **trigger: str | bool) -> StreamingQuery:
        conf_key = "spark.sql.shuffle.partitions"
        with temporary_conf(
            self.spark, conf_key, str(partitions or self.spark.conf.get(conf_key))
        ):
            return (
                self._writer()
                .trigger(**trigger)
                .start(checkpointLocation=self.progress_dir)
            )


class AppendOnlyTable(StreamingTable):
    """An append-only Parquet table. Spark's file sink commits each batch exactly once."""

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        return self.spark.read.schema(self.rows.schema).parquet(self.table_dir)

    def _writer(self) -> DataStreamWriter:
        return self.rows.writeStream.format("parquet").option("path", self.table_dir)


class StreamingAnswers(AppendOnlyTable):
    """The harmonized answers, keyed by ``file_pos`` because ids require the complete input."""

    def __init__(self, study: Study, output_dir: str):
        columns = ("surveyed_in", "file_pos", "question_index", "response")
        super().__init__(study.answers().select(*columns), output_dir)


class StreamingSalaryFlags(AppendOnlyTable):
    """Each respondent's salary flag, based on a lookup of ``annual_salary`` by ``country``."""

    def __init__(self, study: Study, country_wages_df: DataFrame, output_dir: str):
        flagged_df = flag_salaries(
            study.respondents(
                *PAY_QUESTIONS, job_title_group=HarmonizedForm.job_title_group
            ),
            as_dimension(country_wages_df.select("country", "annual_salary")),
            study.settings.salary_limits,
        )
        columns = (
            "country",
            "job_title_group",
            "salary_mean",
            "reason",
            "salary_group",
        )
        super().__init__(
            flagged_df.select("surveyed_in", "file_pos", *columns), output_dir
        )


class StreamingAnswerCounts(StreamingTable):
    """The number of raw answers per wave, question and response."""

    def __init__(self, waves: Waves, output_dir: str):
        keys = ["responded_in", "question_index", "response"]
        answers_df = waves.melt().withColumnRenamed("surveyed_in", "responded_in")
        super().__init__(
            summarize(answers_df, keys, response_count="count(*)"), output_dir
        )
        self._table = UpsertTable(
            BatchFolders(self.table_dir, dict(self.rows.dtypes)), keys
        )

    def read(self) -> DataFrame:
        """Return the current counts."""
        return self._table.read(self.spark)

    def _writer(self) -> DataStreamWriter:
        return self.rows.writeStream.outputMode("update").foreachBatch(
            self._table.upsert
        )


class StreamingCohortLeaderboard(StreamingTable):
    """The data cohort's top nine answers to every multi-select question, per wave.

    Counts never decrease, so an answer can enter the leaderboard only when its count changes.
    Each batch therefore ranks only the previous leaderboard and the updated counts.
    """

    _GROUP = ("surveyed_in", "question_index")
    _KEYS = (*_GROUP, "response")

    def __init__(self, study: Study, output_dir: str):
        questions = study.crosswalk.multi_select_questions
        answers_df = study.answers(
            only=questions, job_title_group=HarmonizedForm.job_title_group
        )
        # Add a null-question sentinel row per respondent so the same aggregation counts the cohort.
        sentinel_df = project(
            study.sheet(job_title_group=HarmonizedForm.job_title_group),
            "*",
            question_index=NULL_TEXT,
            response=NULL_TEXT,
        )
        cohort_df = answers_df.unionByName(sentinel_df).where(IS_COHORT)
        super().__init__(
            summarize(cohort_df, self._KEYS, answer_count="count(*)"), output_dir
        )
        schema = dict(self.rows.dtypes) | {"place": "int", "cohort_size": "bigint"}
        self._boards = BatchFolders(self.table_dir, schema)

    def read(self) -> DataFrame:
        """Return the current leaderboard."""
        batch_id = self._boards.latest(self.spark)
        df = self._boards.read(self.spark, batch_id, batch_id).where(
            "question_index IS NOT NULL"
        )
        return df.select(
            *self._GROUP, "place", "response", "answer_count", "cohort_size"
        )

    def _writer(self) -> DataStreamWriter:
        return self.rows.writeStream.outputMode("update").foreachBatch(
            self._update_board
        )

    def _update_board(self, updates_df: DataFrame, batch_id: int) -> None:
        previous_df = self._boards.read(
            updates_df.sparkSession, batch_id - 1, batch_id - 1
        )
        candidates_df = summarize(
            updates_df.unionByName(previous_df.select(*updates_df.columns)),
            self._KEYS,
            answer_count="max(answer_count)",
        )
        size_expr = f"max(if(question_index IS NULL, answer_count, NULL)) {over(['surveyed_in'])}"
        ranked_df = project(
            top_answers(candidates_df, self._GROUP), "*", cohort_size=size_expr
        )
        self._boards.publish(ranked_df, batch_id)

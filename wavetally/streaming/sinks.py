"""Parquet tables that a stream can update, for results that are not append-only.

Each micro-batch is written to its own directory before its batch id is published. A batch
replayed after a restart is skipped or overwritten, so writes are idempotent. Directories are
reused as a ring buffer, which keeps their number bounded however long the stream runs.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wavetally.folders import join_path, publish, read_published
from wavetally.operators.frames import create_literal_table, project, summarize
from wavetally.sources.schemas import Schema, to_ddl

LATEST_FILE = "_LATEST"
BATCHES_PER_SNAPSHOT = 20


@dataclass(frozen=True)
class BatchFolders:
    """A directory that retains the output of the last ``kept`` micro-batches."""

    path: str
    schema: Schema
    kept: int = 2 * BATCHES_PER_SNAPSHOT

    def publish(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch and mark it as the latest, unless it is already published."""
        spark = df.sparkSession
        batch_df = project(df, *self.schema, batch=f"{batch_id}L")
        if batch_id <= self.latest(spark):
            # Readers may be using this directory, so only evaluate the batch to update the state.
            batch_df.write.format("noop").mode("overwrite").save()
            return
        batch_df.write.parquet(self._folder(batch_id), mode="overwrite")
        publish(spark, join_path(self.path, LATEST_FILE), batch_id)

    def latest(self, spark: SparkSession) -> int:
        """Return the id of the last published batch, or -1 if there is none."""
        batch_id = read_published(spark, join_path(self.path, LATEST_FILE))
        return -1 if batch_id is None else batch_id

    def read(self, spark: SparkSession, first_id: int, last_id: int) -> DataFrame:
        """Read an inclusive range of batches, with their ids in the ``batch`` column."""
        schema = {**self.schema, "batch": "bigint"}
        paths = [
            self._folder(batch_id) for batch_id in range(max(first_id, 0), last_id + 1)
        ]
        if not paths:
            return create_literal_table(spark, [], **schema)
        return spark.read.schema(to_ddl(schema)).parquet(*paths)

    def _folder(self, batch_id: int) -> str:
        return join_path(self.path, f"slot-{batch_id % self.kept}")


@dataclass(frozen=True)
class UpsertTable:
    """A keyed table whose rows are upserted in micro-batches.

    A batch writes only the changed rows, so its cost does not grow with the table. Periodic
    full snapshots bound the number of directories a reader has to merge.
    """

    folders: BatchFolders
    keys: Sequence[str]
    batches_per_snapshot: int = BATCHES_PER_SNAPSHOT

    def __post_init__(self) -> None:
        if self.folders.kept <= self.batches_per_snapshot:
            raise ValueError(
                "the folders must outlast the batches between two snapshots"
            )

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch of changed rows; for use with ``foreachBatch``."""
        if batch_id > 0 and batch_id % self.batches_per_snapshot == 0:
            history_df = self._versions(df.sparkSession, batch_id - 1)
            df = self._newest(
                history_df.unionByName(project(df, "*", batch=f"{batch_id}L"))
            )
        self.folders.publish(df, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(self._versions(spark, self.folders.latest(spark)))

    def _versions(self, spark: SparkSession, batch_id: int) -> DataFrame:
        return self.folders.read(
            spark, batch_id - batch_id % self.batches_per_snapshot, batch_id
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        value_cols = [name for name in self.folders.schema if name not in self.keys]
        return summarize(
            df, self.keys, **{name: f"max_by({name}, batch)" for name in value_cols}
        )

"""Streaming source for Parquet submissions, with one ``wave_<year>`` directory per wave."""

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from wavetally.folders import join_path
from wavetally.settings import DEFAULT_SETTINGS, Settings
from wavetally.sources.schemas import to_ddl
from wavetally.sources.tables import wave_name
from wavetally.waves import Wave, Waves

FILES_PER_BATCH = 1_000


def stream_waves(
    spark: SparkSession,
    inbox_dir: str,
    headers: Mapping[int, Sequence[str]],
    files_per_batch: int = FILES_PER_BATCH,
    settings: Settings = DEFAULT_SETTINGS,
) -> Waves:
    """Read each wave's inbox as a stream of ``file_pos`` and the declared string columns.

    The files contain only respondent rows (no question text row) and may arrive in any order.
    """

    def read_wave_stream(year: int) -> Wave:
        schema = to_ddl({"file_pos": "bigint"} | dict.fromkeys(headers[year], "string"))
        reader = spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return Wave(year, reader.parquet(join_path(inbox_dir, wave_name(year))))

    return Waves([read_wave_stream(year) for year in headers], settings)

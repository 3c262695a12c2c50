"""Hadoop file system helpers and staging directories shared by all executors."""

import atexit
import json
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from functools import cache
from operator import itemgetter
from typing import Any

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from wavetally.errors import SetupError

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_MISSING_OR_CORRUPT_ERRORS = (
    "FileNotFoundException",
    "ChecksumException",
    "EOFException",
)


def join_path(base: str, *parts: str) -> str:
    """Join path components onto a base directory, which may be a URI."""
    return "/".join([str(base).rstrip("/"), *parts])


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def read_head(spark: SparkSession, path: str, max_bytes: int = 2**31 - 1) -> bytes:
    """Read up to ``max_bytes`` of a file into memory, decompressing based on its extension."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codec = codec_factory(fs.getConf()).getCodec(hadoop_path)
    raw_stream = fs.open(hadoop_path)
    with closing(
        raw_stream if codec is None else codec.createInputStream(raw_stream)
    ) as stream:
        return bytes(stream.readNBytes(max_bytes))


def _versions(spark: SparkSession, path: str) -> list[tuple[int, Any]]:
    """Read both versions of a record, oldest first, skipping missing or corrupt files."""
    versions = []
    for slot in (0, 1):
        try:
            version, value = json.loads(read_head(spark, f"{path}.{slot}"))
        except ValueError:
            continue
        except Py4JJavaError as error:
            if (
                error.java_exception.getClass().getSimpleName()
                in _MISSING_OR_CORRUPT_ERRORS
            ):
                continue
            raise
        versions.append((version, value))
    return sorted(versions, key=itemgetter(0))


def read_published(spark: SparkSession, path: str) -> Any:
    """Return the latest value fully written by ``publish``, or ``None`` if there is none."""
    versions = _versions(spark, path)
    return versions[-1][1] if versions else None


def publish(spark: SparkSession, path: str, value: Any) -> None:
    """Replace a small JSON record so that readers always see either the old or the new value.

    Writes alternate between two numbered files, so the file system needs no atomic rename.
    """
    version = max((version for version, _ in _versions(spark, path)), default=-1) + 1
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{path}.{version % 2}")
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(json.dumps([version, value]).encode())


def files_digest(spark: SparkSession, paths: Sequence[str]) -> int | None:
    """Hash the paths, sizes and modification times of files without reading their contents."""
    files_df = spark.read.format("binaryFile").load(sorted(set(paths)))
    return files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]


@cache
def _get_local_root() -> str:
    temp_dir = tempfile.mkdtemp(prefix="wavetally-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file://{temp_dir}"


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise SetupError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _get_local_root()


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``.

    Only a local session without that setting falls back to a temporary folder.
    """
    return join_path(_get_shared_root(spark), f"wavetally-{purpose}-{uuid.uuid4().hex}")


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a staging directory and delete it when the context exits."""
    scratch_dir = new_work_folder(spark, purpose)
    fs, hadoop_path = _resolve_hadoop_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield scratch_dir
    finally:
        fs.delete(hadoop_path, True)


def save(
    table: DataFrame,
    path: str,
    partition_by: str | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Write a DataFrame as Parquet, overwriting any existing data, and read it back."""
    table.write.parquet(
        path, mode="overwrite", partitionBy=partition_by, compression=compression
    )
    saved_df = table.sparkSession.read.schema(table.schema).parquet(path)
    return saved_df.select(*table.columns) if partition_by else saved_df


def materialize(table: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize a DataFrame in a staging directory so that it survives executor loss.

    For intermediate results that no returned DataFrame depends on, pass a ``path`` inside a
    ``scratch_folder``.
    """
    return save(table, path or new_work_folder(table.sparkSession, "stage"))


def materialize_or_collect(
    table: DataFrame, try_collect: Callable[[DataFrame], DataFrame | None]
) -> DataFrame:
    """Stage a DataFrame; if ``try_collect`` succeeds, delete the files and return its copy."""
    staging_dir = new_work_folder(table.sparkSession, "stage")
    staged_df = save(table, staging_dir)
    collected_df = try_collect(staged_df)
    if collected_df is None:
        return staged_df
    fs, hadoop_path = _resolve_hadoop_path(table.sparkSession, staging_dir)
    fs.delete(hadoop_path, True)
    return collected_df

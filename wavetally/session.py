"""Spark session setup with the library's recommended config. Any other session works too."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import RLock

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Cache the generated code for wide scans to avoid recompiling it between jobs.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column costs several calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Sketches are grouped by country or question; avoid sort-based fallback below this many groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # Streaming counts keep one state entry per distinct free-text answer, so store state off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}

_conf_lock = RLock()


def create_session(
    app_name: str = "wavetally", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``conf``."""
    settings = {**RECOMMENDED_CONF, **(conf or {})}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


@contextmanager
def temporary_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, holding a lock to serialize concurrent overrides."""
    with _conf_lock:
        previous_value = spark.conf.get(key)
        spark.conf.set(key, value)
        try:
            yield
        finally:
            spark.conf.set(key, previous_value)

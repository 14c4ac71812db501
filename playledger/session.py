"""SparkSession configuration for these jobs. The library also works with any existing session."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from threading import Lock

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Clean up checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site costs several JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# Maps (session, config key) to the original value, followed by the active overrides.
_overrides: dict[tuple[SparkSession, str], list[str | None]] = {}
_overrides_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("playledger")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. Contexts may overlap across threads."""
    with _overrides_lock:
        for key, value in settings.items():
            _overrides.setdefault((spark, key), [spark.conf.get(key, None)]).append(
                value
            )
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _overrides_lock:
            for key, value in settings.items():
                _remove_override(spark, key, value)


def unsorted_writes(
    spark: SparkSession, max_partitions: int
) -> AbstractContextManager[None]:
    """Return a context in which a task writes to up to ``max_partitions`` partitions concurrently.

    By default, a task buffers and sorts all its rows before writing. A task that exceeds the limit
    falls back to sorting the remaining rows.
    """
    return overridden(spark, {OPEN_FILES_SETTING: str(max_partitions + 1)})


def _remove_override(spark: SparkSession, key: str, value: str) -> None:
    values = _overrides[spark, key]
    del values[-1 - values[::-1].index(value)]
    if values[-1] is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, values[-1])
    if len(values) == 1:
        del _overrides[spark, key]

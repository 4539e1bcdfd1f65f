"""Spark session configuration. The CLI builds its own session; library functions accept any."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# The JVM doesn't JIT-compile methods above this bytecode size. Whole-stage codegen fuses a stage
# into one method, which exceeds the limit for tables of roughly 15 to 100 parsed columns.
METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"
JIT_METHOD_LIMIT_BYTES = "8000"

DEFAULT_SETTINGS = {
    METHOD_LIMIT_SETTING: JIT_METHOD_LIMIT_BYTES,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every expression slows down planning of wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("locuslake")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


_settings_lock = threading.Lock()
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config value unless the session already sets it explicitly.

    The setting is reference-counted and unset when the last concurrent context exits.
    """
    key = (spark, name)
    with _settings_lock:
        is_managed = key in _setting_ref_counts or spark.conf.get(name, None) is None
        if is_managed:
            _setting_ref_counts[key] += 1
            spark.conf.set(name, value)
    try:
        yield
    finally:
        if is_managed:
            with _settings_lock:
                _setting_ref_counts[key] -= 1
                if not _setting_ref_counts[key]:
                    del _setting_ref_counts[key]
                    spark.conf.unset(name)


def limit_codegen_method_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily skip whole-stage codegen for stages that are too large to JIT-compile.

    This makes loading a wide table several times faster.
    """
    return default_setting(spark, METHOD_LIMIT_SETTING, JIT_METHOD_LIMIT_BYTES)

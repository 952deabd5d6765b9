"""Spark session setup and tuning defaults. These settings never affect query results."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Static configuration that cannot be changed after the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Jobs have dozens of stages, which streams and loops rerun, so keep the generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column operation doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Applied only if the deployment has not already set a value.
SQL_DEFAULTS = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid both sorts when every partition of one side is small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

_ref_counts: Counter[tuple[str, str]] = Counter()
_lock = threading.Lock()


def build_session(
    name: str = "corate",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. ``conf`` overrides this module's default settings."""
    builder = SparkSession.builder.appName(name).config(
        map={**STARTUP_SETTINGS, **(conf or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` to the config keys that are unset in the session.

    Keys are reference counted, so contexts may overlap across threads; the last to exit unsets them.
    """
    session_id = spark._jsparkSession.sessionUUID()
    with _lock:
        managed_keys = [
            key
            for key in defaults
            if _ref_counts[session_id, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            _ref_counts[session_id, key] += 1
            spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        with _lock:
            for key in managed_keys:
                _ref_counts[session_id, key] -= 1
                if not _ref_counts[session_id, key]:
                    del _ref_counts[session_id, key]
                    spark.conf.unset(key)

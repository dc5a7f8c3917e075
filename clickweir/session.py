"""Helpers for building and cloning Spark sessions. Every job also accepts a caller-provided session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site costs several JVM calls per column, in every micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative reports generate more classes than the default codegen cache holds, causing repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

_STATIC_CONFIG_ERRORS = ("CANNOT_MODIFY_CONFIG", "CANNOT_MODIFY_STATIC_CONFIG")


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a session builder that leaves the master, memory and parallelism to ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Return a new session with the config of ``spark`` plus ``overrides``, leaving the caller's queries unaffected."""
    session = spark.newSession()
    initial_conf = session.conf.getAll
    for key, value in (spark.conf.getAll | dict(overrides)).items():
        try:
            if initial_conf.get(key) != value:
                session.conf.set(key, value)
        except AnalysisException as error:
            # A later ``getOrCreate`` can add static options to the config, which cannot be set at runtime.
            if error.getCondition() not in _STATIC_CONFIG_ERRORS:
                raise
    return session

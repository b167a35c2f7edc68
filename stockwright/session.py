"""SparkSession configuration and helpers for the planning jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Let AQE replace a sort-merge join with a shuffled hash join when the build side is small enough.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The jobs share most of their generated code, which exceeds the default codegen cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a call site for every column costs more than building the plan itself.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with tuned defaults. These are optional; the jobs run on any session."""
    builder = SparkSession.builder.appName("stockwright").config(
        map={**_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession) -> SparkSession:
    """Create an isolated session with the same configuration, sharing only the cluster and the catalog."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent actions concurrently to use otherwise idle cores, and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]

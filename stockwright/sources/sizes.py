"""DataFrame size estimates based on Spark's planner statistics. No Spark job is triggered.

PySpark has no API for these statistics, so they are read from the JVM, and only in this module.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def scanned_bytes(df: DataFrame) -> int | None:
    """Return the total size of the input files, or None if a source, such as a database, reports no size."""
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = [_estimated_bytes(scans.apply(i)) for i in range(scans.size())]
    return None if _get_sql_conf(df).defaultSizeInBytes() in sizes else sum(sizes)


def is_small(df: DataFrame) -> bool:
    """Return whether the total input size is known and within the session's broadcast threshold."""
    size = scanned_bytes(df)
    return size is not None and size <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def is_broadcast(df: DataFrame) -> bool:
    """Return whether Spark will broadcast the DataFrame in a join, avoiding a shuffle of the other side."""
    return (
        _estimated_bytes(df._jdf.queryExecution().optimizedPlan())
        <= _get_sql_conf(df).autoBroadcastJoinThreshold()
    )


def _estimated_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()

"""Persistent views over stored tables, queryable from any session that shares the catalog."""

from __future__ import annotations

import re
from hashlib import sha256

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from stockwright.functions.columns import quoted


def create_or_replace_view(
    spark: SparkSession,
    database: str,
    name: str,
    location: str | None,
    schema: StructType,
) -> None:
    """Point a view at the Parquet files in ``location``, or make it empty if ``location`` is None.

    A session caches a table's file listing but resolves a view on every query. Each location therefore gets its
    own external table, and the view is switched to it atomically. Readers see either the old or the new data.
    """

    def qualify(table: str) -> str:
        return f"{quoted(database)}.{quoted(table)}"

    existing_tables = [
        row.tableName
        for row in spark.sql(f"SHOW TABLES IN {quoted(database)}").collect()
    ]
    backing_table = f"{name.lower()}_files_{sha256(f'{location}{schema.json()}'.encode()).hexdigest()[:16]}"
    query = f"SELECT * FROM {qualify(backing_table)}"
    if location is None:
        query = f"SELECT row.* FROM (SELECT CAST(NULL AS STRUCT<{schema.toDDL()}>) AS row) LIMIT 0"
    elif backing_table not in existing_tables:
        spark.catalog.createTable(qualify(backing_table), location, "parquet", schema)
    ddl_command = "ALTER" if spark.catalog.tableExists(qualify(name)) else "CREATE"
    spark.sql(f"{ddl_command} VIEW {qualify(name)} AS {query}")
    for table in existing_tables:
        # Dropping an external table does not delete its files.
        if table != backing_table and re.fullmatch(
            rf"{re.escape(name.lower())}_files_[0-9a-f]{{16}}", table
        ):
            spark.sql(f"DROP TABLE {qualify(table)}")

"""Copies of the sales and profit tables, bucketed on the same join key so they can be joined without a shuffle."""

from __future__ import annotations

from pyspark.sql import SparkSession

from stockwright.operators import id_sets
from stockwright.operators.measures import ORDER_LINE_KEY
from stockwright.sources.tables import Source, Tables, open_tables
from stockwright.sources.workspace import materialize

_BUCKETED_TABLES = ("sales_info", "profit_info")


def with_bucketed_orders(
    spark: SparkSession, source: Source, prefix: str, buckets: int
) -> Tables:
    """Update ``<prefix>sales_info`` and ``<prefix>profit_info`` in the catalog and return ``Tables`` backed by them.

    Only rows whose id is missing from the copy are shuffled and appended, so a failed run is safe to retry. Source
    updates to rows that were already copied are not propagated. All other tables are still read from ``source``.
    """
    source_tables = open_tables(spark, source)
    bucketed_tables = Tables.from_catalog(spark, prefix)
    for name in _BUCKETED_TABLES:
        new_rows = source_tables.read(name)
        if spark.catalog.tableExists(prefix + name):
            missing_ids = id_sets.difference(
                id_sets.build_id_set(new_rows),
                id_sets.build_id_set(bucketed_tables.read(name)),
            )
            new_rows = id_sets.filter_by_ids(new_rows, materialize(missing_ids))
        if new_rows is not None:
            writer = new_rows.repartition(buckets, *ORDER_LINE_KEY).write.bucketBy(
                buckets, *ORDER_LINE_KEY
            )
            writer.saveAsTable(prefix + name, "parquet", "append")
    return Tables(
        lambda name: (
            bucketed_tables if name in _BUCKETED_TABLES else source_tables
        ).read(name)
    )

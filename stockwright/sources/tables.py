"""Read-only access to the source tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date
from functools import cached_property
from os import PathLike
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockwright.sources.schemas import SCHEMAS


class DateSpan(NamedTuple):
    """The first and last date of a table; both are None if no row has a date."""

    first: date | None
    last: date | None


def _table_property(name: str) -> cached_property:
    return cached_property(lambda tables: tables.read(name))


class Tables:
    """The source tables, backed by a single reader function. Each table is opened lazily on first access."""

    sales = _table_property("sales_info")
    profit = _table_property("profit_info")
    skus = _table_property("sku_info")
    stores = _table_property("store_info")
    listings = _table_property("marketplace_sku_info")
    inventory = _table_property("sku_inventory_info")
    aging = _table_property("inventory_aging_snapshot_info")
    shipments = _table_property("shipping_order_info")
    purchases = _table_property("purchase_order_info")
    promotions = _table_property("sku_promotion_info")
    routes = _table_property("warehouse_route_info")
    exchange_rates = _table_property("exchange_rate_info")
    budgets = _table_property("purchase_budget_info")
    uploads = _table_property("forecast_uploads")
    sheet_rows = _table_property("forecast_sheet_rows")

    def __init__(self, read: Callable[[str], DataFrame]):
        self.read = read

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str | PathLike) -> Tables:
        """Read tables from ``<folder>/<table>.parquet``, each a single file or a folder of files."""
        return cls(
            lambda name: spark.read.schema(SCHEMAS[name]).parquet(
                f"{folder}/{name}.parquet"
            )
        )

    @classmethod
    def from_catalog(cls, spark: SparkSession, prefix: str = "") -> Tables:
        """Read catalog tables or views named ``<prefix><table>``, such as ``erp.sales_info``."""
        return cls(lambda name: _cast_to_schema(spark.table(prefix + name), name))

    @classmethod
    def from_jdbc(
        cls,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        prefix: str = "",
        connections: int = 16,
    ) -> Tables:
        """Read JDBC tables named ``<prefix><table>``, each split into ``connections`` partitions by ID range.

        ``properties`` holds connection properties, such as user and password. Filters are pushed down.
        """
        jdbc_props = dict(properties or {})

        def read(name: str) -> DataFrame:
            id_column = StructType.fromDDL(SCHEMAS[name]).names[0]
            bounds_query = f"(SELECT min({id_column}) AS low, max({id_column}) AS high FROM {prefix}{name}) bounds"
            low, high = (
                int(bound or 0)
                for bound in spark.read.jdbc(
                    url, bounds_query, properties=jdbc_props
                ).first()
            )
            df = spark.read.jdbc(
                url,
                prefix + name,
                id_column,
                low,
                high,
                connections,
                properties=jdbc_props,
            )
            return _cast_to_schema(df, name)

        return cls(read)

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> Tables:
        """Wrap DataFrames keyed by table name. Omitted tables are empty."""
        if unknown := sorted(frames.keys() - SCHEMAS.keys()):
            raise ValueError(f"unknown source tables: {', '.join(unknown)}")
        return cls(
            lambda name: (
                frames[name] if name in frames else empty_frame(spark, SCHEMAS[name])
            )
        )

    @cached_property
    def sales_dates(self) -> DateSpan:
        """The date range of the sales history, computed in a single scan of one column."""
        return DateSpan(
            *self.sales.selectExpr("min(sales_date)", "max(sales_date)").first()
        )


Source = Tables | str | PathLike


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Resolve a job's ``source`` argument: open a folder of Parquet tables, or return ``Tables`` unchanged."""
    return source if isinstance(source, Tables) else Tables.from_parquet(spark, source)


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can prune downstream operations."""
    null_struct = F.lit(None).cast(
        f"STRUCT<{schema}>" if isinstance(schema, str) else schema
    )
    return spark.range(0).select(null_struct.alias("row")).select("row.*").limit(0)


def _cast_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns present in ``df`` and cast them to their declared types."""
    source_columns = {name.lower() for name in df.columns}
    fields = [
        field
        for field in StructType.fromDDL(SCHEMAS[table])
        if field.name in source_columns
    ]
    return df.select(
        *[df[field.name].cast(field.dataType).alias(field.name) for field in fields]
    )

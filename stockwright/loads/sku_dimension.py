"""A deduplicated SKU dimension built from a master table that contains updates and deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwright.functions.columns import named_exprs, sum_columns
from stockwright.operators.joins import lookup_join
from stockwright.operators.measures import drop_null_keys
from stockwright.sources.partitions import BY_SKU
from stockwright.sources.schemas import SCHEMAS
from stockwright.sources.store import TableStore
from stockwright.sources.tables import Source, empty_frame, open_tables
from stockwright.sources.workspace import output_folder


class SkuDimension:
    """One current row per SKU, maintained by applying upserts and deletes from the master table in ``id`` order.

    Deleted SKUs are kept as tombstones, so replaying an older change cannot restore them.
    A load rewrites only the partitions that contain its SKUs.
    """

    TABLE = "sku_dimension"
    QUARANTINE = "sku_quarantine"
    SCHEMA = """
        sku_no STRING, id BIGINT, sku_name STRING, spu_no STRING, brand_name STRING,
        supplier_name STRING, category_name STRING, purchase_price DECIMAL(18,2), currency STRING,
        deleted BOOLEAN, versions BIGINT"""

    def __init__(self, spark: SparkSession, root: str):
        self.store = TableStore(spark, root)

    def apply(self, changes: DataFrame) -> None:
        """Apply master rows as upserts and deletes, skipping any that are not newer than the SKU's stored row."""
        load = self.store.begin()
        valid_changes = drop_null_keys(changes, "sku_no")
        existing = BY_SKU.stored(
            load, self.TABLE, empty_frame(self.store.spark, self.SCHEMA), valid_changes
        )
        newer_changes = (
            lookup_join(
                valid_changes,
                existing.selectExpr("sku_no", "id AS stored_id"),
                ["sku_no"],
            )
            .filter("stored_id IS NULL OR id > stored_id")
            .selectExpr("*", "(delete_flag <> 0) IS TRUE AS deleted", "1L AS versions")
        )
        state_cols = ", ".join(
            name for name in existing.columns if name not in ("sku_no", "versions")
        )
        merged = (
            existing.union(newer_changes.select(*existing.columns))
            .groupBy("sku_no")
            .agg(
                *named_exprs(latest=f"max_by(struct({state_cols}), id)"),
                *sum_columns("versions"),
            )
            .selectExpr("sku_no", "latest.*", "versions")
        )
        BY_SKU.replace(load, self.TABLE, merged)
        load.append(
            self.QUARANTINE,
            changes.filter("sku_no IS NULL").join(self.quarantine(), "id", "left_anti"),
        )
        load.commit()

    def read(self) -> DataFrame:
        """Return the active SKUs, each with the number of master rows applied to it."""
        return (
            self.store.read(self.TABLE, self.SCHEMA)
            .filter("NOT deleted")
            .drop("deleted")
        )

    def quarantine(self) -> DataFrame:
        """Return the master rows rejected for having a null ``sku_no``."""
        return self.store.read(self.QUARANTINE, SCHEMAS["sku_info"])


def sku_master_upsert(
    spark: SparkSession, source: Source, state_dir: str | None = None
) -> DataFrame:
    """Upsert the master table into the SKU dimension in two loads: each SKU's first row, then all remaining rows."""
    skus = open_tables(spark, source).skus
    dimension = SkuDimension(spark, output_folder(spark, state_dir, "skus"))
    first_ids = (
        drop_null_keys(skus, "sku_no")
        .groupBy("sku_no")
        .agg(*named_exprs(first_id="min(id)"))
    )
    skus_with_first_id = lookup_join(skus, first_ids, ["sku_no"])
    for predicate in ("id = first_id", "NOT id <=> first_id"):
        dimension.apply(skus_with_first_id.filter(predicate).select(*skus.columns))
    return dimension.read()

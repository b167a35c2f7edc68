"""Deduplication and lookups for master tables that hold multiple versions of each record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.functions.columns import named_exprs
from stockwright.functions.text import json_string_member, normalise_code
from stockwright.operators.joins import lookup_join

STORE_KEY = ("store_name", "marketplace", "country")


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], by: str = "id"
) -> DataFrame:
    """Return ``columns`` from the row with the highest ``by`` per key, dropping rows with any null key column.

    Uses an aggregate instead of a window so that partial aggregation removes duplicates before the shuffle.
    """
    return (
        df.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
        .groupBy(*keys)
        .agg(*named_exprs(latest=f"max_by(struct({', '.join(columns)}), {by})"))
        .selectExpr(*keys, "latest.*")
    )


def get_sku_attributes(skus: DataFrame, *columns: str) -> DataFrame:
    """Return each SKU's attributes from its latest master row, even if that row is soft-deleted."""
    return get_latest_rows(skus, ["sku_no"], columns)


def get_stock_grades(skus: DataFrame) -> DataFrame:
    """Return each master SKU's stock ``grade`` in upper case, or null if its JSON has no grade."""
    grade_expr = (
        f"nullif(upper(trim({json_string_member('stock_grade_json', 'grade')})), '')"
    )
    return get_sku_attributes(skus, "stock_grade_json").selectExpr(
        "sku_no", f"{grade_expr} AS grade"
    )


def with_category(df: DataFrame, skus: DataFrame) -> DataFrame:
    """Add ``category_name``, defaulting to 'UNKNOWN', to a DataFrame that has few rows per SKU."""
    categorised = df.join(get_sku_attributes(skus, "category_name"), "sku_no", "left")
    return categorised.fillna("UNKNOWN", ["category_name"])


def with_sourcing(df: DataFrame, skus: DataFrame) -> DataFrame:
    """Add price and currency from the SKU master. A non-null master supplier overrides the one from past orders."""
    master = get_sku_attributes(skus, "supplier_name", "purchase_price", "currency")
    joined = df.join(
        master.withColumnRenamed("supplier_name", "master_supplier"), "sku_no", "left"
    )
    return joined.withColumn(
        "supplier_name", F.coalesce("master_supplier", "supplier_name")
    )


def get_known_skus(skus: DataFrame) -> DataFrame:
    """Return the distinct non-null SKU numbers in the master."""
    return skus.select("sku_no").filter("sku_no IS NOT NULL").distinct()


def get_canonical_sku_spellings(skus: DataFrame) -> DataFrame:
    """Map each normalised ``code`` to its canonical spelling in the master, ``likely_sku_no``."""
    grouped = skus.filter("sku_no IS NOT NULL").groupBy(
        *named_exprs(code=normalise_code("sku_no"))
    )
    return grouped.agg(*named_exprs(likely_sku_no="min(sku_no)"))


def with_sales_group(
    sales: DataFrame, stores: DataFrame, spread_by: str = "id"
) -> DataFrame:
    """Add ``sales_group`` to each sales line from its store's latest master row, defaulting to 'UNASSIGNED'."""
    joined = lookup_join(
        sales,
        get_latest_rows(stores, STORE_KEY, ["bu_group"]),
        STORE_KEY,
        spread_by=spread_by,
    )
    return joined.selectExpr(
        "* EXCEPT (bu_group)", "coalesce(bu_group, 'UNASSIGNED') AS sales_group"
    )

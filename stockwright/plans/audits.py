"""Data quality checks on the source tables, which have neither foreign keys nor unique business keys."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.arithmetic import ratio
from stockwright.functions.columns import named_exprs, sum_columns
from stockwright.functions.text import normalise_code
from stockwright.operators.joins import split_hot_keys
from stockwright.operators.masters import (
    STORE_KEY,
    get_known_skus,
    get_canonical_sku_spellings,
)
from stockwright.operators.measures import (
    ORDER_LINE_KEY,
    WAREHOUSE_KEY,
    drop_null_keys,
    sum_money,
)
from stockwright.params import DEFAULTS, PlanParams
from stockwright.plans.run import PlanningRun
from stockwright.sources.tables import Source, Tables, open_tables

_DATE_EXPR_BY_TABLE = {
    "sales_info": "sales_date",
    "profit_info": "date(synced_at)",
    "inventory_aging_snapshot_info": "snapshot_date",
    "shipping_order_info": "shipping_date",
    "purchase_order_info": "actual_delivery_date",
    "sku_promotion_info": "promotion_start_date",
}


class TableRelationship(NamedTuple):
    """A logical foreign key from the left table to the right table."""

    left: str
    right: str
    key: tuple[str, ...]


TABLE_RELATIONSHIPS = (
    TableRelationship("sales_info", "sku_info", ("sku_no",)),
    TableRelationship("sku_inventory_info", "sku_info", ("sku_no",)),
    TableRelationship("purchase_order_info", "sku_info", ("sku_no",)),
    TableRelationship("shipping_order_info", "sku_info", ("sku_no",)),
    TableRelationship("sku_promotion_info", "sku_info", ("sku_no",)),
    TableRelationship("sales_info", "store_info", ("store_name",)),
    TableRelationship("profit_info", "sales_info", ORDER_LINE_KEY),
    TableRelationship("sales_info", "profit_info", ORDER_LINE_KEY),
    TableRelationship(
        "inventory_aging_snapshot_info", "sku_inventory_info", WAREHOUSE_KEY
    ),
)


def source_freshness(spark: SparkSession, source: Source) -> DataFrame:
    """Return each dated table's date range and its lag in days behind the latest sale."""
    return table_freshness(open_tables(spark, source))


def table_freshness(tables: Tables) -> DataFrame:
    """Return one freshness row per dated table, including empty tables, scanning each date column once."""
    date_dfs = [
        tables.read(name).selectExpr(
            f"'{name}' AS source", f"{date_expr} AS day", "1 AS rows"
        )
        for name, date_expr in _DATE_EXPR_BY_TABLE.items()
    ]
    placeholder_rows = tables.sales.sparkSession.sql(
        f"SELECT explode(array{tuple(_DATE_EXPR_BY_TABLE)}), date(NULL), 0"
    )
    date_ranges = (
        reduce(DataFrame.union, [*date_dfs, placeholder_rows])
        .groupBy("source")
        .agg(
            *sum_columns(row_count="rows", undated_rows="if(day IS NULL, rows, 0)"),
            *named_exprs(earliest_date="min(day)", latest_date="max(day)"),
        )
    )
    latest_sale_expr = "max(if(source = 'sales_info', latest_date, NULL))"
    return (
        date_ranges.coalesce(1)
        .selectExpr(
            f"{latest_sale_expr} AS latest_sale", "collect_list(struct(*)) AS six_spans"
        )
        .selectExpr("latest_sale", "inline(six_spans)")
        .selectExpr(
            "* EXCEPT (latest_sale)", "datediff(latest_sale, latest_date) AS lag_days"
        )
    )


def join_cardinality_audit(
    spark: SparkSession,
    source: Source,
    links: tuple[TableRelationship, ...] = TABLE_RELATIONSHIPS,
) -> DataFrame:
    """Report null keys, orphan rows, duplicate keys and join fan-out for each table relationship.

    No join is executed. Rows are counted per key value and table, and matched pairs are products of those counts.
    Relationships with the same join key share one shuffle, and keys with high fan-out add no extra cost.
    """
    tables = open_tables(spark, source)
    join_keys = dict.fromkeys(link.key for link in links)
    audits = [
        _audit_join_key(tables, [link for link in links if link.key == key])
        for key in join_keys
    ]
    return reduce(DataFrame.union, audits)


def store_mapping_check(spark: SparkSession, source: Source) -> DataFrame:
    """Check that each (store, marketplace, country) key in sales maps to exactly one sales group."""
    tables = open_tables(spark, source)
    store_sales = tables.sales.groupBy(*STORE_KEY).agg(
        *named_exprs(line_count="count(*)"), *sum_columns("sales_qty")
    )
    known_store_names = tables.stores.selectExpr(
        "store_name", "true AS name_known"
    ).distinct()
    mapping_stats = tables.stores.groupBy(*STORE_KEY).agg(
        *named_exprs(
            entries="count(*)",
            grouped="count(bu_group)",
            groups_differ="min(bu_group) <> max(bu_group)",
        )
    )
    status_expr = """
        CASE
            WHEN name_known IS NULL THEN 'unknown_store'
            WHEN entries IS NULL THEN 'mismatch'
            WHEN grouped = 0 THEN 'no_group'
            WHEN grouped < entries OR groups_differ THEN 'ambiguous'
            ELSE 'ok'
        END"""
    sales_with_mappings = store_sales.join(mapping_stats, list(STORE_KEY), "left").join(
        known_store_names, "store_name", "left"
    )
    return sales_with_mappings.selectExpr(
        *STORE_KEY, f"{status_expr} AS status", "line_count", "sales_qty"
    )


def sales_profit_alignment(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile sales and profit per order, flagging orders that are missing from one table or do not match.

    Rows are partitioned by order, so the SKU comparison and the aggregation share one shuffle.
    Only hot keys, such as placeholder order numbers, are first pre-aggregated per SKU across tasks.
    """
    tables = open_tables(spark, source)
    sales = tables.sales.selectExpr(
        *ORDER_LINE_KEY,
        "1 AS sales_lines",
        "sales_date",
        "coalesce(sales_qty, 0) AS sales_qty",
    )
    profit = tables.profit.selectExpr(
        *ORDER_LINE_KEY,
        "1 AS profit_rows",
        "coalesce(marketplace_profit, 0) AS marketplace_profit",
    )
    agg_exprs = [
        *sum_columns("sales_lines", "profit_rows"),
        *named_exprs(
            sales_date="min(sales_date)",
            sales_qty="sum(sales_qty)",
            marketplace_profit="CAST(sum(marketplace_profit) AS DECIMAL(28,2))",
        ),
    ]
    status_expr = """
        CASE
            WHEN profit_rows = 0 THEN 'sales_only'
            WHEN sales_lines = 0 THEN 'profit_only'
            WHEN one_sided_sku IS NOT NULL THEN 'sku_mismatch'
            WHEN sales_lines <> profit_rows THEN 'count_mismatch'
            ELSE 'aligned'
        END"""

    def aggregate_by_order(df: DataFrame) -> DataFrame:
        # Spark uses sort-based aggregation for strings, so this reuses the window's sort and needs no hash table.
        return df.groupBy("platform_order_no").agg(
            *agg_exprs, *named_exprs(one_sided_sku="max(if(one_sided, sku_no, NULL))")
        )

    sales_and_profit = drop_null_keys(
        sales.unionByName(profit, allowMissingColumns=True), "platform_order_no"
    )
    regular_rows, hot_key_rows = split_hot_keys(sales_and_profit, ["platform_order_no"])
    item_window = f"OVER (PARTITION BY {', '.join(ORDER_LINE_KEY)})"
    flagged_rows = regular_rows.repartition("platform_order_no").selectExpr(
        "*",
        f"0 IN (count(sales_lines) {item_window}, count(profit_rows) {item_window}) AS one_sided",
    )
    hot_key_items = (
        hot_key_rows.groupBy(*ORDER_LINE_KEY)
        .agg(*agg_exprs)
        .selectExpr("*", "0 IN (sales_lines, profit_rows) AS one_sided")
    )
    return (
        aggregate_by_order(flagged_rows)
        .unionByName(aggregate_by_order(hot_key_items))
        .selectExpr(
            "platform_order_no",
            f"{status_expr} AS status",
            "* EXCEPT (platform_order_no, one_sided_sku)",
        )
    )


def profit_double_count_check(
    spark: SparkSession, source: Source, params: PlanParams = DEFAULTS
) -> DataFrame:
    """Return reported and deduplicated profit for SKUs where duplicate order lines cause double counting."""
    return (
        drop_null_keys(PlanningRun(spark, source, params).order_items, "profit_rows")
        .groupBy("sku_no")
        .agg(
            *sum_columns("profit_rows", counted_rows="profit_rows * pairs"),
            *named_exprs(
                reported_profit=sum_money("marketplace_profit * pairs"),
                single_profit=sum_money("marketplace_profit"),
            ),
        )
        .filter("counted_rows > profit_rows")
        .selectExpr("*", "(reported_profit < 0) <> (single_profit < 0) AS sign_flips")
    )


def unknown_sku_review(spark: SparkSession, source: Source) -> DataFrame:
    """Find SKUs in sales or inventory that are missing from the SKU master, and suggest matches for likely typos."""
    tables = open_tables(spark, source)
    sales = tables.sales.selectExpr(
        "sku_no", "1 AS sales_lines", "sales_qty", "sales_date"
    )
    inventory = tables.inventory.selectExpr(
        "sku_no", "1 AS inventory_rows", "inventory_qty"
    )
    return (
        drop_null_keys(sales.unionByName(inventory, allowMissingColumns=True), "sku_no")
        .groupBy("sku_no")
        .agg(
            *sum_columns("sales_lines", "inventory_rows", "sales_qty", "inventory_qty"),
            *named_exprs(last_sales_date="max(sales_date)"),
        )
        .join(get_known_skus(tables.skus), "sku_no", "left_anti")
        .selectExpr("*", f"{normalise_code('sku_no')} AS code")
        .join(get_canonical_sku_spellings(tables.skus), "code", "left")
        .drop("code")
    )


def _audit_join_key(tables: Tables, links: list[TableRelationship]) -> DataFrame:
    join_key = links[0].key
    table_names = dict.fromkeys(
        name for link in links for name in (link.left, link.right)
    )
    tagged_dfs = [
        tables.read(name).selectExpr(*join_key, f"{tag} AS tag")
        for tag, name in enumerate(table_names)
    ]
    key_counts = (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy(*join_key)
        .agg(
            *named_exprs(
                **{
                    name: f"count_if(tag = {tag})"
                    for tag, name in enumerate(table_names)
                }
            )
        )
        .selectExpr(
            *table_names,
            " AND ".join(f"{column} IS NOT NULL" for column in join_key)
            + " AS complete",
        )
    )
    metric_structs = [
        F.struct(*_relationship_metrics(link.left, link.right)) for link in links
    ]
    return key_counts.agg(F.array(*metric_structs).alias("findings")).select(
        F.inline("findings")
    )


def _relationship_metrics(left: str, right: str) -> list:
    matched_pairs_expr = f"if(complete, {left} * {right}, 0)"
    matched_rows_expr = f"if(complete AND {right} > 0, {left}, 0)"
    return [
        *named_exprs(left_table=f"'{left}'", right_table=f"'{right}'"),
        *sum_columns(
            left_rows=left,
            null_key_rows=f"if(complete, 0, {left})",
            orphan_rows=f"if(complete AND {right} = 0, {left}, 0)",
            repeated_right_keys=f"int(complete AND {right} > 1)",
            matched_pairs=matched_pairs_expr,
        ),
        *named_exprs(
            fan_out=ratio(f"sum({matched_pairs_expr})", f"sum({matched_rows_expr})")
        ),
    ]

"""Marketplace listings and how they map to the seller's own SKUs and products."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from stockwright.functions.columns import named_exprs, sum_columns
from stockwright.functions.text import normalise_code
from stockwright.operators.components import connected_components
from stockwright.operators.joins import lookup_join
from stockwright.operators.masters import get_known_skus, get_canonical_sku_spellings
from stockwright.operators.measures import drop_null_keys
from stockwright.sources.sinks import write_csv
from stockwright.sources.tables import Source, open_tables
from stockwright.sources.workspace import materialize, output_folder

log = logging.getLogger(__name__)


def listing_sku_match(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Match each listing to an internal SKU and classify the match as exact, normalised, SPU-only or none.

    Also writes the count and share of listings for each match kind.
    """
    tables = open_tables(spark, source)
    lookups = {
        "marketplace_sku_no": get_known_skus(tables.skus).selectExpr(
            "sku_no AS marketplace_sku_no", "sku_no"
        ),
        "code": get_canonical_sku_spellings(tables.skus),
        "spu_no": drop_null_keys(tables.skus, "sku_no", "spu_no")
        .selectExpr("spu_no", "true AS spu_known")
        .distinct(),
    }
    listings = tables.listings.selectExpr(
        "*", f"{normalise_code('marketplace_sku_no')} AS code"
    )
    for join_key, lookup in lookups.items():
        listings = lookup_join(listings, lookup, [join_key])
    match_kind_expr = """
        CASE
            WHEN sku_no IS NOT NULL THEN 'exact'
            WHEN likely_sku_no IS NOT NULL THEN 'normalised'
            WHEN spu_known THEN 'spu_only'
            ELSE 'none'
        END"""
    matches = materialize(
        listings.select(
            "id",
            "marketplace_sku_no",
            *named_exprs(
                match_kind=match_kind_expr, sku_no="coalesce(sku_no, likely_sku_no)"
            ),
        )
    )
    match_shares = (
        matches.groupBy("match_kind")
        .agg(*named_exprs(listings="count(*)"))
        .selectExpr(
            "sum(listings) AS everything",
            "sort_array(collect_list(struct(match_kind, listings))) AS kinds",
        )
        .selectExpr("everything", "inline(kinds)")
        .selectExpr("match_kind", "listings", "listings / everything AS share")
    )
    path = write_csv(
        match_shares,
        output_folder(spark, output_dir, "listings"),
        "listing_match_shares",
    )
    log.info("share of listings per kind of match: %s", path)
    return matches


def listing_product_families(spark: SparkSession, source: Source) -> DataFrame:
    """Group products (SPUs) into families: the connected components formed by shared ASINs.

    Each SPU gets an edge only to the minimum SPU with the same ASIN, which avoids generating all pairs.
    """
    listings = open_tables(spark, source).listings.filter("spu_no <> ''")
    listings_with_asin = listings.filter("asin_no <> ''")
    min_spu_by_asin = listings_with_asin.groupBy("asin_no").agg(
        *named_exprs(anchor="min(spu_no)")
    )
    components = connected_components(
        lookup_join(listings_with_asin, min_spu_by_asin, ["asin_no"], "inner").select(
            "spu_no", "anchor"
        )
    )
    # Each ASIN belongs to one family, so counting it against its minimum SPU counts it exactly once.
    family_members = materialize(
        listings.selectExpr("spu_no", "0 AS asins")
        .union(min_spu_by_asin.selectExpr("anchor", "1"))
        .groupBy("spu_no")
        .agg(*sum_columns("asins"))
        .join(components.withColumnRenamed("node", "spu_no"), "spu_no", "left")
        .selectExpr("spu_no", "coalesce(root, spu_no) AS family_id", "asins")
    )
    family_stats = family_members.groupBy("family_id").agg(
        *named_exprs(family_size="count(*)"), *sum_columns(family_asins="asins")
    )
    members_with_stats = lookup_join(
        family_members, family_stats, ["family_id"], "inner", spread_by="spu_no"
    )
    return members_with_stats.select(
        "spu_no", "family_id", "family_size", "family_asins"
    )

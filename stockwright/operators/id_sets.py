"""Sets of row ids stored as bitmaps, with a ``bits`` mask for each ``block`` of 64 consecutive ids.

An incremental load finds new rows by taking the difference of two sets. This reads a single column and shuffles
1/64 of the rows that a join on id would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from stockwright.functions.columns import named_exprs

SCHEMA = "block BIGINT, bits BIGINT"

_BLOCK_EXPR = "shiftright(id, 6)"
_BIT_MASK_EXPR = "shiftleft(1L, int(id & 63))"


def build_id_set(df: DataFrame) -> DataFrame:
    """Encode the ``id`` column as a bitmap. The result may have multiple rows per block."""
    return df.select(*named_exprs(block=_BLOCK_EXPR, bits=_BIT_MASK_EXPR))


def difference(ids: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Return the ids that are not in ``known_ids``, with one row per block."""
    combined = ids.unionByName(
        known_ids.withColumnRenamed("bits", "known"), allowMissingColumns=True
    )
    return (
        combined.groupBy("block")
        .agg(*named_exprs(bits="bit_or(bits) & ~coalesce(bit_or(known), 0)"))
        .filter("bits <> 0")
    )


def filter_by_ids(df: DataFrame, ids: DataFrame) -> DataFrame | None:
    """Filter to the ids in a ``difference`` result, or return None if it is empty.

    The id range filter is pushed down to the scan.
    """
    min_block, max_block = ids.selectExpr("min(block)", "max(block)").first()
    if min_block is None:
        return None
    in_range = df.filter(
        f"id BETWEEN {min_block << 6} AND {max_block << 6 | 63}"
    ).select("*", *named_exprs(block=_BLOCK_EXPR))
    return (
        in_range.join(ids, "block")
        .filter(f"bits & {_BIT_MASK_EXPR} <> 0")
        .select(*df.columns)
    )

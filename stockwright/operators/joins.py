"""Skew-aware joins.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which is not
the case right after an aggregation. These joins therefore detect hot keys themselves and salt only those.
Jobs that process all the rows of a key in one task can use the same detection to isolate hot keys.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame

from stockwright.sources.sizes import is_broadcast, is_small, scanned_bytes

# Any key outside this many most frequent keys accounts for less than 0.1% of the rows.
_MAX_SALTED_KEYS = 1000
# Salt buckets hash to arbitrary partitions and can collide, so keep them smaller than a partition.
_SALT_BUCKETS_PER_PARTITION = 4
# A large enough sample to detect a key that fills a shuffle partition, regardless of table size.
_PROBED_BYTES_PER_PARTITION = 64 * 1024


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    spread_by: str = "id",
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup`` that has few rows per key.

    Uses a plain join if ``df`` is small or the lookup can be broadcast under the session's threshold.
    Otherwise the rows of each hot key are salted with the hash of ``spread_by``, and the key's
    lookup rows are replicated to every salt bucket. Salting does not change the result.
    """
    if how not in ("left", "inner", "right"):
        raise ValueError(f"a lookup is a left, inner or right join, not {how!r}")
    # The preserved side of an outer join is never broadcast, regardless of its size.
    skip_salting = is_small(df) or (how != "right" and is_broadcast(lookup))
    num_buckets = None if skip_salting else _estimate_salt_buckets(df, keys)
    if not num_buckets:
        return df.join(lookup, list(keys), how)
    salted, replicated = _salt_join_inputs(df, lookup, num_buckets, spread_by, "_salt")
    joined = salted.join(
        replicated, [*keys, "_salt"], "left" if how == "left" else "inner"
    ).drop("_salt")
    if how != "right":
        return joined
    unmatched = lookup.join(df.select(*keys).distinct(), list(keys), "left_anti")
    return joined.unionByName(unmatched, allowMissingColumns=True)


def pair_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_id: str, right_id: str
) -> DataFrame:
    """Inner join two DataFrames that may both be skewed. A key that is hot on both sides is salted on both."""
    if is_broadcast(left) or is_broadcast(right):
        return left.join(right, list(keys))
    left_buckets = _estimate_salt_buckets(left, keys)
    right_buckets = _estimate_salt_buckets(right, keys)
    salt_columns = []
    if left_buckets:
        salt_columns.append("_left_salt")
        left, right = _salt_join_inputs(
            left, right, left_buckets, left_id, salt_columns[-1]
        )
    if right_buckets:
        salt_columns.append("_right_salt")
        right, left = _salt_join_inputs(
            right, left, right_buckets, right_id, salt_columns[-1]
        )
    return left.join(right, [*keys, *salt_columns]).drop(*salt_columns)


def split_hot_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key fits in a single task and rows with a hot key.

    All rows with the same key, including null, go to the same DataFrame. If there are no hot keys, the
    optimizer knows that the second DataFrame is empty and prunes its downstream plan.
    """
    num_buckets = None if is_small(df) else _estimate_salt_buckets(df, keys)
    if not num_buckets:
        return df, df.limit(0)
    return df.filter(f"{num_buckets} = 1"), df.filter(f"{num_buckets} > 1")


def _estimate_salt_buckets(df: DataFrame, keys: Sequence[str]) -> str | None:
    """Return a SQL expression for the number of salt buckets for a row's key, or None if no key needs salting.

    The estimate only affects partitioning: an undetected hot key is still joined in full, unsalted.
    Inputs of unknown size are fully scanned, since no sample fraction is guaranteed to be large enough.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    input_bytes = scanned_bytes(df)
    sample_bytes = num_partitions * _PROBED_BYTES_PER_PARTITION
    sample = (
        df
        if input_bytes is None or input_bytes <= sample_bytes
        else df.sample(sample_bytes / input_bytes, seed=0)
    )
    top_keys, row_count = sample.selectExpr(
        f"approx_top_k({key_hash}, {_MAX_SALTED_KEYS})", "count(*)"
    ).first()
    bucket_size = max(1.0, row_count / (num_partitions * _SALT_BUCKETS_PER_PARTITION))
    hot_keys = {
        f"{key}L": f"{math.ceil(count / bucket_size)}L"
        for key, count in top_keys
        if count > bucket_size
    }
    if not hot_keys:
        return None
    # Map lookups are linear scans, so check the hash-based IN first to short-circuit most rows.
    return f"if({key_hash} IN ({', '.join(hot_keys)}), map({', '.join(chain(*hot_keys.items()))})[{key_hash}], 1)"


def _salt_join_inputs(
    skewed_df: DataFrame,
    other_df: DataFrame,
    num_buckets: str,
    spread_by: str,
    salt_column: str,
) -> tuple[DataFrame, DataFrame]:
    """Assign a salt to each row of ``skewed_df`` and replicate each row of ``other_df`` for every salt of its key."""
    return (
        skewed_df.selectExpr(
            "*", f"pmod(xxhash64({spread_by}), {num_buckets}) AS {salt_column}"
        ),
        other_df.selectExpr(
            "*", f"explode(sequence(0L, {num_buckets} - 1)) AS {salt_column}"
        ),
    )

"""Sharding with jump consistent hashing, implemented in pure Spark SQL.

The algorithm is from Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm" (2014). Each key
seeds a pseudorandom sequence of increasing shard numbers and is assigned the last one below the shard count.
No lookup table is needed, and when a shard is added, the only keys that move are those reassigned to the
new shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.llm.texts import quoted_column
from stockwright.operators.ranking import running_totals

# Multiplier of the algorithm's 64-bit linear congruential generator (LCG).
_MULTIPLIER = 2862933555777941757
_LOW_32_MASK = (1 << 32) - 1
# A key needs about ln(shards) jumps. The probability of exceeding this limit is below 1e-50 for any shard count.
_MAX_JUMPS = 128


def jump_hash(key: Column, shards: int) -> Column:
    """Map a non-null 64-bit key to a shard from 0 to ``shards - 1``."""
    if not 0 < shards < 1 << 31:
        raise ValueError(f"shards must be a positive 32-bit number, not {shards}")

    def make_state(high: Column, low: Column, shard: Column) -> Column:
        return F.struct(high.alias("high"), low.alias("low"), shard.alias("shard"))

    def next_shard(state: Column) -> Column:
        return F.floor(
            (state.shard + 1) * (float(1 << 31) / (F.shiftright(state.high, 1) + 1))
        )

    def jump(state: Column, _: Column) -> Column:
        return F.when(
            next_shard(state) < shards,
            make_state(*_next_lcg_state(state.high, state.low), next_shard(state)),
        ).otherwise(state)

    initial_state = make_state(
        *_next_lcg_state(F.shiftrightunsigned(key, 32), _low_32_bits(key)),
        F.lit(0).cast("long"),
    )
    return F.aggregate(
        F.array_repeat(F.lit(0), min(shards - 1, _MAX_JUMPS)), initial_state, jump
    ).shard.cast("int")


def shard_for_key(key: Column, shards: int) -> Column:
    """Map a key of any type to a shard by hashing its string representation. All nulls map to the same shard."""
    return jump_hash(F.xxhash64(key.cast("string")), shards)


def assign_shards(df: DataFrame, shards: int, key_col: str = "doc_id") -> DataFrame:
    """Add a ``shard`` column and a ``slot`` column, a contiguous zero-based row index within the shard.

    Slots are ordered by a hash of the whole row, so each shard has a deterministic pseudorandom order and no
    shard or key has to fit in a single task. Rows with equal or null keys, including duplicate rows, share a
    shard and get distinct slots. Existing ``shard`` and ``slot`` columns are replaced. Empty input returns
    an empty DataFrame.
    """
    data_cols = [quoted_column(name) for name in df.drop("shard", "slot").columns]
    sharded = df.select(
        F.struct(*data_cols).alias("row"),
        shard_for_key(quoted_column(key_col), shards).alias("shard"),
    )
    hashed = sharded.withColumn("draw", F.xxhash64(F.col("row").cast("string")))
    return running_totals(hashed, ["shard"], ["draw"], place="1").selectExpr(
        "row.*", "shard", "place - 1 AS slot"
    )


def _next_lcg_state(high: Column, low: Column) -> tuple[Column, Column]:
    """Compute the next LCG state, ``state * multiplier + 1`` modulo 2^64, in 32-bit halves to avoid overflow."""
    mult_high = (_MULTIPLIER + (1 << 31)) >> 32
    mult_low = _MULTIPLIER - (mult_high << 32)
    low_term = low * mult_low + 1
    return _low_32_bits(
        F.shiftright(low_term, 32)
        + _low_32_bits(high * mult_low)
        + _low_32_bits(low * mult_high)
    ), _low_32_bits(low_term)


def _low_32_bits(value: Column) -> Column:
    return value.bitwiseAND(_LOW_32_MASK)

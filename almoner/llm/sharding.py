"""Sharding by jump consistent hashing (Lamping and Veach, 2014), using only SQL expressions.

A key's shard depends only on the key and the shard count, with no hash ring or lookup table. When
shards are added, keys move only to the new shards, and only as many as are needed to rebalance.
"""

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.llm.columns import bind, columns_except, with_struct_fields
from almoner.operators.ordering import with_positions
from almoner.scratch import materialize

# The multiplier of the published algorithm's 64-bit linear congruential generator.
LCG_MULTIPLIER = 2862933555777941757
_LOW_32_BITS_MASK = 2**32 - 1


def jump_hash(seed: Column, num_shards: int) -> Column:
    """Map a 64-bit integer to a zero-based shard: its last jump target below `num_shards`."""
    if not 0 < num_shards < 2**31:
        raise ValueError("shards must be a positive 32-bit number")

    def make_state(random: Column, shard: Column, next_shard: Column) -> Column:
        return F.struct(
            random.alias("random"), shard.alias("shard"), next_shard.alias("ahead")
        )

    def jump(state: Column) -> Column:
        def advance_state(random: Column) -> Column:
            jump_factor = float(2**31) / (F.shiftrightunsigned(random, 33) + 1)
            return make_state(
                random, state.ahead, F.floor((state.ahead + 1) * jump_factor)
            )

        return bind(_next_random(state.random), advance_state)

    # A key takes about ln(num_shards) jumps on average and `num_shards` at worst. SQL loops can't
    # exit early, so nest two and skip the inner one once the key has reached its final shard.
    iterations = F.sequence(F.lit(0), F.lit(isqrt(num_shards)))

    def iterate(step, initial: Column) -> Column:
        return F.aggregate(
            iterations,
            initial,
            lambda acc, _: F.when(acc.ahead < num_shards, step(acc)).otherwise(acc),
        )

    zero = F.lit(0).cast("long")
    initial = make_state(seed.cast("long"), zero, zero)
    return iterate(lambda state: iterate(jump, state), initial).shard.cast("int")


def shard_of(key: str, num_shards: int) -> Column:
    """Return the shard for a key column. Keys are hashed as strings, so int and long keys agree."""
    return jump_hash(_seed(key), num_shards)


def assign_shards(df: DataFrame, key: str, num_shards: int) -> DataFrame:
    """Add ``shard`` and ``slot``, a gapless zero-based index per shard in pseudorandom order.

    Rows with the same key, or with a null key, share a shard but get distinct slots. Each shard is
    numbered by multiple tasks. This triggers a shuffle, so drop unneeded wide columns first.
    """
    row_struct = F.struct(*columns_except(df, ["shard", "slot"]))
    sharded_df = df.select(
        row_struct.alias("row"),
        shard_of(key, num_shards).alias("shard"),
        _seed(key).alias("seed"),
        F.xxhash64(row_struct.cast("string")).alias("tie_break"),
        F.monotonically_increasing_id().alias("copy"),
    )
    numbered_df = with_positions(
        materialize(sharded_df), ["seed", "tie_break", "copy"], ["shard"]
    )
    return numbered_df.selectExpr("row.*", "shard", "position - 1 AS slot")


def rows_to_move(
    df: DataFrame, key: str, num_shards: int, new_num_shards: int
) -> DataFrame:
    """Return the rows that move on resharding, with their old ``shard`` and new ``grown_shard``."""
    assignments = F.struct(
        shard_of(key, num_shards).alias("shard"),
        shard_of(key, new_num_shards).alias("grown_shard"),
    )
    return with_struct_fields(df, assignments).where("shard <> grown_shard")


def write_shards(df: DataFrame, key: str, num_shards: int, path: str) -> None:
    """Write `df` to a new Parquet directory, partitioned by shard, in evenly sized files."""
    sharded_df = with_struct_fields(
        df, F.struct(shard_of(key, num_shards).alias("shard"))
    )
    sharded_df.hint("rebalance", "shard").write.parquet(path, partitionBy="shard")


def _seed(key: str) -> Column:
    return F.xxhash64(F.col(key).cast("string"))


def _next_random(random: Column) -> Column:
    """Compute ``random * LCG_MULTIPLIER + 1`` mod 2**64 in halves, as SQL raises on overflow."""
    # Treating the multiplier's low half as signed keeps every partial product below 2**63.
    high_factor = (LCG_MULTIPLIER + 2**31) >> 32
    low_factor = LCG_MULTIPLIER - (high_factor << 32)
    high = F.shiftright(random, 32)
    low = random.bitwiseAND(_LOW_32_BITS_MASK)
    result_low = low * low_factor + 1
    result_high = high * low_factor + low * high_factor + F.shiftright(result_low, 32)
    return F.shiftleft(result_high, 32).bitwiseOR(
        result_low.bitwiseAND(_LOW_32_BITS_MASK)
    )

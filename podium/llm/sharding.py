"""Stable sharding by jump consistent hashing (Lamping and Veach, 2014), in native Spark expressions.

A row's shard depends only on its key and the number of shards, so no lookup table is needed.
Scaling from n to n + 1 shards moves 1 / (n + 1) of the rows, all of them to the new shard.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    floor,
    lit,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from podium.llm.columns import let
from podium.operators.ranking import number_rows

# The multiplier of the algorithm's 64-bit linear congruential generator (LCG).
LCG_MULTIPLIER = 2862933555777941757

_LOW_32_MASK = (1 << 32) - 1
# A key jumps about ln(num_shards) times. The probability of exceeding this limit is below 1e-30
# at 2^31 shards.
_MAX_JUMPS = 100


def _lcg_step(state: Column) -> Column:
    """Compute `state * LCG_MULTIPLIER + 1` modulo 2^64, using 32-bit halves to avoid overflow."""
    multiplier_low = (LCG_MULTIPLIER & _LOW_32_MASK) - (1 << 32)
    multiplier_high = (LCG_MULTIPLIER - multiplier_low) >> 32
    high = shiftrightunsigned(state, 32)
    low = state.bitwiseAND(_LOW_32_MASK)
    result_low = low * multiplier_low + 1
    result_high = (
        shiftright(result_low, 32)
        + (low * multiplier_high).bitwiseAND(_LOW_32_MASK)
        + (high * multiplier_low).bitwiseAND(_LOW_32_MASK)
    )
    return shiftleft(result_high, 32).bitwiseOR(result_low.bitwiseAND(_LOW_32_MASK))


def jump_hash(seed: Column, num_shards: int) -> Column:
    """Map a 64-bit integer to a zero-based shard index."""
    if not 0 < num_shards < 1 << 31:
        raise ValueError("the number of shards must be a positive 32-bit integer")

    def make_acc(state: Column, shard: Column, target: Column) -> Column:
        return struct(
            state.alias("state"), shard.alias("shard"), target.alias("target")
        )

    def jump(acc: Column, _: Column) -> Column:
        def advance(state: Column) -> Column:
            stride = float(1 << 31) / (shiftrightunsigned(state, 33) + 1)
            return make_acc(state, acc["target"], floor((acc["target"] + 1) * stride))

        return when(
            acc["target"] < num_shards, let(_lcg_step(acc["state"]), advance)
        ).otherwise(acc)

    zero = lit(0).cast("long")
    jumps = sequence(lit(1), lit(min(num_shards, _MAX_JUMPS)))
    return aggregate(jumps, make_acc(seed.cast("long"), zero, zero), jump)[
        "shard"
    ].cast("int")


def shard_for_key(key: Column, num_shards: int) -> Column:
    """Return a key's shard. Keys are hashed as strings, so type widening preserves assignments.

    All null keys map to the same shard.
    """
    return jump_hash(xxhash64(key.cast("string")), num_shards)


def assign_shards(df: DataFrame, key: str, num_shards: int) -> DataFrame:
    """Add `shard` and `slot`, the row's gapless zero-based index in its shard, ordered by key.

    Null keys sort first. Rows with the same key get consecutive slots in nondeterministic order.
    Neither a shard nor a key has to fit in a single task.
    """
    sharded = df.select(
        struct("*").alias("row"),
        shard_for_key(df[key], num_shards).alias("shard"),
        df[key].alias("key"),
        spark_partition_id().alias("origin"),
    )
    numbered = number_rows(sharded, ["shard"], ["key", "origin"])
    row = (
        col("row")
        .withField("shard", col("shard"))
        .withField("slot", col("position") - 1)
    )
    return numbered.select(row.alias("row")).select("row.*")


def find_rows_to_reshard(
    df: DataFrame, key: str, num_shards: int, new_num_shards: int
) -> DataFrame:
    """Return the rows that move when the shard count changes, with `shard` and `new_shard`."""
    shard_cols = {
        "shard": shard_for_key(df[key], num_shards),
        "new_shard": shard_for_key(df[key], new_num_shards),
    }
    return df.withColumns(shard_cols).filter("shard != new_shard")


def write_shards(df: DataFrame, key: str, num_shards: int, path: str) -> None:
    """Write Parquet to new partitions `<path>/shard=<n>`, splitting large shards across tasks."""
    sharded = df.withColumn("shard", shard_for_key(df[key], num_shards))
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)

"""Equi-joins for skewed data, where a single key may hold a third of the large side's rows.

Spark's adaptive skew handling does not apply when the other side is an aggregate on the join key,
which is the usual case here. These joins salt the hot keys themselves.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from podium.session import (
    estimated_bytes,
    fits_broadcast,
    safe_to_broadcast,
    get_shuffle_partitions,
)

ORIGIN_COL = "_origin"

_SALT_COL = "_salt"
_STRIPE_COLS = ("_left_stripe", "_right_stripe")
_BUCKETS_PER_TASK = 16
_SALTS_PER_TASK = 4
_SMALL_JOIN_PAIRS = 1_000_000


def _deterministic_salt(rows: DataFrame) -> Column:
    """Return a per-row salt that, unlike rand(), is stable across task retries."""
    return (
        col(ORIGIN_COL)
        if ORIGIN_COL in rows.columns
        else F.hash("*", spark_partition_id())
    )


def with_origin(df: DataFrame) -> DataFrame:
    """Add `ORIGIN_COL`, a hash of each row's source file and position, for use as the join salt.

    The hash is deterministic and reads no data columns, so column pruning and filter pushdown still
    work through a salted join. Sources without file metadata fall back to hashing the whole row.
    """
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return df.withColumn(ORIGIN_COL, _deterministic_salt(df))
    metadata_fields = df.select(metadata).schema[0].dataType.names
    position_field = (
        "row_index" if "row_index" in metadata_fields else "file_block_start"
    )
    return df.withColumn(
        ORIGIN_COL, F.hash(metadata["file_path"], metadata[position_field])
    )


def _hash_bucket_sql(rows: DataFrame, keys: Sequence[str]) -> str:
    """Build a SQL expression that hashes the join key into a fixed number of buckets per task."""
    # Equal numbers of different widths hash differently, so cast both sides to the types in `rows`.
    cast_keys = ", ".join(
        f"cast({k} AS {rows.schema[k].dataType.simpleString()})" for k in keys
    )
    return f"pmod(xxhash64({cast_keys}), {get_shuffle_partitions(rows.sparkSession) * _BUCKETS_PER_TASK})"


def _find_hot_buckets(
    bucket_costs: Mapping[int, float], num_tasks: int
) -> dict[int, int]:
    """Return the salt count for each bucket whose cost exceeds half the average cost per task."""
    avg_task_cost = sum(bucket_costs.values()) / num_tasks
    hot_buckets = {
        bucket: cost
        for bucket, cost in bucket_costs.items()
        if cost > avg_task_cost / 2
    }
    return {
        bucket: math.ceil(_SALTS_PER_TASK * cost / avg_task_cost)
        for bucket, cost in hot_buckets.items()
    }


def _pieces(bucket_sql: str, salt_counts: Mapping[int, int]) -> Column:
    map_entries = ", ".join(
        f"{bucket}L, {count}" for bucket, count in salt_counts.items()
    )
    return expr(f"coalesce(try_element_at(map({map_entries}), {bucket_sql}), 1)")


class _KeySalter:
    """Salts hot keys on the skewed side and replicates the other side's rows for each salt value.

    Keys are counted in a fixed number of hash buckets, so skew detection shuffles and collects a
    bounded amount of data. Only hot buckets are salted, in proportion to their size.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        bucket_sql = _hash_bucket_sql(rows, keys)
        bucket_sizes = dict(rows.groupBy(expr(bucket_sql)).count().collect())
        self._pieces: Column | None = None
        self.keys = list(keys)
        if salt_counts := _find_hot_buckets(
            bucket_sizes, get_shuffle_partitions(rows.sparkSession)
        ):
            self._pieces = _pieces(bucket_sql, salt_counts)
            self.keys.append(_SALT_COL)

    def split(self, rows: DataFrame) -> DataFrame:
        if self._pieces is None:
            return rows
        return rows.withColumn(_SALT_COL, pmod(_deterministic_salt(rows), self._pieces))

    def join(self, salted_df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
        if self._pieces is not None:
            lookup_df = lookup_df.withColumn(
                _SALT_COL, explode(sequence(lit(0), self._pieces - 1))
            )
        return salted_df.join(lookup_df, self.keys, how).drop(_SALT_COL)


def skew_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join skewed `rows` to a lookup table with few rows per key (inner, left, semi or anti).

    A side is broadcast only if it fits comfortably in driver memory; otherwise both are shuffled.
    Above the broadcast threshold, the shuffle join takes one extra pass to detect hot keys. Pass
    `like` to run that pass on a cheaper DataFrame with the same keys as `rows`, or a superset.
    Unless `with_origin` was applied, the salt hashes every column, so drop unused columns first.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be salted")
    # Choose the broadcast side explicitly. Spark would otherwise collect millions of rows on the
    # driver if they compress well, even when the other side is the small one.
    candidates = (
        sorted((lookup_df, rows), key=estimated_bytes)
        if how == "inner"
        else [lookup_df]
    )
    broadcast_side = next(filter(safe_to_broadcast, candidates), None)
    if broadcast_side is lookup_df:
        return rows.join(broadcast(lookup_df), list(keys), how)
    if broadcast_side is rows:
        return broadcast(rows).join(lookup_df, list(keys), how)
    lookup_df = lookup_df.hint("merge")
    like = rows if like is None else like
    if fits_broadcast(like):
        return rows.join(lookup_df, list(keys), how)
    salter = _KeySalter(like, keys)
    return salter.join(salter.split(rows), lookup_df, how)


def _choose_left_stripe_count(
    num_cells: int, left_count: float, right_count: float
) -> int:
    """Choose the left stripe count that keeps grid cells roughly square, minimizing replication."""
    return min(
        math.ceil(math.sqrt(num_cells * (left_count + 1) / (right_count + 1))),
        num_cells,
    )


class PairJoin:
    """A skew-aware many-to-many inner join.

    The cost depends on the number of output pairs, which Spark cannot infer from the input size,
    so one pass counts them up front. Both sides of a hot key are then salted into stripes, forming
    a grid in which each cell (a pair of stripes) is joined independently.
    """

    def __init__(self, left: DataFrame, right: DataFrame, keys: Sequence[str]):
        self._keys = list(keys)
        self._tasks = get_shuffle_partitions(left.sparkSession)
        bucket_sql = _hash_bucket_sql(left, keys)
        bucket_stats = (
            left.selectExpr(*keys, "1D AS _left", "0D AS _right")
            .union(right.selectExpr(*keys, "0D", "1D"))
            .dropna(subset=self._keys)
            .groupBy(*keys)
            .agg(F.sum("_left").alias("_left"), F.sum("_right").alias("_right"))
            .groupBy(expr(bucket_sql))
            .agg(
                F.sum("_left"),
                F.sum("_right"),
                expr("sum(_left * _right + _left + _right)"),
            )
            .collect()
        )
        row_counts = {
            bucket: (n_left, n_right) for bucket, n_left, n_right, _ in bucket_stats
        }
        costs = {bucket: cost for bucket, _, _, cost in bucket_stats}
        is_small = sum(costs.values()) < _SMALL_JOIN_PAIRS and all(
            map(fits_broadcast, (left, right))
        )
        cell_counts = {} if is_small else _find_hot_buckets(costs, self._tasks)
        left_stripes = {
            bucket: _choose_left_stripe_count(n, *row_counts[bucket])
            for bucket, n in cell_counts.items()
        }
        right_stripes = {
            bucket: math.ceil(n / left_stripes[bucket])
            for bucket, n in cell_counts.items()
        }
        self._stripes = dict(
            zip(
                _STRIPE_COLS,
                (
                    _pieces(bucket_sql, n)
                    for n in (left_stripes, right_stripes)
                    if cell_counts
                ),
            )
        )
        self._swells = not is_small and sum(costs.values()) > 4 * sum(
            map(sum, row_counts.values())
        )

    def join(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Join the DataFrames given to the constructor, or others with no more rows per key."""
        keys = [*self._keys, *self._stripes]

        def salt_and_replicate(rows: DataFrame, salt_col: str) -> DataFrame:
            salt = _deterministic_salt(rows)
            for name, count in sorted(
                self._stripes.items(), key=lambda item: item[0] != salt_col
            ):
                all_stripes = explode(sequence(lit(0), count - 1))
                rows = rows.withColumn(
                    name, pmod(salt, count) if name == salt_col else all_stripes
                )
            rows = rows.drop(ORIGIN_COL)
            # Pin the partition count, or AQE would coalesce partitions based on their small input.
            return (
                rows.repartition(self._tasks, *keys)
                if self._stripes or self._swells
                else rows
            )

        return (
            salt_and_replicate(left, _STRIPE_COLS[0])
            .join(salt_and_replicate(right, _STRIPE_COLS[1]), keys)
            .drop(*_STRIPE_COLS)
        )


def pair_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join, spreading hot keys across tasks. Reads both inputs twice."""
    return PairJoin(left, right, keys).join(left, right)


def flag_matches(
    rows: DataFrame, lookup_df: DataFrame, **keys_by_flag: Sequence[str]
) -> DataFrame:
    """Add a boolean column per keyword argument, true if `lookup_df` has a match on those keys."""
    flagged_df = rows
    for flag, keys in keys_by_flag.items():
        lookup_keys_df = lookup_df.select(*keys).distinct().withColumn(flag, lit(True))
        flagged_df = skew_join(flagged_df, lookup_keys_df, keys, "left", like=rows)
    return flagged_df.fillna(False, list(keys_by_flag)).select(
        *rows.columns, *keys_by_flag
    )


class RepeatedJoin:
    """Salts, sorts and caches the static side of an iterative join once, for reuse across steps.

    Use it as a context manager. `rows` should be materialized, as lost partitions are recomputed from it.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._rows = rows
        self._keys = list(keys)
        self._salting: _KeySalter | None = None

    def __enter__(self) -> "RepeatedJoin":
        if not fits_broadcast(self._rows):
            self._salting = _KeySalter(self._rows, self._keys)
            salted_df = self._salting.split(self._rows)
            keys = self._salting.keys
            self._rows = (
                salted_df.repartition(*keys).sortWithinPartitions(*keys).persist()
            )
        return self

    def __exit__(self, *exc_info) -> None:
        if self._salting:
            self._rows.unpersist()

    def join(self, lookup_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the static side to the current iteration's DataFrame."""
        if self._salting:
            return self._salting.join(self._rows, lookup_df, how)
        return self._rows.join(lookup_df, self._keys, how)

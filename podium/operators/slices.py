"""Range partitioning into slices of roughly equal size, regardless of group boundaries.

Slice boundaries are computed once from a sample. A binary search expression then assigns each row
to its slice, so partitioning takes a single shuffle and is deterministic across retries.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import (
    aggregate,
    asc,
    col,
    count,
    desc,
    expr,
    from_json,
    get,
    lead,
    lit,
    ntile,
    struct,
    to_json,
)
from pyspark.sql.types import ArrayType

from podium.session import fits_broadcast, get_shuffle_partitions
from podium.sources.scratch import materialize_and_measure

SLICE_COL = "_slice"

_SAMPLES_PER_SLICE = 100
# Boundaries are serialized as JSON. Precision loss can shift a boundary but never reorders slices.
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


class Descending(NamedTuple):
    """A column sorted in descending order, nulls last."""

    column: str


Order = Sequence[str | Descending]


def sort_keys(order_by: Order) -> list[Column]:
    """Convert an `Order` to Spark sort expressions."""
    return [
        desc(key.column) if isinstance(key, Descending) else asc(key)
        for key in order_by
    ]


class Slices:
    """Assigns rows to range partitions. The `rows` attribute is the input with `SLICE_COL` added.

    An input within the broadcast threshold is a single slice. A larger one is materialized so that
    sampling and all downstream reads see the same data.
    """

    def __init__(self, rows: DataFrame, order_by: Order):
        self._order = order_by
        self._names = [
            key.column if isinstance(key, Descending) else key for key in order_by
        ]
        self._count = 1 << (get_shuffle_partitions(rows.sparkSession) - 1).bit_length()
        self._boundaries: list[Row] = []
        if not fits_broadcast(rows):
            rows, row_count = materialize_and_measure(rows, count("*"))
            if row_count and not fits_broadcast(rows):
                self._boundaries = self._sample_boundaries(
                    rows.select(*self._names), row_count
                )
        self.rows = rows.withColumn(
            SLICE_COL, self._search(rows) if self.is_cut else lit(0)
        )

    @property
    def is_cut(self) -> bool:
        """Whether there is more than one slice."""
        return bool(self._boundaries)

    def gathered(self) -> DataFrame:
        """Return the rows with one partition per slice. Hash partitioning would cause collisions."""
        return (
            self.rows.repartitionById(self._count, SLICE_COL)
            if self.is_cut
            else self.rows
        )

    def may_span(self, group_cols: Sequence[str]) -> Column:
        """Check whether a row's group, a prefix of the sort key, may cross a slice boundary."""
        boundary_hashes = ", ".join(
            {f"{boundary.hashes[len(group_cols)]}L" for boundary in self._boundaries}
        )
        return expr(f"{self._hash('', len(group_cols))} IN ({boundary_hashes})")

    def _hash(self, qualifier: str, num_cols: int) -> str:
        return f"xxhash64(0{''.join(f', {qualifier}{name}' for name in self._names[:num_cols])})"

    def _sample_boundaries(self, keys_df: DataFrame, row_count: int) -> list[Row]:
        """Return the sampled upper bound of each slice but the last, with hashes of its key prefixes."""
        window = Window.orderBy(*sort_keys(self._order))
        prefix_hashes = ", ".join(
            self._hash("key.", n) for n in range(len(self._names) + 1)
        )
        boundaries_df = (
            keys_df.sample(
                min(_SAMPLES_PER_SLICE * self._count / row_count, 1.0), seed=0
            )
            .withColumn(SLICE_COL, ntile(self._count).over(window))
            .withColumn("_next", lead(SLICE_COL).over(window))
            .filter(f"_next > {SLICE_COL}")
            .select(
                SLICE_COL, to_json(struct(*self._names), _JSON_OPTIONS).alias("json")
            )
            .withColumn("key", from_json("json", keys_df.schema, _JSON_OPTIONS))
            .selectExpr(SLICE_COL, "json", f"array({prefix_hashes}) AS hashes")
        )
        return sorted(boundaries_df.collect())

    def _search(self, rows: DataFrame) -> Column:
        """Build an expression that finds each row's slice in a binary search tree of boundaries.

        The tree levels are folded in one expression. With a column per level, Spark's optimizer
        would inline them into one another and the plan would grow exponentially with tree depth.
        """
        json_bounds = [boundary.json for boundary in self._boundaries]
        json_bounds += json_bounds[-1:] * (self._count - 1 - len(json_bounds))
        levels, step = [], self._count
        while step := step // 2:
            levels.append(f"[{','.join(json_bounds[step - 1 :: 2 * step])}]")
        tree_schema = ArrayType(ArrayType(rows.select(*self._names).schema))
        tree = from_json(lit(f"[{','.join(levels)}]"), tree_schema, _JSON_OPTIONS)

        def descend(node: Column, level: Column) -> Column:
            return 2 * node + self._is_after(get(level, node)).cast("int")

        return aggregate(tree, lit(0), descend)

    def _is_after(self, boundary: Column) -> Column:
        # Swap the operands of descending columns so one struct comparison covers the whole sort key.
        operands = []
        for name, key in zip(self._names, self._order):
            value = col(name)
            bound = boundary[name].alias(name)
            operands.append(
                (bound, value) if isinstance(key, Descending) else (value, bound)
            )
        lhs, rhs = zip(*operands)
        return struct(*lhs) > struct(*rhs)

"""Window functions for groups that are too large for one task.

A plain window sends a whole group to one task. Here each window runs within a slice. The few groups
that cross a slice boundary, at most two per slice, are then corrected from per-slice subtotals.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, expr, greatest, least

from podium.operators.slices import SLICE_COL, Order, Slices, sort_keys
from podium.sources.scratch import materialize

_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)
_COMBINERS = {
    F.sum: lambda left, right: coalesce(left + right, left, right),
    F.min: least,
    F.max: greatest,
}


class Measure(NamedTuple):
    """A running or whole-group window aggregate using `F.sum`, `F.min` or `F.max`."""

    fold: Callable[[Column], Column]
    value: Column
    group: tuple[str, ...]
    running: bool


def running(
    agg_func: Callable, value: Column, group_cols: Sequence[str] = ()
) -> Measure:
    """Define a running aggregate over the group's rows up to and including the current row."""
    return Measure(agg_func, value, tuple(group_cols), running=True)


def whole(agg_func: Callable, value: Column, group_cols: Sequence[str] = ()) -> Measure:
    """Define an aggregate over all rows of the group."""
    return Measure(agg_func, value, tuple(group_cols), running=False)


def _within_slice_window(group_cols: Sequence[str], order_by: Order) -> WindowSpec:
    window = Window.partitionBy(SLICE_COL, *group_cols).orderBy(
        *sort_keys(order_by[len(group_cols) :])
    )
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_slices_window(group_cols: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*group_cols)
        .orderBy(SLICE_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_corrections(
    rows: DataFrame,
    spanning_df: DataFrame,
    group_cols: Sequence[str],
    subtotals: Sequence[Column],
    *corrections: Mapping[str, Column],
) -> DataFrame:
    """Add correction columns, computed in order from per-slice subtotals of groups that span slices."""
    keys = [SLICE_COL, *group_cols]
    subtotals_df = spanning_df.groupBy(*keys).agg(*subtotals)
    for columns in corrections:
        subtotals_df = subtotals_df.withColumns(columns)
    correction_cols = [name for columns in corrections for name in columns]
    subtotals_df = subtotals_df.selectExpr(
        *(f"{key} AS _of_{key}" for key in keys), *correction_cols
    )
    join_condition = expr(" AND ".join(f"{key} <=> _of_{key}" for key in keys))
    # Each slice overlaps at most two spanning groups, which bounds the broadcast size.
    return rows.join(broadcast(subtotals_df), join_condition, "left").select(
        *rows.columns, *correction_cols
    )


def sliced_window(rows: DataFrame, order_by: Order, **measures: Measure) -> DataFrame:
    """Add a column per measure, shuffling the input only once.

    `order_by` must start with every measure's group columns and should be unique per row, because
    tied rows are always assigned to the same slice.
    """
    groupings = sorted({measure.group for measure in measures.values()}, key=len)
    measures_by_group = {
        g: {n: m for n, m in measures.items() if m.group == g} for g in groupings
    }
    slices = Slices(rows, order_by)
    result_df = slices.gathered()
    for group_cols, group_measures in measures_by_group.items():
        running_window = _within_slice_window(group_cols, order_by)
        frames = {
            True: running_window,
            False: running_window.rowsBetween(*_UNBOUNDED_FRAME),
        }
        result_df = result_df.withColumns(
            {
                name: m.fold(m.value).over(frames[m.running])
                for name, m in group_measures.items()
            }
        )
    if not slices.is_cut:
        return result_df.select(*rows.columns, *measures)

    for group_cols, group_measures in measures_by_group.items():
        frames = {
            True: _preceding_slices_window(group_cols),
            False: Window.partitionBy(*group_cols),
        }
        subtotals = [m.fold(m.value).alias(name) for name, m in group_measures.items()]
        corrections = {
            f"_{name}": m.fold(name).over(frames[m.running])
            for name, m in group_measures.items()
        }
        spanning_df = slices.rows.filter(slices.may_span(group_cols))
        result_df = _with_corrections(
            result_df, spanning_df, group_cols, subtotals, corrections
        )

    def apply_correction(name: str, measure: Measure) -> Column:
        combine = _COMBINERS[measure.fold] if measure.running else coalesce
        return combine(col(f"_{name}"), col(name)).alias(name)

    return result_df.select(
        *rows.columns, *(apply_correction(*item) for item in measures.items())
    )


def running_balance(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    amount_col: str,
    opening_balance: float,
) -> DataFrame:
    """Add the row number (`step`), running `balance` and running maximum balance (`peak`) per group."""
    order_by = [*group_cols, *order_by]
    slices = Slices(rows, order_by)
    running_window = _within_slice_window(group_cols, order_by)
    preceding_window = _preceding_slices_window(group_cols)
    running_totals = {
        "step": count("*").over(running_window),
        "balance": F.sum(amount_col).over(running_window),
    }
    partial_df = (
        slices.gathered()
        .withColumns(running_totals)
        .withColumn("peak", F.max("balance").over(running_window))
    )
    if not slices.is_cut:
        balance_cols = (
            (opening_balance + col(name)).alias(name) for name in ("balance", "peak")
        )
        return partial_df.select(*rows.columns, "step", *balance_cols)

    # A slice's peak depends on row order, so the subtotals must be computed from the window output.
    partial_df = materialize(partial_df)
    slice_offset = opening_balance + expr("coalesce(_balance, 0)")
    corrected_df = _with_corrections(
        partial_df,
        partial_df.filter(slices.may_span(group_cols)),
        group_cols,
        [
            F.sum(amount_col).alias(amount_col),
            F.max("step").alias("step"),
            F.max("peak").alias("peak"),
        ],
        {
            "_step": F.sum("step").over(preceding_window),
            "_balance": F.sum(amount_col).over(preceding_window),
        },
        {"_peak": F.max(slice_offset + col("peak")).over(preceding_window)},
    )
    return corrected_df.select(
        *rows.columns,
        expr("coalesce(_step, 0) + step").alias("step"),
        (slice_offset + col("balance")).alias("balance"),
        greatest(slice_offset + col("peak"), "_peak").alias("peak"),
    )

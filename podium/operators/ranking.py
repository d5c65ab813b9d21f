"""Row numbering, ranking and top-k. No group or set of tied rows has to fit in one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, row_number

from podium.operators.slices import Descending, Order, sort_keys
from podium.operators.windows import running, sliced_window


def number_rows(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    output_col: str = "position",
) -> DataFrame:
    """Add a row number within each group, starting at 1, without ties or gaps."""
    return sliced_window(
        rows,
        [*group_cols, *order_by],
        **{output_col: running(F.sum, lit(1), group_cols)}
    )


def rank_rows(
    rows: DataFrame,
    group_cols: Sequence[str],
    score_col: str,
    id_cols: Sequence[str],
    output_col: str = "rank",
) -> DataFrame:
    """Rank rows within each group by descending score. Ties share a rank, as in SQL `RANK()`.

    `id_cols` distinguishes tied rows so that a large tie can be spread across tasks.
    """
    counted_df = sliced_window(
        rows,
        [*group_cols, Descending(score_col), *id_cols],
        _in_group=running(F.sum, lit(1), group_cols),
        _in_tie=running(F.sum, lit(1), [*group_cols, score_col]),
    )
    return counted_df.select(
        *rows.columns, expr("_in_group - _in_tie + 1").alias(output_col)
    )


def top_k(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    k: int,
    output_col: str = "rank",
) -> DataFrame:
    """Return the first k rows of each group, numbered from 1. Ties beyond row k are dropped."""
    # Up to this threshold, Spark applies the group limit within each task before the shuffle.
    if k <= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        window = Window.partitionBy(*group_cols).orderBy(*sort_keys(order_by))
        return rows.withColumn(output_col, row_number().over(window)).filter(
            col(output_col) <= k
        )
    top_df = number_rows(rows, group_cols, order_by, output_col).filter(
        col(output_col) <= k
    )
    return top_df.withColumn(output_col, col(output_col).cast("int"))


def filter_to_extreme(rows: DataFrame, agg_func: Callable, score_col: str) -> DataFrame:
    """Return all rows whose score equals the global `F.max` or `F.min`, given as `agg_func`."""
    return rows.filter(col(score_col) == rows.agg(agg_func(score_col)).scalar())


def mode_per_group(
    rows: DataFrame, group_cols: Sequence[str], value_col: str, weight: Column | int = 1
) -> DataFrame:
    """Return each group's most frequent non-null value, breaking ties by the lowest value."""
    grouped = rows.filter(isnotnull(value_col)).groupBy(*group_cols, value_col)
    counts_df = grouped.agg(F.sum(lit(weight)).alias("count"))
    return top_k(counts_df, group_cols, [Descending("count"), value_col], 1).select(
        *group_cols, value_col
    )

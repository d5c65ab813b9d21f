"""Exact column-level profiling statistics for a set of tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, struct

from podium.functions.text import quoted

# Each value is cast into one of these typed fields for comparison, based on its source type.
_FIELD_TYPES = {"whole": "bigint", "number": "double", "date": "date", "text": "string"}
_FIELD_BY_TYPE = {"int": "whole", "bigint": "whole", "double": "number", "date": "date"}


def _build_cell_struct(column_name: str, stored_type: str, value: Column) -> Column:
    target_field = _FIELD_BY_TYPE.get(stored_type, "text")
    values = (
        (value if f == target_field else lit(None)).cast(dtype).alias(f)
        for f, dtype in _FIELD_TYPES.items()
    )
    return struct(
        lit(column_name).alias("column_name"),
        lit(stored_type).alias("stored_type"),
        *values,
    )


def _unpivot_table(table_name: str, df: DataFrame) -> DataFrame:
    """Unpivot to one row per cell, plus a zero-count null per column so empty tables still appear."""
    value_cells = (
        _build_cell_struct(column, dtype, col(quoted(column)))
        for column, dtype in df.dtypes
    )
    null_cells = (
        _build_cell_struct(column, dtype, lit(None)) for column, dtype in df.dtypes
    )
    return (
        df.select(inline(array(*value_cells)), lit(1).alias("rows"))
        .union(
            df.sparkSession.range(0, 1, 1, 1).select(inline(array(*null_cells)), lit(0))
        )
        .withColumn("table_name", lit(table_name))
    )


def profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the type, row count, null count, distinct count, min and max of each table's columns.

    Min and max are reported in separate column pairs for numbers (finite only), dates and text.
    """
    group_cols = ["table_name", "column_name", "stored_type"]
    finite_number = (
        "coalesce(double(whole), if(abs(number) < double('inf'), number, NULL))"
    )
    is_null = " AND ".join(f"{field} IS NULL" for field in _FIELD_TYPES)
    agg_exprs = [
        "sum(rows) AS n_rows",
        f"sum(rows) FILTER (WHERE {is_null}) AS n_null",
        f"count_if(NOT ({is_null})) AS n_distinct",
        *(
            f"{agg_name}({value}) AS {agg_name}_{suffix}"
            for suffix, value in {
                "number": finite_number,
                "date": "date",
                "text": "text",
            }.items()
            for agg_name in ("min", "max")
        ),
    ]
    cells_df = reduce(
        DataFrame.union, (_unpivot_table(name, df) for name, df in tables.items())
    )
    value_counts_df = cells_df.groupBy(*group_cols, *_FIELD_TYPES).agg(
        F.sum("rows").alias("rows")
    )
    return value_counts_df.groupBy(*group_cols).agg(*map(expr, agg_exprs))

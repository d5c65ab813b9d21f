"""Read and write CSV files with headers, using an explicit or inferred schema."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    expr,
    get,
    lit,
    nullif,
    posexplode,
    regexp_replace,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from podium.functions.text import quoted, to_integer

# Maps table column names to CSV header names where the two differ.
HEADER_ALIASES = {"height_m": "height(m)", "weight_kg": "weight(kg)"}
CORRUPT_RECORD_COL = "unreadable_row"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_DOUBLE_PATTERN = (
    r"\A[+-]?(([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?|(?i:nan|inf|infinity))\z"
)
_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def write_csv(
    df: DataFrame, path: str, header_aliases: Mapping[str, str] = HEADER_ALIASES
) -> None:
    """Write CSV files to a new directory, preserving whitespace, commas, quotes and newlines."""
    df.withColumnsRenamed(dict(header_aliases)).write.options(
        **_CSV_OPTIONS, quoteAll=True
    ).csv(path)


def read_csv_text(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read a CSV file or directory with all columns as strings."""
    return spark.read.options(**_CSV_OPTIONS, multiLine=multiline).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read a CSV file or directory, treating empty strings as null.

    Without a schema, column names come from the header and each column gets the narrowest type
    that fits all its values, which requires an extra pass. With a schema, a mismatched header
    raises an error; values that fail to parse become null, and the raw record is kept in the extra
    column `unreadable_row`. `multiline` allows newlines in quoted fields, but makes the files
    non-splittable.
    """
    if schema is None:
        raw_df = read_csv_text(spark, path, multiline)
        return apply_types(raw_df, infer_column_types({path: raw_df})[path])
    fields = [
        StructField(HEADER_ALIASES.get(c.name, c.name), c.dataType) for c in schema
    ]
    expected_header = [field.name for field in fields]
    actual_header = read_csv_text(spark, path).columns
    if [name.lower() for name in actual_header] != expected_header:
        raise ValueError(
            f"{path} has the header {actual_header}, expected {expected_header}"
        )
    # Tasks validate the header of each remaining file when they open it.
    reader = spark.read.options(
        **_CSV_OPTIONS,
        multiLine=multiline,
        enforceSchema=False,
        columnNameOfCorruptRecord=CORRUPT_RECORD_COL,
    )
    read_schema = StructType([*fields, StructField(CORRUPT_RECORD_COL, StringType())])
    return reader.schema(read_schema).csv(path).toDF(*schema.names, CORRUPT_RECORD_COL)


def _infer_narrowest_type(value: Column) -> Column:
    int_value = to_integer(value)
    numeric_type = (
        when(int_value.try_cast("int").isNotNull(), "int")
        .when(int_value.isNotNull(), "bigint")
        .otherwise("double")
    )
    return (
        when(value.isNull() | (value == ""), None)
        .when(value.rlike(_DOUBLE_PATTERN), numeric_type)
        .when(value.rlike(_DATE_PATTERN) & value.try_cast("date").isNotNull(), "date")
        .otherwise("string")
    )


def _unpivot_table(table_name: str, raw_df: DataFrame) -> DataFrame:
    """Unpivot to one row per cell. A zero-count placeholder row keeps an empty table's columns."""
    fields_df = raw_df.select(
        array(*map(quoted, raw_df.columns)).alias("fields"), lit(1).alias("rows")
    )
    placeholder_df = raw_df.sparkSession.range(0, 1, 1, 1).selectExpr(
        f"array_repeat('', {len(raw_df.columns)}) AS fields", "0 AS rows"
    )
    return fields_df.unionByName(placeholder_df).select(
        lit(table_name).alias("table_name"),
        posexplode("fields").alias("index", "text"),
        "rows",
    )


def infer_types(raw_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Infer the narrowest type that fits all values in each column of the all-string tables."""
    cells_df = reduce(
        DataFrame.unionByName,
        (_unpivot_table(name, df) for name, df in raw_dfs.items()),
    )
    column_stats_df = (
        cells_df.groupBy(
            "table_name", "index", _infer_narrowest_type(col("text")).alias("type")
        )
        .agg(F.sum("rows").alias("rows"))
        .groupBy("table_name", "index")
        .agg(
            F.sum("rows").alias("n_rows"),
            expr("sum(rows) FILTER (WHERE type IS NULL)").alias("n_empty"),
            collect_set("type").alias("types"),
        )
    )
    header = coalesce(
        *(
            when(col("table_name") == name, lit(df.columns))
            for name, df in raw_dfs.items()
        )
    )
    widest_type_sql = """CASE
        WHEN size(types) = 1 THEN types[0]
        WHEN size(types) = 0 OR arrays_overlap(types, array('date', 'string')) THEN 'string'
        WHEN array_contains(types, 'double') THEN 'double'
        ELSE 'bigint' END"""
    return column_stats_df.select(
        "table_name",
        get(header, "index").alias("column_name"),
        (col("index") + 1).alias("position"),
        "n_rows",
        "n_empty",
        expr(widest_type_sql).alias("inferred_type"),
    )


def infer_column_types(raw_dfs: Mapping[str, DataFrame]) -> dict[str, dict[str, str]]:
    """Collect the result of `infer_types` into a `{table: {column: type}}` mapping."""
    types_by_table = {name: {} for name in raw_dfs}
    for row in infer_types(raw_dfs).collect():
        types_by_table[row.table_name][row.column_name] = row.inferred_type
    return types_by_table


def apply_types(raw_df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to their inferred types."""

    def cast_column(name: str) -> Column:
        value = nullif(col(quoted(name)), lit(""))
        if column_types[name] == "double":
            value = regexp_replace(value, r"(?i)\A[+-](?=nan)", "")
        return value.cast(column_types[name])

    return raw_df.withColumns({name: cast_column(name) for name in column_types})

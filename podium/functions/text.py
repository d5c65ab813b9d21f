"""String normalization and strict integer parsing."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import btrim, lit, trim, upper, when
from pyspark.sql.types import StringType

# All Unicode whitespace characters; the ideographic space (U+3000) has the highest code point.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark treats special characters literally."""
    return "`" + name.replace("`", "``") + "`"


def _transform_string_columns(
    df: DataFrame, transform: Callable[[str], Column]
) -> DataFrame:
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns({name: transform(quoted(name)) for name in string_columns})


def upper_strings(df: DataFrame) -> DataFrame:
    """Uppercase every string column, including ids, without trimming."""
    return _transform_string_columns(df, upper)


def trim_strings(df: DataFrame) -> DataFrame:
    """Trim leading and trailing spaces from every string column."""
    return _transform_string_columns(df, trim)


def strip(text: Column | str) -> Column:
    """Strip all leading and trailing Unicode whitespace; `trim` removes only ASCII spaces."""
    return btrim(text, lit(WHITESPACE))


def to_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a bigint; null on any other input or on overflow."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))

"""Column expressions shared by several operators."""

import itertools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    col,
    element_at,
    flatten,
    length,
    lit,
    octet_length,
    sequence,
    size,
    substring,
    transform,
    when,
    zip_with,
)

_PREFIX_SUM_CHUNK_SIZE = 256


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for n in itertools.count() if (name := f"_work{n}") not in existing_names
    )


def text_or_empty(text: Column | str) -> Column:
    """Return the text, or an empty string if it is null."""
    # Referencing the column twice keeps it in a separate projection. Spark cannot plan a Python UDF
    # once nested lambdas, such as those in `replace_spans`, are inlined into its argument.
    column = col(text) if isinstance(text, str) else text
    return when(octet_length(column) > 0, column).otherwise("")


def text_bytes(text: Column | str) -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return text_or_empty(text).cast("binary")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, no matter how often `body` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def total(numbers: Column) -> Column:
    """Return the sum of an integer array."""
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def prefix_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an integer array.

    Appending copies the array, so sums are computed in small chunks, each offset by the total of
    the preceding chunks.
    """

    def scan(values: Column, initial: Column) -> Column:
        return aggregate(
            values,
            array(initial),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )

    def split_chunks(values: Column) -> Column:
        starts = sequence(lit(1), size(values) + 1, lit(_PREFIX_SUM_CHUNK_SIZE))
        return transform(
            starts, lambda start: F.slice(values, start, _PREFIX_SUM_CHUNK_SIZE)
        )

    def scan_chunks(chunks: Column) -> Column:
        return let(
            scan(transform(chunks, total), lit(0).cast("long")),
            lambda offsets: flatten(
                transform(
                    chunks,
                    lambda chunk, i: F.slice(
                        scan(chunk, offsets[i]), 2, _PREFIX_SUM_CHUNK_SIZE
                    ),
                )
            ),
        )

    return let(let(numbers, split_chunks), scan_chunks)


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each span of the text with `replacement`.

    Spans hold `start` and `end` byte offsets and must be sorted and non-overlapping.
    """

    def rewrite(data: Column, bound_spans: Column) -> Column:
        starts = array_prepend(bound_spans["end"], 0)
        ends = array_append(bound_spans["start"], length(data))
        segments = zip_with(
            starts, ends, lambda a, b: substring(data, a + 1, b - a).cast("string")
        )
        return array_join(segments, replacement)

    def replace(bound_spans: Column) -> Column:
        rewritten = let(text.cast("binary"), lambda data: rewrite(data, bound_spans))
        return when(size(bound_spans) > 0, rewritten).otherwise(text)

    return let(spans, replace)

"""Tests for shared column expressions, batch UDFs and sampling."""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql.functions import col, lpad

from podium.llm import workers
from podium.llm.columns import replace_spans, prefix_sums
from podium.llm.sampling import sample_by_key
from tests.helpers import collect_rows


def test_prefix_sums_across_chunk_boundaries(spark):
    arrays = [list(range(size)) for size in (0, 1, 255, 256, 257, 1000)]
    df = spark.createDataFrame([(array,) for array in arrays], "numbers array<int>")
    assert collect_rows(df.select(prefix_sums(col("numbers")))) == [
        (list(accumulate(array)),) for array in arrays
    ]


def test_replace_spans_uses_byte_offsets(spark):
    rows = [("é1é22", [(2, 3), (5, 7)]), ("ab", [(0, 2)]), ("ab", []), (None, [])]
    df = spark.createDataFrame(
        rows, "text string, spans array<struct<start: int, end: int>>"
    )
    replaced_df = df.select(replace_spans(col("text"), col("spans"), "_"))
    assert collect_rows(replaced_df) == [("é_é_",), ("_",), ("ab",), (None,)]


def test_batch_udf_splits_batches_by_size_and_preserves_row_count(spark, monkeypatch):
    monkeypatch.setattr(workers, "SLICE_SIZE", 100)
    batch_size_udf = workers.make_batch_udf(
        lambda x: pa.repeat(len(x), len(x)), pa.int64()
    )
    texts_df = spark.range(50, numPartitions=1).select(
        lpad(col("id"), 25, " ").alias("text")
    )
    batch_sizes = [
        size for (size,) in texts_df.select(batch_size_udf("text")).collect()
    ]
    assert len(batch_sizes) == 50 and max(batch_sizes) == 4


def test_sample_by_key_is_bounded_and_independent_of_partitioning(spark):
    sample_dfs = (
        sample_by_key(spark.range(500, numPartitions=n), "id", 20) for n in (1, 7)
    )
    single_partition_rows, multi_partition_rows = (
        sorted(collect_rows(df)) for df in sample_dfs
    )
    assert (
        single_partition_rows == multi_partition_rows
        and len(single_partition_rows) == 20
    )
    assert sample_by_key(spark.range(0), "id", 20).isEmpty()

"""Detect and remove benchmark contamination in training documents.

Documents are scanned map-side, word by word, with a suffix automaton built from the benchmark items.
Words are runs of ASCII letters, digits and non-ASCII characters; matching ignores ASCII case.
"""

import math
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    length,
    lit,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    xxhash64,
)

from podium.llm.columns import replace_spans, temp_column_name, text_bytes
from podium.llm.suffix_automaton import Item, SuffixAutomaton
from podium.llm.workers import WorkerSingleton, make_row_udf
from podium.operators.joins import ORIGIN_COL, skew_join
from podium.operators.windows import running, sliced_window
from podium.sources.scratch import materialize, release

# The ellipsis counts as a word, so the words on either side cannot join into a new matching n-gram.
OMISSION_MARKER = "[…]"
PART_BYTES = 4 << 20

_NORMALISATION_TABLE = bytes(
    (
        byte
        if byte > 127 or chr(byte) in string.ascii_letters + string.digits
        else ord(" ")
    )
    for byte in range(256)
).lower()
_SPAN_TYPE = pa.struct(
    {name: pa.int32() for name in ("start_word", "end_word", "start", "end")}
)
_OVERLAP_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "spans": pa.list_(_SPAN_TYPE),
        "items": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class OverlapThresholds:
    """Thresholds for flagging a match as a leak.

    A match must span at least `words` words or at least the `coverage` fraction of its item.
    """

    words: int = 10
    coverage: float = 1.0

    def window(self, n_item_words: int) -> int:
        """Return the minimum match length, in words, that counts as a leak of the item."""
        return max(1, min(self.words, math.ceil(self.coverage * n_item_words)))


def _build_automaton(
    items: list[tuple[str, bytes]], limits: OverlapThresholds
) -> SuffixAutomaton:
    tokenized = (
        (item_id, text.translate(_NORMALISATION_TABLE).split())
        for item_id, text in items
    )
    return SuffixAutomaton(
        [
            Item(item_id, words, limits.window(len(words)))
            for item_id, words in tokenized
        ]
    )


def _merge_spans(
    normalised: bytes, hits: list[tuple[int, int]]
) -> list[tuple[int, int, int, int]]:
    """Merge overlapping or adjacent word ranges and add their byte offsets."""
    merged: list[list[int]] = []
    for start, end in sorted(hits):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    in_word = np.frombuffer(b" %b " % normalised, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(np.diff(in_word))
    return [
        (start, end, boundaries[2 * start], boundaries[2 * end - 1])
        for start, end in merged
    ]


def _scan(
    automaton: WorkerSingleton, text: bytes, earlier: dict | None = None
) -> tuple:
    normalised = text.translate(_NORMALISATION_TABLE)
    words = normalised.split()
    hits = (
        [(span["start_word"], span["end_word"]) for span in earlier["spans"]]
        if earlier
        else []
    )
    # Thousands of items may share an n-gram, so read its item ids once rather than per occurrence.
    item_id_groups = {}
    for start, end, item_ids in automaton.get().occurrences(words):
        hits.append((start, end))
        item_id_groups[id(item_ids)] = item_ids
    items = set(earlier["items"] if earlier else ()).union(*item_id_groups.values())
    spans = _merge_spans(normalised, hits) if hits else []
    return (
        len(words),
        sum(span[1] - span[0] for span in spans),
        spans,
        sorted(items - {None}),
    )


def _split_benchmark(
    benchmark: DataFrame, part_bytes: int
) -> Iterator[list[tuple[str, bytes]]]:
    """Yield the distinct items in batches that exceed `part_bytes` by less than one item."""
    items = benchmark.select(
        col("item_id").cast("string").alias("name"), text_bytes("text").alias("text")
    ).distinct()
    item_bytes = length("text") + 1
    n_batches = math.ceil((items.agg(F.sum(item_bytes)).first()[0] or 1) / part_bytes)
    items = items.withColumn("lot", xxhash64("name", "text"))
    items = sliced_window(items, ["lot"], so_far=running(F.sum, item_bytes))
    for batch_id in range(n_batches):
        batch = items.filter(f"(so_far - 1) div {part_bytes:d} = {batch_id}").select(
            "name", "text"
        )
        yield [(item_id, bytes(text)) for item_id, text in batch.collect()]


def _text_digest() -> Column:
    return unhex(sha2(text_bytes("text"), 256)).alias("digest")


def _find_leaks(docs: DataFrame, scan_udf: Callable[..., Column]) -> DataFrame:
    """Return the `digest`, `spans` and `items` of each distinct text with at least one match."""
    scanned = docs.select(_text_digest(), scan_udf(text_bytes("text")).alias("overlap"))
    contaminated = scanned.filter("overlap.n_hit > 0")
    return materialize(
        contaminated.select("digest", "overlap.spans", "overlap.items").distinct()
    )


def _with_leaks(docs: DataFrame, leak_dfs: list[DataFrame], output: str) -> DataFrame:
    """Add a struct of each text's combined `spans` and `items` from `leak_dfs`; null if it has none."""
    agg_exprs = (
        flatten(collect_list(field)).alias(field) for field in ("spans", "items")
    )
    merged = (
        reduce(DataFrame.union, leak_dfs)
        .groupBy("digest")
        .agg(struct(*agg_exprs).alias(output))
    )
    merged = materialize(merged)
    release(*leak_dfs)
    keyed_docs = docs.select(
        struct("*").alias("row"), _text_digest(), spark_partition_id().alias(ORIGIN_COL)
    )
    return skew_join(keyed_docs, merged, ["digest"], "left").select("row.*", output)


def find_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    limits: OverlapThresholds = OverlapThresholds(),
    output: str = "overlap",
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Add a struct describing where each `text` overlaps with the benchmark (`item_id`, `text`).

    The struct holds `n_words`, the leaked word count `n_hit`, the merged `spans` of leaked words
    (word and byte offsets, end-exclusive) and the sorted ids of the leaked `items`. Items without
    words never match; items with a null id match but are not listed.

    An automaton uses about 100 times its items' size in memory on each worker. A benchmark larger
    than `part_bytes` is therefore matched in several passes, with the same result. Each extra pass
    reads only the texts and writes only the leaks, which are joined back to the documents once.
    """
    spark = docs.sparkSession
    text = text_bytes("text")
    final_scan, *extra_scans = (
        make_row_udf(
            partial(_scan, WorkerSingleton(spark, _build_automaton, items, limits)),
            _OVERLAP_TYPE,
        )
        for items in _split_benchmark(benchmark, part_bytes)
    )
    if not extra_scans:
        return docs.withColumn(output, final_scan(text))
    prior_leaks_col = temp_column_name(docs.withColumn(output, lit(None)))
    annotated = _with_leaks(
        docs, [_find_leaks(docs, scan) for scan in extra_scans], prior_leaks_col
    )
    return annotated.withColumn(output, final_scan(text, prior_leaks_col)).drop(
        prior_leaks_col
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    limits: OverlapThresholds = OverlapThresholds(),
    max_hit_share: float = 0.5,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Replace each leaked span with `OMISSION_MARKER` and drop heavily contaminated documents.

    A document is dropped if its fraction of leaked words exceeds `max_hit_share`. Documents
    without leaks, including those with null or empty text, pass through unchanged.
    """
    overlap_col = temp_column_name(docs)
    overlap = col(overlap_col)
    benchmark_without_ids = benchmark.withColumn("item_id", lit(None))
    return (
        find_overlap(docs, benchmark_without_ids, limits, overlap_col, part_bytes)
        .filter(overlap["n_hit"] <= max_hit_share * overlap["n_words"])
        .withColumn(
            "text", replace_spans(col("text"), overlap["spans"], OMISSION_MARKER)
        )
        .drop(overlap_col)
    )

"""Count tokens for a byte-level BPE `tokenizer.json` without materializing them.

Each piece's symbols are stored in a linked list and its mergeable pairs in a heap. Every merge
removes one symbol, so the token count is the byte count minus the merge count. No shuffle is needed.
"""

import heapq
import json
import re
from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from podium.llm.columns import text_or_empty
from podium.llm.pretokenizer import PieceCache, split_pieces
from podium.llm.workers import WorkerSingleton, make_batch_udf

Merges = Mapping[tuple[bytes, bytes], int]

# The tokenizer file maps these bytes to the same code points, and the rest to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


def read_merges(path: str) -> tuple[Merges, list[str]]:
    """Read the merge ranks and the added tokens, which always count as one token each."""
    with open(path, encoding="utf-8") as file:
        tokenizer = json.load(file)
    model = tokenizer["model"]
    added_tokens = tokenizer.get("added_tokens", [])
    pre_tokenizer = tokenizer.get("pre_tokenizer") or {}
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or tokenizer.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, _MODEL_OPTIONS))
        or any(token.get(option) for token in added_tokens for option in _TOKEN_OPTIONS)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    non_printable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    byte_decoder = dict(enumerate(non_printable_bytes, 0x100))
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = {
        tuple(symbol.translate(byte_decoder).encode("latin-1") for symbol in pair): rank
        for rank, pair in enumerate(pairs)
    }
    return merges, [token["content"] for token in added_tokens]


def count_piece(merges: Merges, piece: bytes) -> int:
    """Count a piece's tokens by repeatedly merging the leftmost pair with the lowest rank."""
    size, get_rank = len(piece), merges.get
    # Symbols are indexed by start offset; `next_start` is also the symbol's exclusive end offset.
    next_start = list(range(1, size + 2))
    prev_start = list(range(-1, size))
    heap: list[tuple[int, int, int, int]] = []

    def push_if_mergeable(start: int, middle: int, end: int) -> None:
        if (rank := get_rank((piece[start:middle], piece[middle:end]))) is not None:
            heapq.heappush(heap, (rank, start, middle, end))

    for start in range(size - 1):
        push_if_mergeable(start, start + 1, start + 2)
    num_merges = 0
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if next_start[start] != middle or next_start[middle] != end:
            continue
        next_start[start], next_start[middle], prev_start[end] = end, -1, start
        num_merges += 1
        if start:
            push_if_mergeable(prev_start[start], start, end)
        if end < size:
            push_if_mergeable(start, end, next_start[end])
    return size - num_merges


def _sum_per_list(values: np.ndarray, lists: pa.ListArray) -> np.ndarray:
    cumulative_sums = np.cumulative_sum(values, include_initial=True)
    return np.diff(cumulative_sums[lists.offsets.to_numpy()])


class _TokenCounter:
    def __init__(self, merges: Merges, added_tokens: Sequence[str]):
        self._counts = PieceCache(partial(count_piece, merges))
        self._added = "|".join(
            map(re.escape, sorted(added_tokens, key=len, reverse=True))
        )

    def _count_ordinary(self, texts: pa.Array) -> np.ndarray:
        pieces, piece_indices = split_pieces(texts)
        counts = np.fromiter(
            map(self._counts.__getitem__, pieces), np.int64, len(pieces)
        )
        return _sum_per_list(counts[piece_indices.values.to_numpy()], piece_indices)

    def count(self, texts: pa.Array) -> pa.Array:
        if not self._added:
            return pa.array(self._count_ordinary(texts))
        segments = pc.split_pattern_regex(texts, self._added)
        # Every segment except the last is followed by one added token.
        return pa.array(
            _sum_per_list(self._count_ordinary(segments.values) + 1, segments) - 1
        )


def count_tokens(
    docs: DataFrame, tokenizer_path: str, output_col: str = "n_tokens"
) -> DataFrame:
    """Add the token count of each `text`, which is zero for null or empty text.

    No BOS or EOS token is added, but a special token that appears in the text counts as one token.
    """
    counter = WorkerSingleton(
        docs.sparkSession, _TokenCounter, *read_merges(tokenizer_path)
    )
    count_udf = make_batch_udf(lambda texts: counter.get().count(texts), pa.int64())
    return docs.withColumn(
        output_col, count_udf(make_valid_utf8(text_or_empty("text")))
    )

"""Byte-level BPE encoding and decoding from a token ranks file, compatible with tiktoken.

A segment tree over a piece's byte positions keeps the leftmost lowest-ranked pair at its root, so
encoding a piece of n bytes takes O(n log n) time even for long pieces. No shuffle is required.
"""

import base64
import struct
from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, coalesce, make_valid_utf8

from podium.llm.columns import text_or_empty
from podium.llm.pretokenizer import PieceCache, split_pieces
from podium.llm.workers import WorkerSingleton, make_batch_udf

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_ROUND_TRIP_TYPE = pa.struct({"ids": _TOKEN_IDS_TYPE, "decoded": pa.binary()})
_NO_MERGE_RANK = 1 << 62


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a file with one base64 token and its rank per line. The rank is also the token id."""
    with open(path, "rb") as file:
        fields = filter(None, map(bytes.split, file))
        ranks = {base64.b64decode(token): int(rank) for token, rank in fields}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some single byte")
    return ranks


def merge_piece(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Repeatedly merge the leftmost lowest-ranked pair and return the resulting token ids."""
    if piece in ranks:
        return [ranks[piece]]
    size, get_rank = len(piece), ranks.get
    # Doubly linked list of symbols, indexed by start offset; `next_pos` is also the end offset.
    next_pos = list(range(1, size + 2))
    prev_pos = list(range(-1, size))

    # A leaf holds rank * size + position, so the minimum is the leftmost among equal ranks.
    tree = [_NO_MERGE_RANK] * (2 * size)
    for pos in range(size - 1):
        if (rank := get_rank(piece[pos : pos + 2])) is not None:
            tree[size + pos] = rank * size + pos
    for node in range(size - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right

    def update(pos: int, rank: int | None) -> None:
        node = size + pos
        value = _NO_MERGE_RANK if rank is None else rank * size + pos
        while node and tree[node] != value:
            tree[node] = value
            if tree[node ^ 1] < value:
                value = tree[node ^ 1]
            node >>= 1

    while tree[1] != _NO_MERGE_RANK:
        start = tree[1] % size
        right_start = next_pos[start]
        end = next_pos[start] = next_pos[right_start]
        prev_pos[end] = start
        update(right_start, None)
        if start:
            update(prev_pos[start], get_rank(piece[prev_pos[start] : end]))
        update(start, get_rank(piece[start : next_pos[end]]) if end < size else None)

    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_pos[start]]])
        start = next_pos[start]
    return ids


def _encode_piece(ranks: Mapping[bytes, int], piece: bytes) -> bytes:
    ids = merge_piece(piece, ranks)
    return struct.pack(f"{len(ids)}i", *ids)


def _concatenate(values: pa.Array, indices: pa.ListArray) -> pa.Array:
    """For each list of indices, concatenate the corresponding byte strings from `values`."""
    offsets = pc.subtract(indices.offsets, indices.offsets[0])
    parts = values.take(indices.flatten())
    return pc.binary_join(pa.ListArray.from_arrays(offsets, parts), b"")


class _Codec:
    def __init__(self, ranks: dict[bytes, int]):
        self._encoded = PieceCache(partial(_encode_piece, ranks))
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pieces, piece_indices = split_pieces(texts)
        encoded = pa.array([self._encoded[piece] for piece in pieces], pa.binary())
        _, offsets, packed = _concatenate(encoded, piece_indices).buffers()
        offsets = np.frombuffer(offsets, np.int32, len(texts) + 1) // 4
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(packed, np.int32, offsets[-1])
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        in_range = pc.and_(
            pc.greater_equal(ids.values, 0), pc.less(ids.values, len(self._tokens))
        )
        masked_ids = pa.ListArray.from_arrays(
            ids.offsets, pc.if_else(in_range, ids.values, None)
        )
        return _concatenate(self._tokens, masked_ids)

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, self.decode(ids)], type=_ROUND_TRIP_TYPE
        )


class ByteBpe:
    """BPE column functions for one vocabulary. Special tokens are treated as ordinary text."""

    def __init__(self, spark: SparkSession, ranks_path: str):
        self._codec = WorkerSingleton(spark, _Codec, read_ranks(ranks_path))

    def _apply(self, method, return_type: pa.DataType, column: Column) -> Column:
        codec = self._codec
        return make_batch_udf(lambda values: method(codec.get(), values), return_type)(
            column
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids (empty for null or empty text). Invalid UTF-8 becomes U+FFFD."""
        return self._apply(
            _Codec.encode, _TOKEN_IDS_TYPE, make_valid_utf8(text_or_empty(text))
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes: empty for a null array, null if any id is null or unknown."""
        token_ids = coalesce(ids, array()).cast("array<int>")
        return self._apply(_Codec.decode, pa.binary(), token_ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in one UDF, returning a struct of `ids` and `decoded` bytes."""
        return self._apply(
            _Codec.round_trip, _ROUND_TRIP_TYPE, make_valid_utf8(text_or_empty(text))
        )

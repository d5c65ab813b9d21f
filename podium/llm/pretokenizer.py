"""Pre-tokenize texts into deduplicated pieces, within which byte-level BPE applies its merges."""

import os
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added to Unicode after version 16. The reference tokenizer libraries do not
# recognize them yet and split them like punctuation, so this module does the same.
_NEWER_LETTERS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
    18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_LETTER_PATTERN = re.compile(
    "[%s]"
    % re.sub(r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _NEWER_LETTERS)
)
_PIECE_PATTERN = regex.compile(PATTERN)
_ASCII_PIECE_PATTERN = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+",
    re.ASCII,
)
# Possible leading bytes of a UTF-8 whitespace character.
_MAY_BE_SPACE = np.isin(np.arange(256), list(b"\t\n\v\f\r \xc2\xe1\xe2\xe3"))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class PieceCache(dict):
    """Memoizes a function for the first `capacity` short pieces seen, which include the common ones."""

    def __init__(self, compute: Callable[[bytes], object], capacity: int = 650_000):
        super().__init__()
        self._compute, self._capacity = compute, capacity

    def __missing__(self, piece: bytes):
        value = self._compute(piece)
        if len(piece) <= 32 and len(self) < self._capacity:
            self[piece] = value
        return value


def _split(text: str) -> list[str]:
    if text.isascii():
        return _ASCII_PIECE_PATTERN.findall(text)
    if not _NEWER_LETTER_PATTERN.search(text):
        return _PIECE_PATTERN.findall(text)
    return [
        text[slice(*piece.span())]
        for piece in _PIECE_PATTERN.finditer(_NEWER_LETTER_PATTERN.sub("#", text))
    ]


def _split_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before spaces followed by non-whitespace, which are guaranteed piece boundaries.

    Returns all chunks and the index of each text's first chunk.
    """
    texts = texts.cast(pa.large_binary())
    _, offsets, buffer = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    data = np.frombuffer(buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces] = ~_MAY_BE_SPACE[data[spaces + 1]]
    # Don't split at a text's last byte: the lookahead byte belongs to the next text.
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return chunks, np.searchsorted(boundaries, offsets)


def _dictionary_values(values: pa.DictionaryArray) -> list:
    # Ten times as fast as `to_pylist`, which wraps every value in an Arrow scalar first.
    return values.dictionary.to_numpy(zero_copy_only=False).tolist()


def split_pieces(texts: pa.Array) -> tuple[list[bytes], pa.ListArray]:
    """Return the distinct matches of `PATTERN`, and each text as a list of indices into them.

    `texts` must not contain nulls. Most words repeat, so the pattern runs only on the distinct
    space-delimited chunks.
    """
    chunks, text_offsets = _split_chunks(texts)
    chunks = chunks.dictionary_encode()
    chunk_pieces = pa.array(
        list(map(_split, _dictionary_values(chunks))), pa.list_(pa.binary())
    )
    pieces = chunk_pieces.values.dictionary_encode()
    indices_by_chunk = pa.ListArray.from_arrays(
        chunk_pieces.offsets, pieces.indices
    ).take(chunks.indices)
    indices_by_text = pa.ListArray.from_arrays(
        indices_by_chunk.offsets.take(text_offsets), indices_by_chunk.values
    )
    return _dictionary_values(pieces), indices_by_text

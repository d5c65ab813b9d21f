"""Split a text into passages and extract language-agnostic features from each."""

import string

import numpy as np

PASSAGE_BYTES = 512

# Repetition is detected per section to bound memory usage on long texts.
_SECTION_BYTES = 1 << 20
_WORD_LENGTHS = 16
_WORD_BUCKETS = 64
_N_WHITESPACE_CLASSES = 2
# Character classes, whitespace first. All other bytes fall into one additional class.
_CHAR_CLASSES = (
    " \t",
    "\n\r\v\f",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    string.ascii_uppercase,
    string.digits,
    ".",
    ",;:",
    "!?",
    "\"'()[]-",
    "#$%&*+/<=>@\\^_`{|}~",
)
_N_CHAR_CLASSES = len(_CHAR_CLASSES) + 1
_BYTE_TO_CLASS = np.array(
    [
        next(
            (n for n, c in enumerate(_CHAR_CLASSES) if chr(b) in c), len(_CHAR_CLASSES)
        )
        for b in range(256)
    ]
)
_PAIR_HASHES = np.random.RandomState(0).randint(0, 1 << 62, 1 << 16, dtype=np.uint64)

N_FEATURES = _N_CHAR_CLASSES**2 + _WORD_LENGTHS + _WORD_BUCKETS + 8 + 1


def _sqrt_frequencies(
    passage_ids: np.ndarray, bin_ids: np.ndarray, n_passages: int, n_bins: int
) -> np.ndarray:
    """Return the square root of each bin's relative frequency within each passage."""
    counts = np.bincount(passage_ids * n_bins + bin_ids, minlength=n_passages * n_bins)
    counts = counts.reshape(n_passages, n_bins)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _duplicate_mask(hashes: np.ndarray) -> np.ndarray:
    is_duplicate = np.ones(len(hashes), bool)
    is_duplicate[np.unique(hashes, return_index=True)[1]] = False
    return is_duplicate


def _extract_section_features(text: bytes) -> np.ndarray:
    data = np.frombuffer(b"\n%b\n" % text, np.uint8).astype(np.int64)
    classes = _BYTE_TO_CLASS[data]
    n_pairs = len(data) - 1
    n_passages = -(-n_pairs // PASSAGE_BYTES)
    passage_ids = np.arange(n_pairs) * n_passages // n_pairs

    boundaries = np.flatnonzero(np.diff(classes >= _N_WHITESPACE_CLASSES))
    starts, ends = boundaries[::2], boundaries[1::2]
    word_bytes = np.where(classes >= _N_WHITESPACE_CLASSES, data, 0)
    prefix_hashes = np.cumulative_sum(
        _PAIR_HASHES[word_bytes[:-1] << 8 | word_bytes[1:]], include_initial=True
    )
    word_hashes = prefix_hashes[ends + 1] - prefix_hashes[starts]
    padded = np.concatenate([np.zeros(2, np.uint64), word_hashes])
    trigram_hashes = word_hashes + 31 * padded[1:-1] + 961 * padded[:-2]
    repetition = (
        (word_hashes == padded[1:-1])
        + 2 * _duplicate_mask(word_hashes)
        + 4 * _duplicate_mask(trigram_hashes)
    )

    word_passage_ids = passage_ids[starts]
    return np.hstack(
        [
            _sqrt_frequencies(
                passage_ids,
                classes[:-1] * _N_CHAR_CLASSES + classes[1:],
                n_passages,
                _N_CHAR_CLASSES**2,
            ),
            _sqrt_frequencies(
                word_passage_ids,
                np.minimum(ends - starts, _WORD_LENGTHS) - 1,
                n_passages,
                _WORD_LENGTHS,
            ),
            _sqrt_frequencies(
                word_passage_ids,
                (word_hashes % _WORD_BUCKETS).astype(np.int64),
                n_passages,
                _WORD_BUCKETS,
            ),
            _sqrt_frequencies(word_passage_ids, repetition, n_passages, 8),
            np.full((n_passages, 1), n_pairs / n_passages / PASSAGE_BYTES),
        ],
        dtype=np.float32,
    )


def extract_passage_features(text: bytes) -> np.ndarray:
    """Return one row of `N_FEATURES` values in [0, 1] per passage; an empty text has one passage.

    The features cover character-class bigrams, word lengths, a hashed bag of words, repetition
    (of the previous word, any earlier word or an earlier trigram) and passage length.
    """
    starts = range(0, len(text) or 1, _SECTION_BYTES)
    return np.vstack(
        [
            _extract_section_features(text[start : start + _SECTION_BYTES])
            for start in starts
        ]
    )

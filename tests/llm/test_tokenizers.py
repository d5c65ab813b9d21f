"""Test token encoding, decoding and counting against the reference tokenizer libraries."""

import hashlib
import struct

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from podium.llm.byte_bpe import ByteBpe, merge_piece, read_ranks
from podium.llm.pretokenizer import PATTERN, PieceCache, split_pieces, tokenizer_file
from podium.llm.queries import (
    COUNTING_VOCABULARY,
    ENCODING_VOCABULARY,
    compute_bpe_round_trip,
    compute_token_counts,
)
from podium.llm.token_counts import count_piece, count_tokens, read_merges
from tests.helpers import assert_same_rows, fetch_sql_rows, physical_plan, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    collect_by_doc_id,
    needs_tokenizers,
)

pytestmark = needs_tokenizers

TEXTS = st.text(" \n\t\u00a0\u3000'stal1.=éя中") | st.text(st.characters(codec="utf-8"))
THOROUGH_SETTINGS = settings(max_examples=400, deadline=None, database=None)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(tokenizer_file(ENCODING_VOCABULARY))


@pytest.fixture(scope="module")
def merges():
    return read_merges(tokenizer_file(COUNTING_VOCABULARY))[0]


@pytest.fixture(scope="module")
def encode(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def count():
    tokenizer = Tokenizer.from_file(tokenizer_file(COUNTING_VOCABULARY))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def pretokenize_texts(*texts: str) -> list[list[bytes]]:
    unique_pieces, piece_indices = split_pieces(pa.array(["skipped", *texts])[1:])
    return [
        [unique_pieces[index] for index in indices]
        for indices in piece_indices.to_pylist()
    ]


@THOROUGH_SETTINGS
@given(st.lists(st.text(" \n\t\x85\u00a0\u1680\u2003\u3000'sl1.éя中あ"), max_size=4))
@example(["  ", "1"])
@example([f"a{chr(code)}{chr(code)}1 {chr(code)}!" for code in range(128)])
def test_presplitting_on_spaces_matches_reference_regex(texts):
    expected = [
        [piece.encode() for piece in regex.findall(PATTERN, text)] for text in texts
    ]
    assert pretokenize_texts(*texts) == expected


@THOROUGH_SETTINGS
@given(text=TEXTS)
def test_merge_piece_and_count_piece_match_reference_tokenizers(
    ranks, merges, encode, count, text
):
    [pieces] = pretokenize_texts(text)
    assert [
        token_id for piece in pieces for token_id in merge_piece(piece, ranks)
    ] == encode(text)
    assert sum(count_piece(merges, piece) for piece in pieces) == count(text)


def test_equal_ranks_merge_left_to_right():
    assert merge_piece(b"aaaaa", {b"a": 0, b"aa": 1}) == [1, 1, 0]
    assert count_piece({(b"a", b"a"): 0, (b"a", b"b"): 1}, b"aaab") == 2


def test_edge_case_texts_round_trip(spark, encode):
    codec = ByteBpe(spark, tokenizer_file(ENCODING_VOCABULARY))
    encoded_df = documents(spark, EDGE_CASE_TEXTS).withColumn(
        "ids", codec.encode("text")
    )
    assert collect_by_doc_id(encoded_df, "ids") == list(map(encode, EDGE_CASE_TEXTS))
    decoded = collect_by_doc_id(
        encoded_df.withColumn("back", codec.decode("ids")), "back"
    )
    assert decoded == [(text or "").encode() for text in EDGE_CASE_TEXTS]
    for texts in ([], [None, ""]):
        round_trip_df = documents(spark, texts).select(codec.round_trip("text"))
        assert collect_rows(round_trip_df) == [(([], b""),)] * len(texts)


def test_unknown_ids_decode_to_null(spark, encode):
    id_lists = [encode("ok"), None, [], [10**6], [-1], [1, None]]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in id_lists], "ids array<int>"
    ).coalesce(1)
    decoded_df = ids_df.select(
        ByteBpe(spark, tokenizer_file(ENCODING_VOCABULARY)).decode("ids")
    )
    assert collect_rows(decoded_df) == [
        (b"ok",),
        (b"",),
        (b"",),
        (None,),
        (None,),
        (None,),
    ]


def test_count_tokens_handles_edge_case_texts(spark, count):
    counts_df = count_tokens(
        documents(spark, EDGE_CASE_TEXTS), tokenizer_file(COUNTING_VOCABULARY)
    )
    assert collect_by_doc_id(counts_df, "n_tokens") == list(map(count, EDGE_CASE_TEXTS))
    assert_extra_columns_preserved(counts_df)
    assert (
        count_tokens(
            documents(spark, []), tokenizer_file(COUNTING_VOCABULARY)
        ).collect()
        == []
    )


def test_read_merges_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_merges(tokenizer_file("word_bpe_49k.json"))


def test_piece_cache_returns_correct_values_at_capacity():
    cache = PieceCache(len, capacity=2)
    assert [cache[b"a" * n] for n in (1, 99, 2, 3)] == [1, 99, 2, 3] and len(cache) == 2


def test_queries_match_reference_with_one_arrow_eval_and_no_shuffle(
    spark, small_dir, encode, count
):
    def sha256_hex(data: bytes) -> str:
        return hashlib.sha256(data).hexdigest()

    docs = fetch_sql_rows(small_dir, "SELECT doc_id, text FROM documents")
    round_trip_df = compute_bpe_round_trip(spark, small_dir)
    counts_df = compute_token_counts(spark, small_dir)
    encoded = [(doc_id, encode(text), text.encode()) for doc_id, text in docs]
    assert_same_rows(
        round_trip_df,
        [
            (
                doc_id,
                len(ids),
                sha256_hex(struct.pack(f"<{len(ids)}I", *ids)),
                sha256_hex(raw),
            )
            for doc_id, ids, raw in encoded
        ],
    )
    assert_same_rows(
        counts_df,
        [
            (doc_id, len(text.encode()), count(text), count(text) > 512)
            for doc_id, text in docs
        ],
    )
    for plan in map(physical_plan, (round_trip_df, counts_df)):
        assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan

import base64
from hashlib import sha256

import numpy as np
import pytest
import tiktoken

from marketmart.llm import queries
from marketmart.llm.byte_bpe import (
    PRETOKENIZE_PATTERN,
    ByteCodec,
    decode_ids,
    encode_texts,
)
from marketmart.llm.workers import read_tokenizer_file
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    random_strings,
    read_stored_texts,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


@pytest.fixture(scope="module")
def library():
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(
            bytes.split, read_tokenizer_file(RANKS_FILE).splitlines()
        )
    }
    return tiktoken.Encoding(
        "plain", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def codec():
    return ByteCodec(read_tokenizer_file(RANKS_FILE))


@pytest.mark.parametrize("segment_chars", [1, 3])
def test_segmented_encoding_matches_tiktoken(codec, library, segment_chars):
    for text in random_strings(
        [*"   \n\n\r\t.,'aZé1中。\u0301\x85\xa0\u2003\x1c_", "'s", "'re", "the"],
        5000,
        longest=20,
    ):
        assert codec.encode(text, segment_chars).tolist() == library.encode_ordinary(
            text
        ), repr(text)


@pytest.mark.parametrize("unit", [" ", "\n", "ab", "中", "7"])
def test_long_run_without_boundary_round_trips(codec, unit):
    text = f"x{unit * 1_100_000}y z"
    assert codec.decode(codec.encode(text)) == text.encode()


def test_partial_character_decodes_to_raw_bytes(codec):
    first_id, *remaining_ids = codec.encode("𓀀")
    assert (
        b""
        != codec.decode(np.array([first_id]))
        == "𓀀".encode().removesuffix(codec.decode(np.array(remaining_ids)))
    )


def test_edge_case_rows_round_trip(spark, library):
    input_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "ids", "decoded"
    )
    result_df = decode_ids(encode_texts(input_df, RANKS_FILE), RANKS_FILE)
    assert_conflicting_columns_preserved(result_df)
    texts = [text or "" for _, text in EDGE_CASE_ROWS]
    assert collect_sorted(result_df, "ids", "decoded") == sorted(
        (library.encode_ordinary(text), text.encode()) for text in texts
    )


def test_handles_empty_input_and_null_token_ids(spark, library):
    assert (
        decode_ids(encode_texts(documents(spark, []), RANKS_FILE), RANKS_FILE).collect()
        == []
    )
    input_df = make_df(
        spark, "ids array<int>", [(None,), ([None, *library.encode_ordinary("a")],)]
    )
    assert collect_sorted(decode_ids(input_df, RANKS_FILE), "decoded") == [
        (b"",),
        (b"a",),
    ]


def test_query_matches_tiktoken(spark, corpus_dir, library):
    def summarize(text):
        ids = library.encode_ordinary(text)
        return (
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    expected = [
        (doc_id, *summarize(text))
        for doc_id, text in read_stored_texts(corpus_dir).items()
    ]
    assert collect_sorted(queries.bpe_round_trip(spark, corpus_dir)) == expected

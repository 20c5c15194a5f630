import io
import itertools
import json
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from marketmart.llm import queries
from marketmart.llm.bit_planes import CorruptChunkError, encode_chunk, read_chunk
from marketmart.llm.token_store import (
    read_chunk_index,
    read_token_store,
    write_token_store,
)
from marketmart.llm.tokenizing import WordTokenizer
from marketmart.llm.workers import read_tokenizer_file
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    random_strings,
    read_stored_texts,
    unpacked,
    with_conflicting_columns,
)
from tests.support import collect_sorted

TOKENIZER_FILE = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    *"  \n\n\r\t.,'aZé1Σ中\u0301\x85\xa0\u2003\u3000\x1c«",
    "'s",
    "'re",
    "the",
    "<|endoftext|>",
    "İ",
    "ſ",
]


def encode_to_lists(tokenizer, texts):
    ids, offsets = tokenizer.encode(pa.array(texts), end_id=2)
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("file", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(file):
    small_cache_tokenizer = WordTokenizer(
        read_tokenizer_file(file), remembered_words=500
    )
    texts = random_strings(EDGE_CASE_FRAGMENTS, 6000)
    actual = [
        ids
        for start in range(0, len(texts), 1000)
        for ids in encode_to_lists(small_cache_tokenizer, texts[start : start + 1000])
    ]
    assert actual == reference_token_ids(file, texts, end_id=2)


def test_split_sensitive_tokenizer_falls_back_to_full_text():
    definition = json.loads(read_tokenizer_file(TOKENIZER_FILE))
    definition["pre_tokenizer"]["add_prefix_space"] = True
    expected = Tokenizer.from_str(json.dumps(definition)).encode("One, two.").ids
    assert encode_to_lists(
        WordTokenizer(json.dumps(definition).encode()), ["One, two."]
    ) == [[*expected, 2]]


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize(
    ("count", "top"), [(1, 0), (13, 1), (1000, 50_256), (999, 2**32 - 1)]
)
def test_chunk_round_trip_preserves_ids(plane_bits, count, top):
    ids = np.random.default_rng(1).integers(0, top, count, endpoint=True)
    assert (
        read_chunk(io.BytesIO(encode_chunk(ids, plane_bits, level=3))).tolist()
        == ids.tolist()
    )


def test_unused_high_bit_planes_add_negligible_size():
    ids = np.random.default_rng(1).integers(0, 2**10, 8000)
    assert len(encode_chunk(ids, plane_bits=1, level=3)) < 8000 * 10.2 / 8


def test_detects_corrupt_chunk():
    chunk = encode_chunk(
        np.random.default_rng(1).integers(0, 2**16, 100), plane_bits=8, level=3
    )
    # Simulate corruption with a bit flip and a truncation.
    for corrupted in chunk[:-1] + bytes([chunk[-1] ^ 1]), chunk[:-5]:
        with pytest.raises(CorruptChunkError):
            read_chunk(io.BytesIO(corrupted))


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_edge_case_rows_round_trip_in_order(spark, as_if_large, tmp_path, plane_bits):
    store_dir = str(tmp_path / "my store")
    df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS), "start", "ids")
    write_token_store(
        df, store_dir, TOKENIZER_FILE, end_id=0, block_ids=20, plane_bits=plane_bits
    )
    # Simulate an orphaned shard file from a failed task attempt.
    (tmp_path / "my store" / "shards" / "0000000000-abandoned.planes").write_bytes(
        b"half a chunk"
    )

    sorted_rows = sorted(
        EDGE_CASE_ROWS, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    )
    ids = reference_token_ids(
        TOKENIZER_FILE, [text for _, text in sorted_rows], end_id=0
    )
    starts = itertools.accumulate(map(len, ids), initial=0)
    expected = [
        (start, doc_id, len(token_ids), token_ids)
        for (doc_id, _), token_ids, start in zip(sorted_rows, ids, starts)
    ]

    def read_rows(*bounds):
        stored = collect_sorted(
            read_token_store(spark, store_dir, *bounds),
            "start",
            "doc_id",
            "n_tokens",
            "ids",
        )
        return [(*row, unpacked(ids)) for *row, ids in stored]

    assert read_rows() == expected
    assert read_rows(5, 45) == [row for row in expected if 5 <= row[0] < 45]
    shards = (
        read_chunk_index(spark, store_dir)
        .toPandas()
        .sort_values("start")
        .groupby("file")["n_ids"]
    )
    assert len(shards) > 1
    assert all(set(sizes[:-1]) <= {20} for _, sizes in shards)


def test_empty_store_is_readable_and_rejects_overwrite(spark, tmp_path):
    write_token_store(documents(spark, []), str(tmp_path), TOKENIZER_FILE, end_id=0)
    assert read_token_store(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_token_store(
            documents(spark, EDGE_CASE_ROWS), str(tmp_path), TOKENIZER_FILE, end_id=0
        )


def test_query_matches_tokenizers_library(spark, corpus_dir):
    texts = read_stored_texts(corpus_dir)
    ids = reference_token_ids(TOKENIZER_FILE, list(texts.values()), end_id=0)
    starts = itertools.accumulate(map(len, ids), initial=0)
    checksums = [zlib.crc32(np.array(token_ids, "<u4")) for token_ids in ids]
    assert collect_sorted(queries.stored_tokens(spark, corpus_dir)) == list(
        zip(texts, starts, map(len, ids), checksums)
    )

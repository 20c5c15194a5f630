import heapq
import itertools
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from marketmart.llm import queries
from marketmart.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack,
    pack_documents,
    plan_splits,
    shortest_pack_first,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    reference_token_ids,
    read_stored_texts,
    unpacked,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted

TOKENIZER_FILE = "word_bpe_49k.json"
PIECE_SCHEMA = "doc_id long, start long, length long"


def reference_fill_lengths(lengths, max_length):
    fill_lengths = []
    for length in sorted(lengths, reverse=True):
        has_capacity = fill_lengths and fill_lengths[0] + length <= max_length
        heapq.heappush(
            fill_lengths, length + (heapq.heappop(fill_lengths) if has_capacity else 0)
        )
    return sorted(fill_lengths)


def get_contiguous_fill_lengths(packed_df):
    fill_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == fill_lengths[sequence_id]
        fill_lengths[sequence_id] += length
    assert list(fill_lengths) == list(range(len(fill_lengths)))
    return sorted(fill_lengths.values())


def test_histogram_packing_matches_per_chunk_reference():
    rng = random.Random(1)
    for _ in range(300):
        lengths = rng.choices(
            rng.sample(range(1, 33), rng.randint(1, 12)), k=rng.randint(0, 200)
        )
        sequences = [
            [length for length, repeats in pattern.runs for _ in range(repeats)]
            for pattern in shortest_pack_first(Counter(lengths), 32)
            for _ in range(pattern.sequences)
        ]
        assert sorted(map(sum, sequences)) == reference_fill_lengths(lengths, 32)
        assert sorted(itertools.chain(*sequences)) == sorted(lengths)


def test_plan_size_is_bounded_for_trillions_of_chunks():
    histogram = {length: 10**12 // length for length in range(1, 513)}
    patterns = shortest_pack_first(histogram, 512)
    assert len(patterns) <= 3 * 512
    assert sum(p.tokens * p.sequences for p in patterns) == sum(
        length * count for length, count in histogram.items()
    )


def test_uniform_length_documents_pack_within_padding_limit():
    for length in range(1, 4097):
        _, patterns = plan_splits({length: 10**9}, 4096, max_padding=0.02)
        assert sum(p.tokens * p.sequences for p in patterns) == length * 10**9
        assert 0.98 * 4096 * sum(p.sequences for p in patterns) <= length * 10**9


@pytest.mark.parametrize(
    ("histogram", "halvings"),
    [
        ({}, 0),
        ({2100: 1}, 0),
        ({4096: 900}, 0),
        ({2100: 900, 1996: 900}, 0),
        ({2100: 900}, 1),
        ({1400: 900}, 2),
    ],
)
def test_plan_avoids_unnecessary_splits(histogram, halvings):
    assert plan_splits(histogram, 4096, max_padding=0.03)[0] == halvings


def test_splits_documents_just_over_half_max_length(spark):
    rows = [(doc_id, "one two three " * 11) for doc_id in range(100)] + [
        (100, None),
        (101, "long text " * 90),
    ]
    packed_df = pack_documents(documents(spark, rows), TOKENIZER_FILE, 2, max_length=64)
    fill_lengths = get_contiguous_fill_lengths(packed_df)
    ids_by_doc = defaultdict(list)
    assert max(fill_lengths) <= 64
    assert sum(fill_lengths) >= 0.97 * 64 * len(fill_lengths)
    for doc_id, start, ids, checksum in collect_sorted(
        packed_df, "doc_id", "start", "ids", "ids_crc32"
    ):
        assert (start, checksum) == (len(ids_by_doc[doc_id]), zlib.crc32(ids))
        ids_by_doc[doc_id] += unpacked(ids)
    assert list(ids_by_doc.values()) == reference_token_ids(
        TOKENIZER_FILE, [text for _, text in rows], 2
    )
    assert collect_sorted(packed_df.filter("doc_id = 101"), "start", "length") == [
        (0, 64),
        (64, 64),
        (128, 32),
        (160, 21),
    ]


def test_assigns_unique_position_to_every_chunk(spark, as_if_large):
    rng = random.Random(1)
    rows = [(doc_id, 0, rng.randint(1, 64)) for doc_id in range(600)] + [
        (None, None, 9)
    ] * 300
    packed_df = pack(
        with_conflicting_columns(
            make_df(spark, PIECE_SCHEMA, rows), "offset", "order", "pieces"
        ),
        64,
    )
    assert_conflicting_columns_preserved(packed_df)
    assert get_contiguous_fill_lengths(packed_df) == reference_fill_lengths(
        [row[2] for row in rows], 64
    )
    assert Counter(collect_sorted(packed_df, "doc_id", "start", "length")) == Counter(
        rows
    )


def test_rejects_chunks_with_invalid_length(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack(
            make_df(
                spark, PIECE_SCHEMA, [(1, 0, 65), (2, 0, 0), (3, 0, None), (4, 0, 64)]
            ),
            64,
        )


def test_packs_every_token_of_edge_case_rows_exactly_once(spark):
    chunks_df = tokenize_and_split(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS), "length"),
        TOKENIZER_FILE,
        2,
        max_length=100,
    )
    actual = []
    for sequence in assemble_sequences(pack(chunks_df, 100), 100, pad_id=1).collect():
        ids = iter(unpacked(sequence.ids))
        actual += [
            (doc_id, *itertools.islice(ids, length))
            for doc_id, length in zip(sequence.doc_ids, sequence.lengths)
        ]
        assert set(ids) <= {1}
    expected = [
        (doc_id, *ids[start : start + 100])
        for (doc_id, _), ids in zip(
            EDGE_CASE_ROWS,
            reference_token_ids(
                TOKENIZER_FILE, [text for _, text in EDGE_CASE_ROWS], 2
            ),
            strict=True,
        )
        for start in range(0, len(ids), 100)
    ]
    assert Counter(actual) == Counter(expected)


def test_pads_sequence_unless_length_is_power_of_two(spark):
    rows = [
        (length, length, 0, length, np.full(length, 7, "<u4").tobytes())
        for length in (3, 4)
    ]
    packed_df = make_df(
        spark,
        "sequence_id long, doc_id long, offset long, length long, ids binary",
        rows,
    )
    sequences = collect_sorted(
        assemble_sequences(packed_df, 6, pad_id=300), "sequence_id", "ids"
    )
    assert [unpacked(ids) for _, ids in sequences] == [
        [7, 7, 7, 300, 300, 300],
        [7, 7, 7, 7],
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        pack(
            tokenize_and_split(documents(spark, []), TOKENIZER_FILE, 2, 100), 100
        ).collect()
        == []
    )
    assert pack_documents(documents(spark, []), TOKENIZER_FILE, 2, 100).collect() == []


def test_query_packs_every_document_with_low_padding(spark, corpus_dir):
    texts = read_stored_texts(corpus_dir)
    packed_df = queries.packed_pieces(spark, corpus_dir)
    expected = [
        (doc_id, start, len(chunk), zlib.crc32(chunk), len(ids))
        for doc_id, ids in zip(
            texts,
            reference_token_ids(TOKENIZER_FILE, list(texts.values()), 2),
            strict=True,
        )
        for start in range(0, len(ids), 4096)
        for chunk in [np.array(ids[start : start + 4096], "<u4")]
    ]
    assert (
        collect_sorted(
            packed_df, "doc_id", "start", "length", "ids_crc32", "doc_tokens"
        )
        == expected
    )
    fill_lengths = get_contiguous_fill_lengths(packed_df)
    assert max(fill_lengths) <= 4096
    assert sum(fill_lengths) >= 0.99 * 4096 * len(fill_lengths)

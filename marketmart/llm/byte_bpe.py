"""Byte-level BPE tokenization using ``tiktoken`` and a local rank file."""

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce

from marketmart.llm.arrays import sizes_to_offsets, batch_slices
from marketmart.llm.workers import map_texts, read_tokenizer_file, distribute_library

# Pre-tokenization pattern for the public GPT-2 family of rank files. Tokens never cross match boundaries.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A match always ends before whitespace that follows non-whitespace, and before punctuation that follows a letter or
# digit. The pre-tokenization pattern has no lookbehind, so splitting a text there does not change its token ids.
SAFE_BOUNDARY = regex.compile(
    r"(?<=\P{White_Space})(?=\p{White_Space})|(?<=[\p{L}\p{N}])(?=\p{P})"
)
SPACE_RUN = regex.compile(r"\p{White_Space}{2,}")

SEGMENT_CHARS = 2**16
BATCH_TOKENS = 2**20


class ByteCodec:
    """Encodes texts of any length without special tokens, and decodes token ids to raw bytes."""

    def __init__(self, rank_file: bytes) -> None:
        entries = (line.split() for line in rank_file.splitlines() if line.strip())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._encoding = tiktoken.Encoding(
            "local",
            pat_str=PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    def encode(self, text: str, segment_chars: int = SEGMENT_CHARS) -> np.ndarray:
        """Encode a text to token ids, splitting long texts at the first safe boundary after every ``segment_chars``."""
        encoded_segments = [np.zeros(0, np.int32)]
        start = 0
        while start < len(text):
            boundary = SAFE_BOUNDARY.search(text, start + segment_chars)
            stop = boundary.start() if boundary else len(text)
            encoded_segments.append(
                np.array(
                    self._encode_segment(text[start:stop], segment_chars), np.int32
                )
            )
            start = stop
        return np.concatenate(encoded_segments)

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token ids to raw bytes. These may be invalid UTF-8, since a token can hold part of a character."""
        batches = (
            ids[start : start + BATCH_TOKENS].tolist()
            for start in range(0, len(ids), BATCH_TOKENS)
        )
        return b"".join(map(self._encoding.decode_bytes, batches))

    def _encode_segment(self, segment: str, segment_chars: int) -> list[int]:
        """Encode a segment, handling a very long whitespace run separately to avoid a regex stack overflow in tiktoken."""
        runs = SPACE_RUN.finditer(segment) if len(segment) > 2 * segment_chars else ()
        for start, stop in (run.span() for run in runs):
            if stop - start > segment_chars:
                stop -= stop < len(
                    segment
                )  # The last whitespace character belongs to the next match.
                encode = self._encoding.encode_ordinary
                whitespace_ids = self._encoding._encode_single_piece(
                    segment[start:stop]
                )
                return encode(segment[:start]) + whitespace_ids + encode(segment[stop:])
        return self._encoding.encode_ordinary(segment)


def encode_texts(
    documents: DataFrame, rank_file: str, segment_chars: int = SEGMENT_CHARS
) -> DataFrame:
    """Add an ``ids`` column with the token ids of the full ``text``. Null or empty text produces an empty array.

    Rows are encoded independently without a shuffle, so duplicate rows and other columns are preserved.
    """
    if segment_chars < 1:
        raise ValueError("A segment has at least one character")
    ranks = read_tokenizer_file(rank_file)

    def encode(texts: pa.Array) -> pa.Array:
        codec = _get_cached_codec(ranks)
        ids = [codec.encode(text, segment_chars) for text in texts.to_pylist()]
        return pa.ListArray.from_arrays(
            sizes_to_offsets(list(map(len, ids))), np.concatenate(ids)
        )

    return documents.withColumn(
        "ids", map_texts(documents.sparkSession, encode, "array<int>")
    )


def decode_ids(rows: DataFrame, rank_file: str) -> DataFrame:
    """Add a ``decoded`` column with the raw bytes decoded from each row's ``ids``.

    A null array decodes to empty bytes and null ids are skipped. An id missing from the rank file fails the job.
    """
    distribute_library(rows.sparkSession)
    ranks = read_tokenizer_file(rank_file)

    @arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _get_cached_codec(ranks)
        for id_lists in batches:
            for batch_slice in batch_slices(
                pc.list_value_length(id_lists).to_numpy(), BATCH_TOKENS
            ):
                yield pa.array(
                    [
                        codec.decode(ids.values.drop_null().to_numpy())
                        for ids in id_lists[batch_slice]
                    ],
                    pa.binary(),
                )

    return rows.withColumn("decoded", decode(coalesce("ids", array())))


@lru_cache(maxsize=1)
def _get_cached_codec(rank_file: bytes) -> ByteCodec:
    return ByteCodec(rank_file)

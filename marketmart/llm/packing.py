"""Pack documents into fixed-length training sequences with little padding.

Uses shortest-pack-first histogram packing (Krell et al., "Efficient Sequence Packing without
Cross-contamination", 2021). Pieces of equal length are interchangeable, so the packing plan is built from the length
histogram alone: a few thousand patterns, each with a sequence count. The plan size depends on the sequence length,
not on the corpus size. Each piece is then assigned to a slot in the plan by its rank.

Documents of mixed lengths pack well and are split only at the sequence length. If the histogram packs poorly, e.g.
when every document is just over half a sequence long, documents are split further until the padding is small.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    col,
    collect_list,
    concat_ws,
    crc32,
    lit,
    monotonically_increasing_id,
    repeat,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from marketmart.llm.arrays import (
    build_binary_array,
    sizes_to_offsets,
    get_segment_positions,
    text_batch_slices,
)
from marketmart.llm.bit_planes import ID_TYPE
from marketmart.llm.columns import nest_columns, unnest_columns, sanitize_text
from marketmart.llm.tokenizing import BATCH_BYTES, shared_tokenizer
from marketmart.llm.workers import read_tokenizer_file, distribute_library
from marketmart.operators.ordering import add_row_numbers
from marketmart.sources.scratch import materialize, release
from marketmart.sources.tables import create_small_df

PIECE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["doc_id", "start", "length", "doc_tokens"], pa.int64()),
        "ids": pa.binary(),
    }
)
PIECE_SORT_KEYS = ("doc_id", "start")


class Pattern(NamedTuple):
    """A packing layout shared by a number of ``sequences``. ``runs`` holds (piece length, piece count) pairs."""

    tokens: int
    runs: tuple[tuple[int, int], ...]
    sequences: int

    def extended(self, length: int, num_sequences: int) -> "Pattern":
        """Return the pattern for ``num_sequences`` of these sequences after appending a piece of ``length`` to each."""
        *previous_runs, (last_length, repeats) = self.runs
        runs = (
            (*previous_runs, (last_length, repeats + 1))
            if last_length == length
            else (*self.runs, (length, 1))
        )
        return Pattern(self.tokens + length, runs, num_sequences)


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    max_length: int,
    max_padding: float = 0.02,
    keep_ids: bool = True,
) -> DataFrame:
    """Return the pieces from ``tokenize_and_split`` with their ``ids_crc32`` and the positions ``pack`` assigns.

    Documents are split only as much as ``max_padding`` requires (see ``plan_splits``). Splitting anywhere other than at
    ``max_length`` takes a second tokenization pass. If ``keep_ids`` is false, ids are neither stored nor returned.
    """

    def build_pieces(halvings: int) -> DataFrame:
        pieces = tokenize_and_split(
            documents, tokenizer_file, end_id, max_length, halvings
        )
        pieces = pieces.withColumn("ids_crc32", crc32("ids"))
        return _store(pieces if keep_ids else pieces.drop("ids"), PIECE_SORT_KEYS)

    materialized_df = build_pieces(0)
    halvings, patterns = plan_splits(
        _build_length_histogram(materialized_df, max_length), max_length, max_padding
    )
    if halvings:
        release(materialized_df)
        materialized_df = build_pieces(halvings)
        patterns = shortest_pack_first(
            _build_length_histogram(materialized_df, max_length), max_length
        )
    return _assign_to_sequences(materialized_df, patterns)


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    max_length: int,
    halvings: int = 0,
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split the result every ``max_length`` tokens.

    ``halvings`` splits a document's remainder further: at half of ``max_length`` if longer, then at a quarter, etc.

    Returns one row per piece with ``doc_id``, its ``start`` and ``length`` in the document, ``doc_tokens`` and ``ids``
    (little-endian unsigned 32-bit integers). A null or empty text yields only ``end_id``. Every row is processed
    regardless of its id, and other columns are ignored.
    """
    distribute_library(documents.sparkSession)
    definition = read_tokenizer_file(tokenizer_file)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_batch_slices(batch["text"], BATCH_BYTES):
                ids, offsets = shared_tokenizer(definition).encode(
                    batch["text"][row_slice], end_id
                )
                doc_idx, piece_idx = get_segment_positions(
                    -(-np.diff(offsets) // max_length)
                )
                lengths = np.minimum(
                    np.diff(offsets)[doc_idx] - piece_idx * max_length, max_length
                )
                lengths, source_idx = _halve(lengths, max_length, halvings)
                doc_idx = doc_idx[source_idx]
                starts = sizes_to_offsets(lengths)[:-1] - offsets[doc_idx]
                doc_tokens = np.diff(offsets)[doc_idx]
                pieces = build_binary_array(
                    ids.astype(ID_TYPE, copy=False), sizes_to_offsets(lengths)
                )
                yield pa.record_batch(
                    [
                        batch["doc_id"][row_slice].take(doc_idx),
                        starts,
                        lengths,
                        doc_tokens,
                        pieces,
                    ],
                    PIECE_SCHEMA,
                )

    texts_df = documents.select(
        col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    return texts_df.mapInArrow(split_batches, from_arrow_schema(PIECE_SCHEMA))


def pack(
    pieces: DataFrame, max_length: int, sort_keys: Sequence[str] = PIECE_SORT_KEYS
) -> DataFrame:
    """Add each piece's ``sequence_id`` and its ``offset`` in that sequence. Both are zero-based and have no gaps.

    Each ``length`` must be between 1 and ``max_length``. Pieces of equal length are ranked by ``sort_keys``.
    Remaining ties, such as duplicate rows, get distinct positions in an unspecified order.
    """
    materialized_df = _store(pieces, sort_keys)
    return _assign_to_sequences(
        materialized_df,
        shortest_pack_first(
            _build_length_histogram(materialized_df, max_length), max_length
        ),
    )


def assemble_sequences(packed_df: DataFrame, max_length: int, pad_id: int) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, plus piece ``doc_ids`` and ``lengths`` for attention masks.

    A sequence is padded to ``max_length`` with ``pad_id`` unless ``n_tokens`` is already a power of two.
    """
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    sequences_df = packed_df.groupBy("sequence_id").agg(
        pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    pad_length = (
        when(bit_count("n_tokens") == 1, 0)
        .otherwise(max_length - col("n_tokens"))
        .cast("int")
    )
    padding = repeat(lit(pad_id.to_bytes(ID_TYPE.itemsize, "little").hex()), pad_length)
    ids = unhex(
        concat_ws("", transform("pieces.ids", lambda piece: F.hex(piece)), padding)
    )
    doc_ids = col("pieces.doc_id").alias("doc_ids")
    lengths = col("pieces.length").alias("lengths")
    return sequences_df.select(
        "sequence_id", "n_tokens", doc_ids, lengths, ids.alias("ids")
    )


def shortest_pack_first(histogram: Mapping[int, int], max_length: int) -> list[Pattern]:
    """Assign each piece, longest first, to the shortest sequence if it fits, or otherwise to a new sequence.

    All sequences of a pattern are extended in one step. Each length splits at most one pattern and starts at most two.
    """
    patterns: list[Pattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].tokens + length <= max_length:
            shortest = heapq.heappop(patterns)
            num_assigned = min(remaining, shortest.sequences)
            heapq.heappush(patterns, shortest.extended(length, num_assigned))
            if num_assigned < shortest.sequences:
                heapq.heappush(
                    patterns,
                    shortest._replace(sequences=shortest.sequences - num_assigned),
                )
            remaining -= num_assigned
        # No existing sequence has room for the remaining pieces, so fill each new one with as many as fit.
        max_repeats = max_length // length
        for repeats, num_sequences in (max_repeats, remaining // max_repeats), (
            remaining % max_repeats,
            1,
        ):
            if repeats and num_sequences:
                heapq.heappush(
                    patterns,
                    Pattern(repeats * length, ((length, repeats),), num_sequences),
                )
    return sorted(patterns, reverse=True)


def plan_splits(
    histogram: Mapping[int, int], max_length: int, max_padding: float
) -> tuple[int, list[Pattern]]:
    """Return the smallest number of halvings that meets the padding target, and the resulting patterns.

    The target is met when the sequence count exceeds the theoretical minimum by at most the fraction ``max_padding``.
    If no number of halvings meets it, the one that needs the fewest sequences is used.
    """
    min_sequences = -(
        -sum(length * count for length, count in histogram.items()) // max_length
    )
    lengths = np.array(list(histogram), np.int64)
    counts = list(histogram.values())
    plans = []
    for halvings in range(max_length.bit_length()):
        split_histogram = Counter()
        for length, source_idx in zip(
            *_halve(lengths, max_length, halvings), strict=True
        ):
            split_histogram[int(length)] += counts[source_idx]
        patterns = shortest_pack_first(split_histogram, max_length)
        num_sequences = sum(pattern.sequences for pattern in patterns)
        plans.append((num_sequences, halvings, patterns))
        if num_sequences <= min_sequences * (1 + max_padding):
            break
    return min(plans)[1:]


def _halve(
    lengths: np.ndarray, max_length: int, halvings: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the part lengths after ``halvings`` rounds of splitting, in order, and each part's source piece index."""
    source_idx = np.arange(len(lengths))
    for full_length in (max_length >> step for step in range(halvings)):
        head_lengths = np.where(
            lengths < full_length, np.minimum(lengths, full_length // 2), lengths
        )
        parts = np.column_stack([head_lengths, lengths - head_lengths]).ravel()
        lengths = parts[parts > 0]
        source_idx = np.repeat(source_idx, 2)[parts > 0]
    return lengths, source_idx


def _store(pieces: DataFrame, sort_keys: Sequence[str]) -> DataFrame:
    nested_df = nest_columns(
        pieces, length=col("length").cast("long"), order=struct(*sort_keys)
    )
    return materialize(nested_df.withColumn("serial", monotonically_increasing_id()))


def _build_length_histogram(
    materialized_df: DataFrame, max_length: int
) -> dict[int, int]:
    valid_length = when(col("length").between(1, max_length), col("length"))
    histogram = dict(materialized_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces don't have a length from 1 to {max_length}"
        )
    return histogram


def _assign_to_sequences(
    materialized_df: DataFrame, patterns: Sequence[Pattern]
) -> DataFrame:
    """Rank the pieces and join each to the run in the packing plan whose rank range contains it."""
    slots_df = _build_slots(materialized_df.sparkSession, patterns)
    sort_keys = ["length", "order", "serial"]
    ranked_df = add_row_numbers(
        materialized_df.select(sort_keys), sort_keys, "rank", start=0
    )
    matched_df = ranked_df.join(broadcast(slots_df), "length").where(
        "rank >= first_rank AND rank < first_rank + pieces"
    )
    assignments_df = matched_df.selectExpr(
        "serial",
        "first_sequence + (rank - first_rank) DIV repeats AS sequence_id",
        "first_offset + (rank - first_rank) % repeats * length AS offset",
    )
    return unnest_columns(
        materialized_df.join(assignments_df, "serial"), ["sequence_id", "offset"]
    )


def _build_slots(spark: SparkSession, patterns: Sequence[Pattern]) -> DataFrame:
    """Build one row per run of each pattern, with the range of piece ranks (by ascending length) assigned to it.

    For sequences of n tokens there are at most 3n patterns, each with fewer than sqrt(2n) runs.
    """
    slots, sequence_id = [], 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            position = {"first_sequence": sequence_id, "first_offset": offset}
            slots.append(
                {
                    "length": length,
                    "repeats": repeats,
                    "pieces": repeats * pattern.sequences,
                    **position,
                }
            )
            offset += length * repeats
        sequence_id += pattern.sequences
    rank = 0
    for slot in sorted(slots, key=lambda slot: slot["length"]):
        slot["first_rank"] = rank
        rank += slot["pieces"]
    schema = "length long, repeats long, pieces long, first_sequence long, first_offset long, first_rank long"
    return create_small_df(spark, slots, schema)

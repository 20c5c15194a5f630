"""TF-IDF vectors of word shingles, with document frequencies counted over the whole corpus.

A corpus has about as many shingles as words, and nearly all of them occur once. One row per shingle would make the
shuffle several times larger than the texts, so shingles are shuffled as packed eight-byte entries:

1. Texts are shingled in blocks. Each block emits one entry per distinct shingle, partitioned by hash range. This
   map-side aggregation limits skew: even a very common shingle is shuffled once per block, not once per text.
2. Document frequencies are summed within each hash range, keeping only shingles that occur in multiple texts.
3. The frequencies are regrouped by block to build the vectors. Shingles unique to a text can never match, so they
   are merged into one element with their total weight. This does not affect similarity.

An entry is a 48-bit shingle hash and a 16-bit tag. For a shingle that occurs once in its block, the tag is the index
of its text. Otherwise it is ``MULTI_DOC_FLAG`` plus the count of texts containing it, and the block record holds the
postings that identify those texts.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from marketmart.llm.arrays import (
    Words,
    build_binary_array,
    get_bytes_and_offsets,
    hash_strings,
    mix64,
    sizes_to_offsets,
    batch_slices,
    get_segment_positions,
    runs,
)
from marketmart.llm.workers import distribute_library

TAG_MASK = np.uint64(0xFFFF)
MULTI_DOC_FLAG = np.uint64(0x8000)
BLOCK_BYTES = 2**22
TEXT_BYTES_PER_RANGE = 2**22

# Two row types share this schema. A shingle batch has `entries` and, once aggregated, their document frequencies in
# `counts`. A block record has the postings of its repeated shingles with their term frequencies in `counts`, plus the
# `digests` and shingle counts (`sizes`) of its texts.
SHINGLE_BATCH_SCHEMA = pa.schema(
    {
        "range": pa.int64(),
        "block": pa.binary(),
        "entries": pa.binary(),
        "counts": pa.binary(),
        "digests": pa.list_(pa.binary()),
        "sizes": pa.binary(),
    }
)
VECTOR_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "total": pa.float64(),
        "shared": pa.float64(),
        "rarity": pa.float64(),
        "elements": pa.binary(),
        "weights": pa.binary(),
        "bands": pa.list_(pa.int64()),
    }
)

Banding = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class TfidfConfig:
    """TF-IDF settings for shingles of length ``words``: weight = tf * (1 + ln(texts / df)) ** ``idf_power``."""

    words: int
    texts: int
    idf_power: float

    def idf(self, frequencies: np.ndarray | int) -> np.ndarray:
        """Return the IDF weights for the given document frequencies."""
        return (
            1 + np.log(self.texts / np.asarray(frequencies, np.float64))
        ) ** self.idf_power


def hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of each lowercased word shingle. Short texts are padded to one shingle."""
    words = Words.of(texts)
    word_counts = np.bincount(words.owner, minlength=len(texts))
    starts = sizes_to_offsets(np.maximum(word_counts, shingle_size))
    padded = np.zeros(starts[-1], np.uint64)
    shift = (starts - sizes_to_offsets(word_counts))[words.owner]
    padded[np.arange(len(shift)) + shift] = hash_strings(pc.utf8_lower(words.distinct))[
        words.index
    ]

    rolling_hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for step in range(shingle_size):
        rolling_hashes = (
            rolling_hashes * np.uint64(0x9E3779B97F4A7C15)
            + padded[step : step + len(rolling_hashes)]
        )
    text_ids, positions = get_segment_positions(np.diff(starts) - shingle_size + 1)
    return mix64(rolling_hashes[starts[text_ids] + positions]), text_ids


def build_shingle_vectors(
    texts: DataFrame,
    config: TfidfConfig,
    total_bytes: int,
    min_shared: float,
    banding: Banding,
) -> DataFrame:
    """Build vectors for texts with at least a ``min_shared`` fraction of their weight in shared shingles.

    Other texts cannot reach that similarity with any text. ``texts`` has a unique ``digest`` and a ``text`` column
    totalling ``total_bytes``. Returns the ``digest``, the packed ``elements`` and ``weights``, the LSH ``bands``
    computed by ``banding``, the ``total`` weight, its ``shared`` part, and the ``rarity`` (mean shingle weight).
    """
    spark = texts.sparkSession
    distribute_library(spark)
    n_ranges = max(
        total_bytes // TEXT_BYTES_PER_RANGE,
        4 * int(spark.conf.get("spark.sql.shuffle.partitions")),
    )

    def emit_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A minimum size per text caps the number of texts in a block, so their indices fit in a tag.
            sizes = np.maximum(
                pc.binary_length(batch["text"]).to_numpy(),
                BLOCK_BYTES // int(MULTI_DOC_FLAG) + 1,
            )
            for block in batch_slices(sizes, BLOCK_BYTES):
                yield from _partition_shingles(batch[block], config.words, n_ranges)

    def build_vectors(block_rows: pa.Table) -> pa.Table:
        return _build_block_vectors(block_rows, config, min_shared, banding)

    # Sorting keeps block assignment deterministic across task retries.
    shingles = texts.sortWithinPartitions("digest").mapInArrow(
        emit_shingles, from_arrow_schema(SHINGLE_BATCH_SCHEMA)
    )
    by_block = (
        shingles.groupBy("range")
        .applyInArrow(_count_document_frequencies, shingles.schema)
        .groupBy("block")
    )
    return by_block.applyInArrow(build_vectors, from_arrow_schema(VECTOR_SCHEMA))


def unpack_vector(elements: bytes, weights: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Decode a vector's packed binary columns into NumPy arrays."""
    return np.frombuffer(elements, np.uint64), np.frombuffer(weights, np.float32)


def _partition_shingles(
    block: pa.RecordBatch, shingle_size: int, n_ranges: int
) -> Iterator[pa.RecordBatch]:
    hashes, text_ids = hash_shingles(block["text"], shingle_size)
    occurrences = np.sort(hashes & ~TAG_MASK | text_ids.astype(np.uint64))
    starts, term_counts = runs(occurrences)
    postings = occurrences[starts]
    starts, doc_counts = runs(postings & ~TAG_MASK)
    entries = postings[starts]
    repeated = (doc_counts > 1) | (term_counts[starts] > 1)
    entries[repeated] = (
        entries[repeated] & ~TAG_MASK
        | MULTI_DOC_FLAG
        | doc_counts[repeated].astype(np.uint64)
    )

    digests = block["digest"].to_pylist()
    is_repeated_posting = np.repeat(repeated, doc_counts)
    record = {
        "range": int.from_bytes(digests[0], "big") % n_ranges,
        "block": digests[0],
        "entries": postings[is_repeated_posting].tobytes(),
        "counts": term_counts[is_repeated_posting].astype(np.float32).tobytes(),
        "digests": digests,
        "sizes": np.bincount(text_ids).tobytes(),
    }
    yield pa.RecordBatch.from_pylist([record], SHINGLE_BATCH_SCHEMA)

    range_ids = ((entries >> 16) // np.uint64(2**48 // n_ranges + 1)).view(np.int64)
    starts, sizes = runs(range_ids)
    columns = [
        range_ids[starts],
        pa.repeat(digests[0], len(starts)),
        build_binary_array(entries, sizes_to_offsets(sizes)),
    ]
    yield pa.record_batch(
        [
            *columns,
            *(pa.nulls(len(starts), dtype) for dtype in SHINGLE_BATCH_SCHEMA.types[3:]),
        ],
        SHINGLE_BATCH_SCHEMA,
    )


def _split_records_and_batches(rows: pa.Table) -> tuple[pa.Table, pa.Table]:
    rows = rows.cast(SHINGLE_BATCH_SCHEMA)
    return rows.filter(rows["digests"].is_valid()), rows.filter(
        rows["digests"].is_null()
    )


def _count_document_frequencies(rows: pa.Table) -> pa.Table:
    """Count document frequencies in one hash range, keeping shared shingles. Block records pass through unchanged."""
    records, batches = _split_records_and_batches(rows)
    data, offsets = get_bytes_and_offsets(batches["entries"])
    entries = data.view(np.uint64)
    order = np.argsort(entries)
    tags = entries[order] & TAG_MASK
    starts, lengths = runs(entries[order] & ~TAG_MASK)
    frequencies = np.empty(len(entries), np.float32)
    frequencies[order] = np.repeat(
        np.add.reduceat(
            np.where(tags >= MULTI_DOC_FLAG, tags - MULTI_DOC_FLAG, 1), starts
        ),
        lengths,
    )

    shared = np.flatnonzero(frequencies > 1)
    offsets = np.searchsorted(shared, offsets // entries.itemsize)
    batches = batches.set_column(
        2, "entries", build_binary_array(entries[shared], offsets)
    )
    batches = batches.set_column(
        3, "counts", build_binary_array(frequencies[shared], offsets)
    )
    return pa.concat_tables([records, batches.filter(np.diff(offsets) > 0)])


def _build_block_vectors(
    rows: pa.Table, config: TfidfConfig, min_shared: float, banding: Banding
) -> pa.Table:
    records, batches = _split_records_and_batches(rows)
    (record,) = records.to_pylist()
    postings, counts, frequencies = _get_shared_postings(record, batches)
    text_ids = (postings & TAG_MASK).astype(np.int64)
    sizes = np.frombuffer(record["sizes"], np.int64)
    weights = counts * config.idf(frequencies)
    shared_weight = np.bincount(text_ids, weights, len(sizes))
    unshared_weight = (sizes - np.bincount(text_ids, counts, len(sizes))) * config.idf(
        1
    )

    by_text = np.argsort(text_ids)
    offsets = sizes_to_offsets(np.bincount(text_ids, minlength=len(sizes)))
    vectors = []
    for text_id in np.flatnonzero(
        shared_weight >= min_shared * (shared_weight + unshared_weight)
    ):
        digest = record["digests"][text_id]
        indices = by_text[offsets[text_id] : offsets[text_id + 1]]
        indices = indices[np.argsort(postings[indices])]
        elements = postings[indices] & ~TAG_MASK
        text_weights = weights[indices]
        if unshared_weight[text_id] > 0:
            # Shingle hashes have their tag bits cleared, so this synthetic element cannot collide with one.
            elements = np.append(
                elements, np.frombuffer(digest, np.uint64, 1) | np.uint64(1)
            )
            text_weights = np.append(text_weights, unshared_weight[text_id])
        total = text_weights.sum()
        text_weights = text_weights.astype(np.float32)
        packed = (
            elements.tobytes(),
            text_weights.tobytes(),
            banding(elements, text_weights),
        )
        vectors.append(
            (digest, total, shared_weight[text_id], total / sizes[text_id], *packed)
        )
    return pa.Table.from_pylist(
        [dict(zip(VECTOR_SCHEMA.names, vector, strict=True)) for vector in vectors],
        VECTOR_SCHEMA,
    )


def _get_shared_postings(
    record: dict, batches: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's postings for shingles found in multiple texts, with their term and document frequencies."""
    entries, frequencies = unpack_vector(
        get_bytes_and_offsets(batches["entries"])[0],
        get_bytes_and_offsets(batches["counts"])[0],
    )
    postings, term_counts = unpack_vector(record["entries"], record["counts"])
    is_singleton = entries & MULTI_DOC_FLAG == 0
    order = np.flatnonzero(~is_singleton)[np.argsort(entries[~is_singleton])]
    is_shared = np.isin(postings & ~TAG_MASK, entries[order] & ~TAG_MASK)
    entry_indices = order[
        np.searchsorted(entries[order] & ~TAG_MASK, postings[is_shared] & ~TAG_MASK)
    ]
    return (
        np.concatenate([entries[is_singleton], postings[is_shared]]),
        np.concatenate([np.ones(is_singleton.sum()), term_counts[is_shared]]),
        np.concatenate([frequencies[is_singleton], frequencies[entry_indices]]),
    )

"""Store a corpus as one compressed stream of token ids, with an index for random access.

``<folder>/shards/`` holds one file per range of documents. Each file is a sequence of chunks (see ``bit_planes``), all
but the last with the same number of ids. ``<folder>/index/`` is a Parquet table with one row per chunk: its
``file``, ``byte_offset`` and ``byte_length``, its ``start`` and ``n_ids`` in the stream, and the ``documents`` that
begin in it.

Every task attempt writes a uniquely named file, and the index references only attempts that Spark committed. A lost
executor can therefore leave an orphaned file, but cannot corrupt the store. Writing the index commits the store.
"""

import re
import uuid
from collections import deque
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from typing import Any, BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, struct, substring, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from marketmart.llm.arrays import (
    build_binary_array,
    sizes_to_offsets,
    text_batch_slices,
)
from marketmart.llm.bit_planes import ID_TYPE, encode_chunk, read_chunk
from marketmart.llm.columns import sanitize_text
from marketmart.llm.tokenizing import BATCH_BYTES, WordTokenizer, shared_tokenizer
from marketmart.llm.workers import read_tokenizer_file, distribute_library
from marketmart.operators.ordering import add_running_total
from marketmart.sources import files
from marketmart.sources.scratch import materialize

DOCUMENT_TYPE = pa.struct(
    {"doc_id": pa.int64(), "offset": pa.int32(), "n_tokens": pa.int64()}
)
CHUNK_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "byte_offset": pa.int64(),
        "byte_length": pa.int32(),
        "n_ids": pa.int32(),
        "documents": pa.list_(DOCUMENT_TYPE),
    }
)
STORED_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)

Block = tuple[np.ndarray, list[tuple[int | None, int, int]]]


def write_token_store(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    block_ids: int = 2**17,
    plane_bits: int = 8,
    compression_level: int = 3,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids in ascending ``doc_id`` order.

    ``plane_bits`` is 8 for byte planes or 1 for bit planes, and ``compression_level`` is the Zstandard level. Each
    shuffle partition produces one shard. ``folder`` must not already contain a store, and must be writable by PyArrow
    from every executor.

    A null or empty text is stored as ``end_id`` alone. Null ``doc_id`` values sort first. Rows with the same ``doc_id``
    are all kept, ordered by text prefix and then by a hash of the full text, and may span several shards.
    Empty input produces a store with no chunks. Other columns are ignored.
    """
    if plane_bits not in (1, 8) or block_ids < 1:
        raise ValueError(
            "A plane holds 1 or 8 bits of each id, and a block at least one id"
        )
    spark = documents.sparkSession
    if files.exists(spark, f"{folder}/index"):
        raise FileExistsError(f"{folder} already holds a token store")
    distribute_library(spark)
    definition = read_tokenizer_file(tokenizer_file)
    shards = _shard_folder_uri(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = _iter_token_blocks(
            batches, shared_tokenizer(definition), end_id, block_ids
        )
        if first := next(blocks, None):
            yield _write_shard(
                chain([first], blocks), shards, plane_bits, compression_level
            )

    texts = documents.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    chunks = materialize(
        _sort_by_doc_id(texts).mapInArrow(
            write_partition, from_arrow_schema(CHUNK_SCHEMA)
        )
    )
    chunk_index = add_running_total(chunks, ["file", "byte_offset"], "n_ids")
    chunk_index.selectExpr(
        "running_total - n_ids AS start", *CHUNK_SCHEMA.names
    ).write.parquet(f"{folder}/index")


def read_chunk_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a token store's index, with one row per chunk."""
    return spark.read.parquet(f"{folder}/index")


def read_token_store(
    spark: SparkSession, folder: str, start: int = 0, stop: int = 2**63 - 1
) -> DataFrame:
    """Read the documents that begin at stream positions in ``[start, stop)``, scanning only the relevant chunks.

    Returns ``doc_id``, ``start``, ``n_tokens`` and ``ids``, which holds little-endian unsigned 32-bit integers.
    """
    distribute_library(spark)
    chunks = read_chunk_index(spark, folder).where(
        f"size(documents) > 0 AND start < {stop} AND start + n_ids > {start}"
    )
    # Set the partition count explicitly: index rows are small, so Spark would underestimate the work per row.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_chunks = chunks.repartitionByRange(
        n_partitions, "start"
    ).sortWithinPartitions("start")
    read_partition = partial(_read_documents, shards=_shard_folder_uri(spark, folder))
    return sorted_chunks.mapInArrow(
        read_partition, from_arrow_schema(STORED_DOCUMENT_SCHEMA)
    ).where(f"start >= {start} AND start < {stop}")


def _sort_by_doc_id(texts: DataFrame) -> DataFrame:
    """Range-partition and sort by ``doc_id``, keeping the key small because Spark collects a sample to choose bounds.

    Ties between duplicate rows are broken by source partition id, which is stable across task retries.
    """
    tiebreaker = struct(
        substring("text", 1, 16), xxhash64("text"), spark_partition_id()
    )
    keyed = texts.withColumn("tie", tiebreaker)
    return (
        keyed.repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
        .drop("tie")
    )


def _shard_folder_uri(spark: SparkSession, folder: str) -> str:
    return re.sub(r"^s3[an]:", "s3:", files.resolve_uri(spark, f"{folder}/shards"))


def _iter_token_blocks(
    batches: Iterable[pa.RecordBatch],
    tokenizer: WordTokenizer,
    end_id: int,
    block_size: int,
) -> Iterator[Block]:
    """Yield a shard's token ids in blocks of ``block_size``, each with the documents that begin in it."""
    pending_ids, pending_docs, position = np.zeros(0, ID_TYPE), deque(), 0

    def next_block() -> Block:
        nonlocal pending_ids, position
        block, pending_ids, block_docs = (
            pending_ids[:block_size],
            pending_ids[block_size:],
            [],
        )
        while pending_docs and pending_docs[0][1] < position + block_size:
            doc_id, start, n_tokens = pending_docs.popleft()
            block_docs.append((doc_id, start - position, n_tokens))
        position += block_size
        return block, block_docs

    for batch in batches:
        for batch_slice in text_batch_slices(batch["text"], BATCH_BYTES):
            ids, offsets = tokenizer.encode(batch["text"][batch_slice], end_id)
            starts = position + len(pending_ids) + offsets[:-1]
            pending_docs.extend(
                zip(
                    batch["doc_id"][batch_slice].to_pylist(),
                    starts.tolist(),
                    np.diff(offsets).tolist(),
                )
            )
            pending_ids = np.concatenate([pending_ids, ids])
            while len(pending_ids) >= block_size:
                yield next_block()
    if len(pending_ids):
        yield next_block()


def _write_shard(
    blocks: Iterable[Block], shards: str, plane_bits: int, compression_level: int
) -> pa.RecordBatch:
    file_system, path = FileSystem.from_uri(shards)
    file_system.create_dir(path)
    file_name = f"{TaskContext.get().partitionId():010d}-{uuid.uuid4().hex}.planes"
    index_rows = []
    with file_system.open_output_stream(f"{path}/{file_name}") as stream:
        for ids, documents in blocks:
            chunk = encode_chunk(ids, plane_bits, compression_level)
            index_rows.append(
                (file_name, stream.tell(), len(chunk), len(ids), documents)
            )
            stream.write(chunk)
    return pa.record_batch(list(zip(*index_rows)), CHUNK_SCHEMA)


def _read_documents(
    batches: Iterator[pa.RecordBatch], shards: str
) -> Iterator[pa.RecordBatch]:
    file_system, path = FileSystem.from_uri(shards)
    chunks = (
        chunk
        for batch in batches
        for row in range(len(batch))
        for chunk in batch[row : row + 1].to_pylist()
    )
    for file_name, file_chunks in groupby(chunks, lambda chunk: chunk["file"]):
        with file_system.open_input_file(f"{path}/{file_name}") as stream:
            yield from _read_shard(stream, file_chunks)


def _read_shard(
    stream: BinaryIO, chunks: Iterable[dict[str, Any]]
) -> Iterator[pa.RecordBatch]:
    """Yield the documents that begin in each chunk. Documents can span chunks, so the last chunk read is cached."""
    last_offset, last_ids = None, None
    for chunk in chunks:
        if chunk["byte_offset"] != last_offset:
            stream.seek(chunk["byte_offset"])
            last_offset = chunk["byte_offset"]
            last_ids = read_chunk(stream)
        doc_ids, starts, lengths = zip(
            *(document.values() for document in chunk["documents"])
        )
        offsets = starts[0] + sizes_to_offsets(lengths)
        parts, n_buffered = [last_ids], len(last_ids)
        while n_buffered < offsets[-1]:
            last_offset = stream.tell()
            last_ids = read_chunk(stream)
            parts.append(last_ids)
            n_buffered += len(last_ids)
        ids = build_binary_array(np.concatenate(parts), offsets)
        yield pa.record_batch(
            [doc_ids, chunk["start"] + offsets[:-1], lengths, ids],
            STORED_DOCUMENT_SCHEMA,
        )

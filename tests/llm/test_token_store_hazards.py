"""Token store tests for data skew and corruption, using synthetic text and deliberately corrupted chunks."""

import io

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketmart.llm.bit_planes import (
    HEADER,
    CorruptChunkError,
    encode_chunk,
    read_chunk,
)
from marketmart.llm.token_store import (
    read_chunk_index,
    read_token_store,
    write_token_store,
)
from tests.llm.support import reference_token_ids, unpacked
from tests.support import settings

TOKENIZER_FILE = "byte_bpe_50k.json"
EIGHT_SHARD_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.mark.parametrize("hot_text", ["'text ' || id", "'one repeated row'"])
def test_skewed_doc_id_is_distributed_across_shards(spark, tmp_path, hot_text):
    columns = (
        "if(id % 4 = 0, id, NULL) AS doc_id",
        f"if(id % 4 = 0, 'other', {hot_text}) AS text",
    )
    df = spark.range(4000, numPartitions=16).selectExpr(*columns)
    with settings(spark, EIGHT_SHARD_SETTINGS):
        write_token_store(df, str(tmp_path), TOKENIZER_FILE, end_id=0)

    shards = (
        read_chunk_index(spark, str(tmp_path))
        .groupBy("file")
        .agg(F.sum(F.size("documents")))
        .collect()
    )
    assert max(size for _, size in shards) < 1000

    expected = df.orderBy("doc_id", "text").collect()
    stored = sorted(
        read_token_store(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    assert [row.doc_id for row in stored] == [row.doc_id for row in expected]
    assert [unpacked(row.ids) for row in stored] == reference_token_ids(
        TOKENIZER_FILE, [row.text for row in expected], 0
    )


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_detects_every_header_bit_flip(plane_bits):
    chunk = encode_chunk(np.arange(1000) * 50, plane_bits, level=3)
    for bit in range(8 * (HEADER.size + 8)):
        corrupted = bytearray(chunk)
        corrupted[bit // 8] ^= 1 << bit % 8
        with pytest.raises(CorruptChunkError):
            read_chunk(io.BytesIO(corrupted))

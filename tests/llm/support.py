"""Small test corpora and helpers. All texts, names, numbers and credentials are synthetic."""

import os
import random

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string"

# Covers nulls, empty texts, a duplicate ID, a duplicate row, and a text far longer than any block or segment.
EDGE_CASE_ROWS = [
    (7, "It's a plain text, with 12 numbers.\n\nAnd  two lines. "),
    (None, "No id here"),
    (3, None),
    (-4, ""),
    (5, " \n\t"),
    (6, "Größe é e\u0301 中文。📦 <|endoftext|> \x00\x85\u2028"),
    (6, "the same id"),
    (8, "twice"),
    (8, "twice"),
    (2**40, " ".join(f"word{i % 977}" for i in range(40_000))),
]

# Names that collide with the operators' temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "salt",
    "digest",
    "serial",
    "bucket",
    "root",
    "rank",
    "content",
    "count",
    "_lookup_host",
    "a.b `c`",
)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return make_df(spark, DOCUMENT_SCHEMA, rows)


def make_numbered_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return documents(spark, list(enumerate(texts)))


def with_conflicting_columns(rows: DataFrame, *extra_columns: str) -> DataFrame:
    return rows.withColumns(
        {name: lit("mine") for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def assert_conflicting_columns_preserved(result_df: DataFrame) -> None:
    table = result_df.toArrow()
    assert len(set(table.column_names)) == table.num_columns
    assert {
        value for name in CONFLICTING_COLUMNS for value in table[name].to_pylist()
    } == {"mine"}


def random_strings(parts: list[str], count: int, longest: int = 12) -> list[str]:
    """Generate `count` seeded random strings, each concatenating up to `longest` of the given parts."""
    rng = random.Random(1)
    return [
        "".join(rng.choices(parts, k=rng.randint(0, longest))) for _ in range(count)
    ]


def random_words(seed: int, num_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6))
        for _ in range(num_words)
    ]


def reference_token_ids(
    tokenizer_file: str, texts: list[str | None], end_id: int
) -> list[list[int]]:
    """Encode each text in full with the `tokenizers` library and append `end_id`."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_file)
    )
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


def unpacked(id_bytes: bytes) -> list[int]:
    return np.frombuffer(id_bytes, "<u4").tolist()


def read_stored_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id")
    return {row["doc_id"]: row["text"] or "" for row in table.to_pylist()}

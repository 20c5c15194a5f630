"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages except the last preserve the input columns.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from marketmart.llm.exact_dedup import drop_exact_duplicates
from marketmart.llm.line_frequency import filter_by_quality
from marketmart.llm.near_dedup import drop_near_duplicates
from marketmart.llm.packing import pack_documents
from marketmart.llm.personal_data import fit_tagger, mask_pii
from marketmart.llm.queries import SEQUENCE_END_ID, SEQUENCE_LENGTH, SEQUENCE_TOKENIZER
from marketmart.sources.scratch import release, self_cleaning


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and drop null, short, repetitive or boilerplate-heavy documents."""
    return _update_char_count(filter_by_quality(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the largest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII. No rows are dropped, and text without PII is unchanged."""
    return _update_char_count(mask_pii(docs, fit_tagger(docs)))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's chunks with their token ids and positions in the training sequences."""
    return pack_documents(docs, SEQUENCE_TOKENIZER, SEQUENCE_END_ID, SEQUENCE_LENGTH)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        previous_docs = docs
        docs = _run_stage(docs, stage, sf_dir)
        release(previous_docs)
    return docs


@self_cleaning
def _run_stage(
    docs: DataFrame, stage: Callable[..., DataFrame], sf_dir: str
) -> DataFrame:
    return stage(docs.sparkSession, docs, sf_dir)


def _update_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the current text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )

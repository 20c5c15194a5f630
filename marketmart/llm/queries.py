"""Run the corpus operators with production settings on the ``documents`` and ``pages`` tables in a directory.

Each query returns counts and digests of its operator's output, so that two runs can be compared without their texts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from marketmart.llm import personal_patterns
from marketmart.llm.byte_bpe import decode_ids, encode_texts
from marketmart.llm.columns import lower_ascii, sanitize_text
from marketmart.llm.exact_dedup import group_exact_duplicates
from marketmart.llm.language import fit_language_model, identify_languages
from marketmart.llm.line_frequency import evaluate_quality
from marketmart.llm.near_dedup import group_near_duplicates
from marketmart.llm.packing import pack_documents
from marketmart.llm.personal_data import find_pii, fit_tagger
from marketmart.llm.secret_scan import GENERIC_RULES, find_secrets
from marketmart.llm.text_signals import SIGNALS
from marketmart.llm.token_store import read_token_store, write_token_store
from marketmart.llm.url_filter import apply_url_rules
from marketmart.sources.scratch import create_scratch_folder
from marketmart.sources.tables import create_small_df

SEQUENCE_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_END_ID = 2
SEQUENCE_LENGTH = 4096

URL_RULES = [
    {"host": "net", "path": "/", "verdict": "block"},
    {"host": "example.net", "path": "/en/", "verdict": "allow"},
    {"host": "example.com", "path": "/de/", "verdict": "block"},
    {"host": "org", "path": "/fr/", "verdict": "allow"},
]


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to a token store and read back each one's position and token id checksum."""
    store_dir = create_scratch_folder(spark, "tokens")
    write_token_store(
        _read_documents(spark, sf_dir), store_dir, "byte_bpe_50k.json", end_id=0
    )
    return read_token_store(spark, store_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page based on its URL."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    return apply_url_rules(
        pages,
        create_small_df(spark, URL_RULES, "host string, path string, verdict string"),
    ).drop("url")


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each text with the multilingual BPE ranks, returning digests of the ids and decoded bytes."""
    rank_file = "byte_bpe_multi_50k.tiktoken"
    return decode_ids(
        encode_texts(_read_documents(spark, sf_dir), rank_file), rank_file
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect PII in each document. Counts and digest cover regex matches; ``spans`` also includes tagger predictions."""
    documents = _read_documents(spark, sf_dir)
    spans = col("personal_data")
    summary = _summarize_spans(
        spans,
        F.filter(spans, lambda span: span["by_pattern"]),
        personal_patterns.PII_TYPES,
    )
    return find_pii(documents, fit_tagger(documents)).select("doc_id", *summary)


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a language classifier on three quarters of the documents (the rest are ``held_out``) and predict for all."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    documents = _read_documents(spark, sf_dir, "lang").withColumn(
        "held_out", coalesce(held_out, lit(False))
    )
    model = fit_language_model(documents.filter("NOT held_out"), "piece_bpe_32k.model")
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def line_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate each document's quality from its text signals and the lines it shares with others from its source."""
    quality_df = evaluate_quality(_read_documents(spark, sf_dir, "source"))
    return quality_df.select(
        "doc_id", *SIGNALS, "kept", "n_removed_lines", "removed_share"
    )


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark the latest document in each group as kept."""
    documents = _read_documents(spark, sf_dir).withColumn(
        "text_sha256", sha2(lower_ascii(sanitize_text()), 256)
    )
    return group_exact_duplicates(documents).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, keeping the latest document in each cluster."""
    return group_near_duplicates(_read_documents(spark, sf_dir))


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return each piece's position and token id checksum."""
    documents = _read_documents(spark, sf_dir)
    packed_df = pack_documents(
        documents, SEQUENCE_TOKENIZER, SEQUENCE_END_ID, SEQUENCE_LENGTH, keep_ids=False
    )
    return packed_df.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect secrets in each document. Counts and digest cover the generic rules; ``spans`` covers all rules."""
    spans = col("secrets")
    kinds = [rule.kind for rule in GENERIC_RULES]
    summary = _summarize_spans(
        spans, F.filter(spans, lambda span: span["kind"].isin(kinds)), kinds
    )
    return find_secrets(_read_documents(spark, sf_dir)).select("doc_id", *summary)


def _read_documents(spark: SparkSession, sf_dir: str, *extra_cols: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", "text", *extra_cols
    )


def _summarize_spans(
    spans: Column, base_spans: Column, kinds: Sequence[str]
) -> list[Column]:
    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def serialize_spans(span_array: Column) -> Column:
        return concat_ws(
            ",",
            transform(
                span_array, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
        )

    return [
        *map(count_spans, kinds),
        sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(spans).alias("spans"),
    ]

"""Detect and mask personally identifiable information (PII).

Regex patterns detect PII with a fixed format. A skip-chain conditional random field (CRF) then jointly labels the
remaining tokens of each text, so a name identified by context once ("Dr. Okafor") is also detected without that cue.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_type

from marketmart.llm.columns import sanitize_text
from marketmart.llm.masking import mask_spans
from marketmart.llm.personal_examples import (
    NAME_CUES,
    STRONG_NAME_CUES,
    bootstrap_examples,
)
from marketmart.llm.personal_patterns import Span
from marketmart.llm.personal_tagger import LABELS, Tagger
from marketmart.llm.workers import map_texts

SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "by_pattern": pa.bool_(),
        }
    )
)


def fit_tagger(
    documents: DataFrame,
    spans_col: str | None = None,
    max_documents: int = 500,
    max_bytes: int = 20_000,
    num_synthetic: int = 1_000,
) -> Tagger:
    """Train a tagger on a hash-based sample of at most ``max_documents`` distinct texts of up to ``max_bytes`` each.

    ``spans_col`` names a column of manual labels, an array of ``kind``, ``start`` and ``end``; rows where it is null
    are ignored. If omitted, labels come from the regex patterns and ``num_synthetic`` synthetic texts (see
    ``personal_examples``), which also works for an empty table. The sample is independent of row order and partitioning.
    """
    labels = col(spans_col) if spans_col else array().cast(from_arrow_type(SPANS_TYPE))
    examples_df = documents.select(
        sanitize_text().alias("text"), labels.alias("spans")
    ).where("spans IS NOT NULL")
    # Hashes are uniform, so this fraction keeps about twice the sample size, and each task sends only its part of that.
    fraction = 2 * max_documents / max(examples_df.count(), 1)
    sample_key = pmod(xxhash64("text"), lit(2**52)) / 2**52
    candidates_df = examples_df.where(
        (sample_key < fraction) & (octet_length("text") <= max_bytes)
    ).distinct()
    sample = candidates_df.orderBy(sample_key, "spans").limit(max_documents).collect()
    if spans_col:
        return Tagger.fit(
            [
                (text, [Span(s.kind, s.start, s.end) for s in spans])
                for text, spans in sample
            ]
        )
    return Tagger.fit(
        bootstrap_examples([row.text for row in sample], num_synthetic),
        NAME_CUES,
        STRONG_NAME_CUES,
    )


def find_pii(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Add ``personal_data``: the ``kind``, ``start``, ``end`` and ``by_pattern`` of each PII span in the full ``text``.

    Offsets are in code points with an exclusive end. Spans are sorted by kind (email, ip, card, phone, name), then
    start. The tagger adds to the regex matches but never overrides them. A null or empty text has no spans. There is
    no shuffle, so duplicate rows and other columns are preserved.
    """

    def find_spans(texts: pa.Array) -> pa.Array:
        spans_by_text = (
            [(*s, True) for s in matched] + [(*s, False) for s in predicted]
            for matched, predicted in tagger.tag(texts)
        )
        return pa.array(
            [
                sorted(spans, key=lambda span: (LABELS.index(span[0]), span[1]))
                for spans in spans_by_text
            ],
            SPANS_TYPE,
        )

    spans = map_texts(
        documents.sparkSession, find_spans, from_arrow_type(SPANS_TYPE).simpleString()
    )
    return documents.withColumn("personal_data", spans)


def mask_pii(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each span that ``find_pii`` detects in ``text`` with a placeholder for its kind, e.g. ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Null texts and texts without PII are unchanged.
    """
    return mask_spans(
        documents,
        lambda texts: (matched + predicted for matched, predicted in tagger.tag(texts)),
    )

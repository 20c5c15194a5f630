"""Masking of detected text spans with placeholders."""

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from marketmart.llm.workers import map_texts

Spans = Sequence[tuple[str, int, int]]


def mask_spans(
    documents: DataFrame, find_spans: Callable[[pa.Array], Iterable[Spans]]
) -> DataFrame:
    """Replace each ``(kind, start, end)`` span that ``find_spans`` detects in ``text`` with a ``[KIND]`` placeholder.

    Overlapping spans are merged and use the first span's placeholder. Texts without spans aren't sent back to the JVM.
    """

    def mask_batch(texts: pa.Array) -> pa.Array:
        texts_with_spans = zip(texts, find_spans(texts), strict=True)
        return pa.array(
            [
                _mask_text(text.as_py(), spans) if spans else None
                for text, spans in texts_with_spans
            ],
            pa.string(),
        )

    return documents.withColumn(
        "text",
        coalesce(map_texts(documents.sparkSession, mask_batch, "string"), "text"),
    )


def _mask_text(text: str, spans: Spans) -> str:
    parts, position = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= position:
            parts += [text[position:start], f"[{kind.upper()}]"]
        position = max(position, end)
    return "".join([*parts, text[position:]])

"""Removing the lines that a host repeats across its documents, with built-in functions only.

Menus, banners and footers recur on the pages of one site. Lines are normalised and hashed, the documents that have
each are counted per host, and lines above the limits are removed. A document that loses too much by this is rejected.

Only hashes are shuffled for the counts. They are aggregated in two steps, so neither a host nor a line that holds a
third of all rows is gathered in one task.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    inline,
    isnull,
    least,
    length,
    lit,
    lower,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from marketmart.llm.columns import (
    ROW_COLUMN,
    nest_columns,
    unnest_columns,
    sanitize_text,
)
from marketmart.llm.text_signals import SIGNALS, let, text_signals
from marketmart.operators.joins import lookup_join
from marketmart.sources.scratch import materialize, self_cleaning

DOCUMENT_KEYS = ["host", "content"]
RESULT_COLUMNS = (*SIGNALS, "n_removed_lines", "removed_share", "kept")


@dataclass(frozen=True)
class QualityThresholds:
    """When a line is boilerplate, and when a document is rejected.

    A line goes if it is in more than ``max_documents`` of its host's documents and also in more than ``max_share`` of
    them. The count protects small hosts, and the share raises the limit as a host grows, but not beyond ``ceiling``
    documents: the footer of one section of a large host is boilerplate too. A document is depleted if such lines hold
    more than ``max_removed_share`` of its normalised characters. ``text_signals`` explains the rest.
    """

    max_documents: int = 4
    max_share: float = 0.01
    max_removed_share: float = 0.5
    min_words: int = 20
    max_repeat_percent: int = 30
    ceiling: int = 100


def evaluate_quality(
    documents: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add each document's ``text_signals``, what it loses to boilerplate, and the verdict.

    The further columns are ``n_removed_lines``, their ``removed_share``, ``clean_text`` without them, and ``kept``,
    which is false if the document is depleted or its own signals fail.

    Lines are alike if they agree but for case, punctuation, spacing and the values of numbers. One without a letter or
    digit always stays. Rows with the same text count as one document of their host, so that copies don't delete each
    other, and they get the same result. Rows with a null ``host`` form one host. A null or empty text is rejected.
    """
    judged = _apply_quality_rules(documents, host, limits)
    return unnest_columns(
        judged.withColumn("clean_text", _strip_boilerplate()),
        [*RESULT_COLUMNS, "clean_text"],
    )


def filter_by_quality(
    documents: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """The documents that ``judge_quality`` keeps, in their own columns, with boilerplate removed from ``text``."""
    kept = _apply_quality_rules(documents, host, limits).filter("kept")
    return unnest_columns(kept.withColumn("text", _strip_boilerplate()), ["text"])


def normalize_line(line: Column) -> Column:
    """A line's letters in lower case, with a zero in place of each number."""
    return regexp_replace(
        regexp_replace(lower(line), r"[^\p{L}\p{M}\p{N}]+", ""), r"\p{N}+", "0"
    )


def _apply_quality_rules(
    documents: DataFrame, host: str, limits: QualityThresholds
) -> DataFrame:
    text = sanitize_text()
    identity = {"host": xxhash64(host), "content": xxhash64(text)}
    losses = _find_boilerplate_lines(
        documents.select(
            *(key.alias(name) for name, key in identity.items()), text.alias("text")
        ),
        limits,
    )
    # As the rows of a generator the signals are computed once, before the join, and no filter on them repeats the work.
    signals = inline(
        array(
            text_signals(
                sanitize_text(f"{ROW_COLUMN}.text"),
                limits.min_words,
                limits.max_repeat_percent,
            )
        )
    )
    judged = lookup_join(
        nest_columns(documents, **identity).select("*", signals),
        losses,
        DOCUMENT_KEYS,
        "left",
    )
    removed_share = coalesce("removed_share", lit(0.0))
    return judged.withColumns(
        {
            "n_removed_lines": coalesce(array_size("removed"), lit(0)).cast("long"),
            "removed_share": removed_share,
            "kept": ~col("base_failed") & (removed_share <= limits.max_removed_share),
        }
    )


@self_cleaning
def _find_boilerplate_lines(texts: DataFrame, limits: QualityThresholds) -> DataFrame:
    """For each document that loses lines, their numbers as ``removed`` and their share of its characters."""
    lines = materialize(_hash_lines(texts))
    documents = count_distinct("content")
    hosts = lines.groupBy("host").agg(documents.alias("of_host"))
    counts = lines.groupBy("host", "line").agg(documents.alias("with_line"))
    frequent = lookup_join(
        counts.filter(col("with_line") > limits.max_documents), hosts, "host"
    )
    allowed = least(limits.max_share * col("of_host"), lit(limits.ceiling))
    frequent = frequent.filter(col("with_line") > allowed).select("host", "line")
    removed = (
        lookup_join(lines, frequent, ["host", "line"], "semi").drop("line").distinct()
    )
    return removed.groupBy(*DOCUMENT_KEYS).agg(
        collect_list("number").alias("removed"),
        (F.sum("chars") / F.max("all_chars")).alias("removed_share"),
    )


def _hash_lines(texts: DataFrame) -> DataFrame:
    def described(lines: Column, all_chars: Column) -> Column:
        def describe(line: Column, number: Column) -> Column:
            sizes = length(line).alias("chars"), all_chars.alias("all_chars")
            return struct(number.alias("number"), xxhash64(line).alias("line"), *sizes)

        return transform(lines, describe)

    normalized = transform(split("text", "\n"), normalize_line)
    lines = let(
        normalized,
        lambda bound: let(
            length(concat_ws("", bound)), lambda chars: described(bound, chars)
        ),
    )
    return texts.select(*DOCUMENT_KEYS, inline(lines)).filter("chars > 0")


def _strip_boilerplate() -> Column:
    def remaining(lines: Column) -> Column:
        numbers = array_except(sequence(lit(0), size(lines) - 1), "removed")
        return concat_ws("\n", transform(numbers, lambda number: lines[number]))

    text = col(f"{ROW_COLUMN}.text")
    return when(isnull("removed"), text).otherwise(
        let(split(sanitize_text(text), "\n"), remaining)
    )

"""Exact text deduplication using most-significant-digit (MSD) radix partitioning.

All documents start in one bucket. Each pass splits every unresolved bucket by the next bytes of its texts. A bucket is
resolved when it contains one document, or when its texts all end at the same byte and are therefore equal. Bytes are
compared directly rather than hashed, so hash collisions cannot merge different texts.

Most documents are resolved in the first pass. The digit width grows with each pass, so the number of passes is
logarithmic in the longest common prefix. Every pass is materialized, and large buckets are salted (see ``groups``).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    isnotnull,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    substring,
    when,
)

from marketmart.llm.columns import (
    ROW_COLUMN,
    nest_columns,
    lower_ascii,
    unnest_columns,
    sanitize_text,
)
from marketmart.llm.groups import aggregate_salted, join_salted_aggregates, add_salt
from marketmart.operators.joins import union_all
from marketmart.sources.scratch import materialize, self_cleaning

INITIAL_DIGIT_BYTES = 256
DIGIT_GROWTH_FACTOR = 16
MAX_DIGIT_BYTES = 2**22
SPLIT_KEYS = ["bucket", "digit"]
RESULT_COLUMNS = ("keep_id", "group_size", "kept")


def group_exact_duplicates(
    documents: DataFrame,
    ignore_case: bool = True,
    digit_bytes: int = INITIAL_DIGIT_BYTES,
) -> DataFrame:
    """Group exact duplicates, replacing ``text`` with ``keep_id``, ``group_size`` and ``kept`` in every row.

    The row with the largest ``doc_id`` in each group is kept. ``ignore_case`` applies to ASCII letters only, and
    ``digit_bytes`` is the width of the first radix digit. Null texts are treated as empty. Null ids sort lowest, and
    exactly one row is kept when ids tie.
    """
    rows = nest_columns(documents, doc_id=col("doc_id"), text=col("text")).withColumn(
        ROW_COLUMN, col(ROW_COLUMN).dropFields("text")
    )
    return unnest_columns(
        _radix_partition(rows, ignore_case, digit_bytes), RESULT_COLUMNS
    )


def drop_exact_duplicates(
    documents: DataFrame,
    ignore_case: bool = True,
    digit_bytes: int = INITIAL_DIGIT_BYTES,
) -> DataFrame:
    """Return the rows that ``group_exact_duplicates`` marks as kept, unchanged."""
    # Ids may be null or duplicated, so results are joined back on id plus text hash. This key isn't used to compare texts.
    join_key = concat_ws(":", "doc_id", sha2(col("text").cast("binary"), 256))
    dedup_results = group_exact_duplicates(
        documents.select("doc_id", "text", join_key.alias("address")),
        ignore_case,
        digit_bytes,
    )
    distinct_rows = nest_columns(documents, address=join_key).dropDuplicates(
        ["address"]
    )
    return unnest_columns(
        distinct_rows.join(dedup_results.filter("kept"), "address", "semi")
    )


@self_cleaning
def _radix_partition(rows: DataFrame, ignore_case: bool, width: int) -> DataFrame:
    if width < 1:
        raise ValueError("A digit has at least one byte")
    unresolved = rows.withColumns(
        {"bucket": lit(0).cast("long"), "serial": lit(None).cast("long")}
    )
    pass_results, offset = [], 0
    while not pass_results or not unresolved.isEmpty():
        bucketed = _split_buckets(
            unresolved.withColumn("digit", _radix_digit(offset, width, ignore_case)),
            width,
        )
        pass_results.append(
            materialize(bucketed.withColumn("text", when(~col("settled"), col("text"))))
        )
        unresolved = pass_results[-1].filter("NOT settled").select(unresolved.columns)
        offset = offset + width
        width = min(width * DIGIT_GROWTH_FACTOR, MAX_DIGIT_BYTES)
    return union_all(pass_results).filter("settled").select(ROW_COLUMN, *RESULT_COLUMNS)


def _radix_digit(offset: int, width: int, ignore_case: bool) -> Column:
    """Extract ``width`` bytes of the text, starting at ``offset``.

    They fall within the first ``offset + width`` characters, so only that prefix needs lowercasing.
    """
    prefix = substring(sanitize_text(), 1, offset + width)
    return substring(
        (lower_ascii(prefix) if ignore_case else prefix).cast("binary"),
        offset + 1,
        width,
    )


def _split_buckets(rows: DataFrame, width: int) -> DataFrame:
    """Split each bucket by ``digit`` and flag the rows that are now resolved.

    Each materialized pass assigns a unique ``serial`` to every row. It breaks ties between identical rows, so
    duplicates can only be resolved once it is assigned.
    """
    rows = add_salt(rows, "doc_id", "serial")
    row_key = struct("doc_id", "serial")
    buckets = aggregate_salted(
        rows, SPLIT_KEYS, count("*").alias("size"), F.max(row_key).alias("last")
    )
    multi_row_buckets = materialize(
        buckets.filter("size > 1").withColumn("label", monotonically_increasing_id())
    )
    is_fully_compared = (length("digit") < width) & isnotnull("serial")
    max_row_key = coalesce("last", row_key)
    return join_salted_aggregates(rows, multi_row_buckets, SPLIT_KEYS, "left").select(
        ROW_COLUMN,
        "doc_id",
        "text",
        col("label").alias("bucket"),
        (isnull("label") | is_fully_compared).alias("settled"),
        max_row_key["doc_id"].alias("keep_id"),
        coalesce("size", lit(1)).alias("group_size"),
        (max_row_key == row_key).alias("kept"),
        monotonically_increasing_id().alias("serial"),
    )

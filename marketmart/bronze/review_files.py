"""Parsing and repair of review files that landed as one CSV string per file.

Review comments contain commas, quotes and line breaks, and some exports leave them unquoted. Spark's CSV
reader only supports multiline input from a file system and doesn't report a malformed record's position,
which the repair needs. Records and fields are therefore parsed with regular expressions, inside the JVM.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    concat,
    count,
    exists,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    lag,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from marketmart.functions.times import TIMESTAMP_PATTERN
from marketmart.sources.schemas import SOURCES

REVIEW_COLUMNS = list(SOURCES["reviews"].types)
_SCORE_INDEX = REVIEW_COLUMNS.index("review_score")
_MESSAGE_INDEX = REVIEW_COLUMNS.index("review_comment_message")

BRONZE_SCHEMA = f"file_name string, {SOURCES['reviews'].schema}"
QUARANTINE_SCHEMA = "file_name string, record_number int, record_text string"

# A quote opens a field only if it is properly closed; an unmatched quote is literal, so it can't consume later
# records. All quantifiers are possessive to avoid backtracking and stack overflows on long comments.
_FIELD_PATTERN = r'(?>"(?:[^"]++|"")*+"(?=,|\r?\n|\z)|(?:[^,\r\n]++|\r(?!\n))*+)'
_LINE_ENDINGS_PATTERN = r"(?:\r?\n)*+"
_RECORD_PATTERN = rf"\G{_LINE_ENDINGS_PATTERN}(?!\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+{_LINE_ENDINGS_PATTERN})"

_INTEGER_PATTERN = r"\A[+-]?\d++\z"

# A record begins with its review id, which has 32 hex digits.
_RECORD_START_PATTERN = r'\A"?\p{XDigit}{32}"?(?:,|\r?\n|\z)'


def parse_review_files(files: DataFrame) -> DataFrame:
    """Parse each ``csv_text`` into one row per record, skipping the header and blank lines.

    A record ``is_valid`` if it has seven fields and its score is empty or an integer; otherwise its review
    columns are null. ``record_text`` is the raw record including its line ending, and ``record_number`` is
    its position in the file.
    """
    record_texts = regexp_extract_all("csv_text", lit(_RECORD_PATTERN))
    # Split fields before the explode so that predicate pushdown doesn't duplicate the split expression.
    records = transform(
        record_texts,
        lambda text, index: struct(
            index.alias("record_number"),
            text.alias("record_text"),
            _split_fields(text).alias("fields"),
        ),
    )
    return (
        files.select("file_name", inline(records))
        .filter("record_number > 0")
        .withColumn("is_valid", _is_valid_review())
        .select(
            "file_name",
            "record_number",
            "record_text",
            "is_valid",
            *_cast_review_columns("is_valid"),
        )
    )


def select_valid_records(records: DataFrame) -> DataFrame:
    """Select the valid parsed records to load into Bronze."""
    return records.filter("is_valid").select("file_name", *REVIEW_COLUMNS)


def select_invalid_records(records: DataFrame) -> DataFrame:
    """Select the invalid parsed records to quarantine."""
    return records.filter("NOT is_valid").select(
        "file_name", "record_number", "record_text"
    )


def repair_records(quarantine: DataFrame) -> DataFrame:
    """Repair reviews with an unquoted message and classify the defect of every malformed review.

    An unquoted line break splits a review across consecutive records, and an unquoted comma adds extra
    fields. In both cases the first four and last two fields are intact, and the text between them is the message.
    Truncated records and records with an unparseable score are left unrepaired; no values are imputed.

    Returns one row per malformed review, with its first record number, its fragment count (``fragments``),
    ``defect``, ``is_repaired`` and the review columns, which are null unless the review was repaired.
    """
    reviews = _merge_fragments(quarantine).withColumn(
        "fields", _split_fields(_quote_message("record_text"))
    )
    ends_with_timestamp = exists(
        F.slice("fields", _MESSAGE_INDEX + 2, 2),
        lambda field: field.rlike(TIMESTAMP_PATTERN),
    )
    has_all_fields = array_size(_split_fields("record_text")) == len(REVIEW_COLUMNS)
    defect = (
        when(expr("is_repaired AND fragments > 1"), "unquoted_line_break")
        .when(col("is_repaired"), "unquoted_comma")
        .when(has_all_fields | ends_with_timestamp, "unreadable_score")
        .otherwise("incomplete")
    )
    return (
        reviews.withColumn(
            "is_repaired", (_is_valid_review() & ends_with_timestamp).eqNullSafe(True)
        )
        .withColumn("defect", defect)
        .select(
            "file_name",
            "record_number",
            "fragments",
            "defect",
            "is_repaired",
            *_cast_review_columns("is_repaired"),
        )
    )


def _merge_fragments(quarantine: DataFrame) -> DataFrame:
    """Append each record that doesn't start with a review id to the quarantined record immediately before it.

    Each window partition and collected list is bounded by one file's text, which already fit in a single value.
    """
    file_window = Window.partitionBy("file_name").orderBy("record_number")
    position = col("record_number")
    is_continuation = (lag(position).over(file_window) == position - 1) & ~col(
        "record_text"
    ).rlike(_RECORD_START_PATTERN)
    fragments = quarantine.withColumn(
        "start", when(is_continuation, None).otherwise(position)
    )
    return (
        fragments.withColumn("start", F.max("start").over(file_window))
        .groupBy("file_name", "start")
        .agg(
            count("*").cast("int").alias("fragments"),
            sort_array(collect_list(struct("record_number", "record_text"))).alias(
                "pieces"
            ),
        )
        .selectExpr(
            "file_name",
            "start AS record_number",
            "fragments",
            "array_join(pieces.record_text, '') AS record_text",
        )
    )


def _quote_message(column_name: str) -> Column:
    """Quote and escape the text between a record's leading fields and its two trailing timestamps."""
    pattern = rf"(?s)\A((?:{_FIELD_PATTERN},){{{_MESSAGE_INDEX}}})(.*)((?:,[^,\r\n]*+){{2}}){_LINE_ENDINGS_PATTERN}\z"
    head, message, tail = (
        regexp_extract(column_name, pattern, group) for group in (1, 2, 3)
    )
    quote = lit('"')
    return concat(head, quote, replace(message, quote, lit('""')), quote, tail)


def _split_fields(text: Column | str) -> Column:
    """Split a CSV record into unquoted field values, converting empty fields to null."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            substr(field, lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return (
            when(field.isin("", '""'), None)
            .when(field.like('"%"'), unescaped)
            .otherwise(field)
        )

    return transform(
        regexp_extract_all(concat(lit(","), text), lit(rf"\G,({_FIELD_PATTERN})")),
        unquote,
    )


def _is_valid_review() -> Column:
    score = get("fields", _SCORE_INDEX)
    is_integer = score.rlike(_INTEGER_PATTERN) & isnotnull(score.try_cast("int"))
    return (array_size("fields") == len(REVIEW_COLUMNS)) & (isnull(score) | is_integer)


def _cast_review_columns(condition: str) -> list[Column]:
    return [
        expr(
            f"try_cast(if({condition}, get(fields, {position}), NULL) AS {type_name}) AS {name}"
        )
        for position, (name, type_name) in enumerate(SOURCES["reviews"].types.items())
    ]

"""Reassemble CSV records across input splits, supporting multiline quoted fields.

A task that starts mid-file can't know whether it is inside a quoted field, so it tracks both possible initial quote
states. One summary row per split is then used to resolve the actual state, and only lines that belong to multiline
records are merged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

# Only a leading quote opens a quoted field. All quantifiers are possessive to avoid backtracking on long fields.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT_PATTERN}\z'
)
_FIELD_PATTERN = rf'\G,("{_QUOTED_CONTENT_PATTERN}"(?=,|\z)|(?!")[^,]*+)'

_QUOTE_STATES = {"outside": "false", "inside": "true"}


def read_records(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assemble lines into a ``record`` column, dropping headers, blank lines and trailing line terminators."""
    header = ",".join(columns).replace('"', "")
    line = col("value")
    has_quote = line.contains('"')
    lines = lines.select(
        line.alias("line"),
        expr("_metadata.file_path AS file"),
        expr("_metadata.file_block_start AS split"),
        replace(line, lit('"')).isin(header, f"{header}\r").alias("is_header"),
        # Whether the line ends inside a quoted field, for each possible initial quote state.
        (has_quote & line.rlike(_UNCLOSED_QUOTE_PATTERN)).alias("if_outside"),
        (~has_quote | concat(lit('"'), line).rlike(_UNCLOSED_QUOTE_PATTERN)).alias(
            "if_inside"
        ),
    )
    records = (
        lines.filter("NOT is_header")
        if _are_single_line_records(lines)
        else _merge_multiline_records(lines)
    )
    return records.filter(~col("line").isin("", "\r")).selectExpr(
        "if(endswith(line, char(13)), left(line, length(line) - 1), line) AS record"
    )


def split_fields(record: Column) -> Column:
    """Split a record into unquoted field values. Parsing stops at the first improperly closed quoted field."""

    def unquote(text: Column) -> Column:
        unescaped = replace(substr(text, lit(2), length(text) - 2), lit('""'), lit('"'))
        return when(text.startswith('"'), unescaped).otherwise(text)

    parsed_fields = transform(
        regexp_extract_all(concat(lit(","), record), lit(_FIELD_PATTERN)), unquote
    )
    return when(record.contains('"'), parsed_fields).otherwise(split(record, ","))


def _are_single_line_records(lines: DataFrame) -> bool:
    """Check for one header-like line per file and no unclosed quotes, which lets most exports skip the shuffle."""
    files = lines.groupBy("file").agg(
        expr("count_if(is_header) AS headers"), expr("bool_or(if_outside) AS spans")
    )
    mismatched_file, all_single_line = files.selectExpr(
        "min(if(headers = 0, file, NULL))", "every(headers = 1 AND NOT spans)"
    ).first()
    if mismatched_file:
        raise ValueError(
            f"{mismatched_file} doesn't have the header of the other files"
        )
    return all_single_line


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    indexed_lines = lines.withColumn("position", monotonically_increasing_id())
    split_window = "OVER (PARTITION BY file, split ORDER BY position)"
    line_states = _track_quote_state(indexed_lines, split_window).selectExpr(
        "*",
        f"split = 0 AND row_number() {split_window} = 1 AS is_first",
        *(
            f"count_if(after_{state} AND NOT before_{state}) {split_window} AS opened_{state}"
            for state in _QUOTE_STATES
        ),
    )
    split_summaries = line_states.groupBy("file", "split").agg(
        *(
            expr(f"max_by(after_{state}, position) AS if_{state}")
            for state in _QUOTE_STATES
        ),
        *(expr(f"max(opened_{state}) AS opened_{state}") for state in _QUOTE_STATES),
    )
    file_window = "OVER (PARTITION BY file ORDER BY split)"
    opened_count = "if(before_outside, opened_inside, opened_outside)"
    initial_states = _track_quote_state(split_summaries, file_window).selectExpr(
        "file",
        "split",
        "before_outside AS starts_inside",
        f"sum({opened_count}) {file_window} - {opened_count} AS opened_earlier",
    )
    # Number multiline records sequentially within each file. Single-line records get null.
    record_number = """CASE
        WHEN starts_inside AND (before_inside OR after_inside) THEN opened_earlier + opened_inside
        WHEN NOT starts_inside AND (before_outside OR after_outside) THEN opened_earlier + opened_outside END"""
    tagged_lines = (
        line_states.join(initial_states, ["file", "split"])
        .filter("NOT is_first")
        .withColumn("number", expr(record_number))
    )
    concat_expr = "array_join(sort_array(collect_list(struct(split, position, line))).line, char(10)) AS line"
    multiline_records = (
        tagged_lines.filter("number IS NOT NULL")
        .groupBy("file", "number")
        .agg(expr(concat_expr))
    )
    return (
        tagged_lines.filter("number IS NULL")
        .select("line")
        .union(multiline_records.select("line"))
    )


def _track_quote_state(transitions: DataFrame, window: str) -> DataFrame:
    """Add the quote state ``before`` and ``after`` each transition, for both possible initial states of the window.

    A transition preserves the state, toggles it, or resets it to a fixed value. The current state is therefore
    determined by the last reset and the parity of the toggles since then.
    """
    with_parity = transitions.selectExpr(
        "*", f"count_if(if_outside AND NOT if_inside) {window} % 2 = 1 AS flipped"
    )
    last_reset = (
        f"last(if(if_outside = if_inside, if_outside != flipped, NULL), true) {window}"
    )
    after = (
        f"coalesce({last_reset}, {start}) != flipped AS after_{state}"
        for state, start in _QUOTE_STATES.items()
    )
    before = (
        f"lag(after_{state}, 1, {start}) {window} AS before_{state}"
        for state, start in _QUOTE_STATES.items()
    )
    return with_parity.selectExpr("*", *after).selectExpr("*", *before)

"""Per-text quality signals, computed with built-in Spark expressions and no shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    coalesce,
    concat_ws,
    equal_null,
    get,
    least,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 8
SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def text_signals(
    text: Column, min_words: int = 20, max_repeat_percent: int = 30
) -> Column:
    """Return a struct of quality signals for a non-null text.

    - ``n_words`` and ``word_chars``: the number of words, split on ASCII whitespace, and their total code points.
    - ``n_symbols``: characters typical of markup and spam.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by any repeated eight-word window, including its first occurrence.
    - ``base_failed``: the text has fewer than ``min_words`` words, or over ``max_repeat_percent`` are repeated.
    """

    def build_struct(words: Column, n_repeated: Column) -> Column:
        n_words = size(words).cast("long")
        word_chars = F.length(concat_ws("", words))
        counts = [
            n_words,
            word_chars,
            regexp_count(text, lit(SYMBOL_PATTERN)),
            _count_duplicate_lines(text),
            n_repeated,
        ]
        failed = (n_words < min_words) | (
            100 * n_repeated > max_repeat_percent * n_words
        )
        values = [*(count.cast("long") for count in counts), failed]
        return struct(
            *(value.alias(name) for name, value in zip(SIGNALS, values, strict=True))
        )

    return let(
        split_words(text),
        lambda words: let(
            _count_repeated_words(words),
            lambda n_repeated: build_struct(words, n_repeated),
        ),
    )


def split_words(text: Column) -> Column:
    """Split a text into words. In Spark regexes, whitespace is ASCII only: space, and tab through carriage return."""
    return array_remove(split(text, r"\s"), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, avoiding per-element re-evaluation in array functions."""
    return transform(array(value), lambda bound: body(bound))[0]


def _count_duplicate_lines(text: Column) -> Column:
    return let(
        F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")), _count_duplicates
    )


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by repeated windows. Most texts have none, so check for duplicate hashes before sorting."""

    def count_covered(hashes: Column) -> Column:
        return when(
            _count_duplicates(hashes) > 0,
            let(_repeated_window_starts(words, hashes), _count_covered_words),
        )

    return coalesce(
        when(size(words) > WINDOW_WORDS, let(_window_hashes(words), count_covered)),
        lit(0),
    )


def _window_hashes(parts: Column, width: int = 1) -> Column:
    """Hash pairs of words, then pairs of pairs, and so on, which is cheaper than hashing each window from scratch."""
    count = size(parts) - width
    hashes = zip_with(
        F.slice(parts, 1, count),
        F.slice(parts, width + 1, count),
        lambda a, b: xxhash64(a, b),
    )
    return (
        hashes
        if 2 * width == WINDOW_WORDS
        else let(hashes, lambda bound: _window_hashes(bound, 2 * width))
    )


def _repeated_window_starts(words: Column, hashes: Column) -> Column:
    """Return the sorted start positions of repeated windows. Sorting by hash makes duplicates adjacent."""

    def windows_match(left: Column, right: Column) -> Column:
        word_slices = (
            F.slice(words, window["start"] + 1, WINDOW_WORDS)
            for window in (left, right)
        )
        return when(left["hash"] == right["hash"], equal_null(*word_slices))

    def find_duplicate_starts(ordered: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            return windows_match(window, get(ordered, index - 1)) | windows_match(
                window, get(ordered, index + 1)
            )

        return sort_array(F.filter(ordered, is_duplicate)["start"])

    windows = transform(
        hashes,
        lambda window_hash, start: struct(
            window_hash.alias("hash"), start.alias("start")
        ),
    )
    return let(sort_array(windows), find_duplicate_starts)


def _count_covered_words(starts: Column) -> Column:
    """Count the words in these windows, truncating each at the start of the next to avoid double counting."""
    lengths = transform(
        starts,
        lambda start, index: least(get(starts, index + 1) - start, lit(WINDOW_WORDS)),
    )
    return aggregate(lengths, lit(0).cast("long"), lambda acc, length: acc + length)

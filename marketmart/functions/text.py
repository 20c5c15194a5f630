"""String normalization and formatting expressions."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    lit,
    lower,
    replace,
    substr,
    substring,
    translate,
    trim,
    try_element_at,
    upper,
)

# Accented letters found in place names and their ASCII equivalents.
ACCENTED_LETTERS = "áàâãäéèêëíìîïóòôõöúùûüçñ"
PLAIN_LETTERS = "aaaaaeeeeiiiiooooouuuucn"


def fold_accents(text: Column | str) -> Column:
    """Replace ``ACCENTED_LETTERS`` in either case with their ASCII equivalents. Combining marks are unchanged."""
    return translate(
        text,
        ACCENTED_LETTERS + ACCENTED_LETTERS.upper(),
        PLAIN_LETTERS + PLAIN_LETTERS.upper(),
    )


def normalize_name(name: Column | str) -> Column:
    """Normalize a place name for matching: fold accents, replace hyphens with spaces, lowercase and trim."""
    return trim(lower(replace(fold_accents(name), lit("-"), lit(" "))))


def normalize_code(code: Column | str) -> Column:
    """Normalize a state code for matching: uppercase and trim."""
    return trim(upper(code))


def truncate_string(text: Column | str, max_length: int) -> Column:
    """Truncate a string to at most ``max_length`` code points."""
    return substring(text, 1, max_length)


def sentence_case(text: Column | str) -> Column:
    """Uppercase the first character and lowercase the rest, as in ``Vila branda``."""
    return concat(upper(substring(text, 1, 1)), lower(substr(text, lit(2))))


def format_label(name: Column | str, value: Column) -> Column:
    """Format a label as ``name (value)``."""
    return concat(name, lit(" ("), value.cast("string"), lit(")"))


def map_lookup(code: Column | str, mapping: Mapping[str, str]) -> Column:
    """Look up a code in a static mapping, returning null if it is not found."""
    return try_element_at(
        from_json(lit(json.dumps(mapping)), "map<string, string>"), code
    )

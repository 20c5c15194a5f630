"""Allowing and blocking URLs by rules on hosts and paths, with built-in functions only.

Comparing every URL with every rule would be a cross join. Instead a URL is expanded into the few expressions that a
rule for it could be: each suffix of its host followed by each prefix of its path. Expressions and rules meet in an
equi-join on the first bytes of their SHA-256 digests, and the full digests then tell matches from collisions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    expr,
    isnull,
    left,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    unhex,
    when,
)

from marketmart.llm.columns import (
    nest_columns,
    lower_ascii,
    unnest_columns,
    sanitize_text,
)
from marketmart.operators.joins import lookup_join

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
VERDICTS = ("allow", "block")


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Add the ``host`` and ``path`` of each page's ``url``, the ``rule`` that decides on it, and the ``verdict``.

    The host follows the first ``://`` up to a ``/``, ``?`` or ``#``, with A to Z lowered, and the path runs from there
    up to a ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules`` is a table of any size with a ``host``, a ``path`` and a ``verdict``, allow or block. A rule fits its host
    and all subdomains, wherever the path starts with the rule's; a null path is empty, and a rule without a host fits
    nothing. The longest rule wins, then the one with the longer host, then block. Where none fits, ``rule`` is null
    and the verdict is ``default``. Every page keeps its row and its other columns, repeated pages too.
    """
    if default not in VERDICTS or not 1 <= prefix_bytes <= 32:
        raise ValueError(
            "The default verdict is allow or block, and a hash prefix has 1 to 32 bytes"
        )
    rules = rules.select(
        lower_ascii(col("host")).alias("host"),
        sanitize_text("path").alias("path"),
        "verdict",
    )
    rules = rules.filter("host != ''")
    url = sanitize_text("url")
    located = nest_columns(
        pages,
        host=lower_ascii(regexp_extract(url, HOST_AND_PATH_PATTERN, 1)),
        path=regexp_extract(url, HOST_AND_PATH_PATTERN, 2),
    )

    expressions = _expand_url_expressions(
        located.select("host", "path"), *_collect_rule_lengths(rules)
    )
    probes = expressions.withColumn("prefix", substring("digest", 1, prefix_bytes))
    hits = lookup_join(probes, _index_rules_by_prefix(rules, prefix_bytes), "prefix")
    confirmed = when(col("digest") == col("rule_digest"), col("precedence"))
    winners = hits.groupBy("host", "path").agg(F.max(confirmed).alias("winner"))

    judged = lookup_join(located, winners, ["host", "path"], "left").withColumns(
        {
            "rule": col("winner.rule"),
            "verdict": coalesce("winner.verdict", lit(default)),
        }
    )
    return unnest_columns(judged, ["host", "path", "rule", "verdict"])


def _collect_rule_lengths(rules: DataFrame) -> tuple[list[int], list[int]]:
    """The numbers of labels and the lengths of paths that rules have. No other expression is worth making."""
    labels, lengths, unknown = rules.agg(
        collect_set(_label_count("host")),
        collect_set(length("path")),
        count_if(isnull("verdict") | ~col("verdict").isin(*VERDICTS)),
    ).first()
    if unknown:
        raise ValueError(f"{unknown} rules have a verdict other than allow or block")
    return sorted(labels), sorted(lengths)


def _expand_url_expressions(
    urls: DataFrame, label_counts: list[int], path_lengths: list[int]
) -> DataFrame:
    def each_up_to(values: list[int], limit: Column) -> Column:
        return explode(
            F.filter(lit(values).cast("array<int>"), lambda value: value <= limit)
        )

    suffixes = urls.withColumn("labels", each_up_to(label_counts, _label_count("host")))
    pairs = suffixes.withColumn("length", each_up_to(path_lengths, length("path")))
    digest = _digest(
        expr("substring_index(host, '.', -labels)"), left("path", "length")
    )
    return pairs.select("host", "path", digest.alias("digest"))


def _index_rules_by_prefix(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    rule = concat("host", "path")
    digest = _digest(col("host"), col("path"))
    precedence = struct(
        length(rule),
        length("host"),
        rule.alias("rule"),
        F.max("verdict").alias("verdict"),
    )
    distinct = rules.groupBy("host", "path").agg(
        precedence.alias("precedence"), digest.alias("rule_digest")
    )
    return distinct.select(
        substring("rule_digest", 1, prefix_bytes).alias("prefix"),
        "rule_digest",
        "precedence",
    )


def _label_count(host: str) -> Column:
    return size(split(host, r"\."))


def _digest(host: Column, path: Column) -> Column:
    """The two are joined by a character that no URL's host has, so that only one pair gives each expression."""
    return unhex(sha2(concat(host, lit("#"), path), 256))

"""Metrics for city name normalization, and clustering of the typos that remain after it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    count,
    count_distinct,
    expr,
    lower,
    monotonically_increasing_id,
    size,
    struct,
    trim,
)

from marketmart.functions.aggregates import concat_distinct_sorted, sum_counts
from marketmart.functions.text import normalize_code
from marketmart.operators.components import connected_components
from marketmart.operators.joins import lookup_join, union_all
from marketmart.silver.geolocation import (
    CITY_COLUMN,
    PREFIX_COLUMN,
    STATE_COLUMN,
    normalize_spellings,
    aggregate_by_spelling,
    vote,
)
from marketmart.sources.scratch import materialize
from marketmart.sources.tables import Tables


def build_cleanup_funnel(raw: Tables) -> DataFrame:
    """Count distinct (prefix, city, state) combinations and ambiguous zip prefixes after each cleanup stage."""
    raw_spellings = materialize(aggregate_by_spelling(raw.read("geolocation")))
    normalized = normalize_spellings(raw_spellings)
    stages = {
        "raw": raw_spellings,
        "case_and_trim": raw_spellings.withColumns(
            {
                CITY_COLUMN: trim(lower(CITY_COLUMN)),
                STATE_COLUMN: normalize_code(STATE_COLUMN),
            }
        ),
        "accents_and_hyphens": normalized,
        "vote": vote(normalized),
    }
    return union_all(
        spellings.groupBy(PREFIX_COLUMN)
        .agg(count_distinct(struct(CITY_COLUMN, STATE_COLUMN)).alias("places"))
        .agg(
            sum_counts("places").alias("places"),
            expr("count_if(places > 1) AS ambiguous_prefixes"),
        )
        .selectExpr(f"{stage_number} AS stage", f"'{stage_name}' AS stage_name", "*")
        for stage_number, (stage_name, spellings) in enumerate(stages.items(), start=1)
    )


def find_ambiguous_city_names(silver: Tables) -> DataFrame:
    """Return city names that occur in multiple states. These are why city and state are treated as a pair."""
    cities = (
        silver.read("geolocation", CITY_COLUMN, STATE_COLUMN)
        .toDF("city", "state")
        .dropna()
        .groupBy("city")
        .agg(
            size(collect_set("state")).cast("bigint").alias("state_count"),
            concat_distinct_sorted("state").alias("states"),
            count("*").alias("prefix_count"),
        )
    )
    return cities.filter("state_count > 1")


def cluster_city_spellings(raw: Tables) -> DataFrame:
    """Cluster normalized city names within each state and map each to its cluster's most frequent spelling.

    Clusters are connected components. Two spellings have an edge when they share a zip prefix and are at edit
    distance 1 (one insertion, deletion or substitution).
    """
    normalized = normalize_spellings(
        aggregate_by_spelling(raw.read("geolocation"))
    ).dropna(subset=[CITY_COLUMN, STATE_COLUMN])
    spellings = materialize(
        normalized.selectExpr(
            f"{PREFIX_COLUMN} AS prefix",
            f"struct({STATE_COLUMN} AS state, {CITY_COLUMN} AS city) AS node",
            "points",
        )
        .groupBy("prefix", "node")
        .agg(F.sum("points").alias("points"))
        .withColumn("id", monotonically_increasing_id())
    )
    nodes = (
        spellings.groupBy("node")
        .agg(F.sum("points").alias("raw_rows"))
        .join(connected_components(_build_typo_edges(spellings)), "node", "left")
        .withColumn("root", coalesce("root", "node"))
    )
    clusters = nodes.groupBy("root").agg(
        expr("min_by(node.city, struct(-raw_rows, node.city)) AS canonical_city"),
        count("*").alias("cluster_spellings"),
    )
    return lookup_join(nodes, clusters, "root").select(
        "node.*", "raw_rows", "canonical_city", "cluster_spellings"
    )


def _build_typo_edges(spellings: DataFrame) -> DataFrame:
    """Build edges that connect spellings at edit distance 1, without an all-pairs comparison.

    Each spelling is expanded into patterns with one wildcard, either replacing a character or inserted between
    two. Spellings are one edit apart exactly when they share a pattern, so linking each to the minimum id for that
    pattern connects them all. Patterns are hashed, so the few candidate edges are verified to rule out collisions.
    """
    patterns = _build_wildcard_patterns(_filter_by_similar_length(spellings))
    # Spellings that share a pattern differ by one character, so the alphabet size bounds each window partition.
    min_id = F.min("id").over(Window.partitionBy("head", "tail", "place"))
    id_pairs = (
        patterns.withColumn("least", min_id)
        .filter("id != least")
        .dropDuplicates(["id", "least"])
    )
    candidate_edges = id_pairs.join(spellings.select("id", "node"), "id")
    candidate_edges = lookup_join(
        candidate_edges, spellings.selectExpr("id AS least", "node AS other"), "least"
    )
    match_condition = """node.state = other.state AND length(other.city) - before - after IN (0, 1)
        AND left(node.city, before) = left(other.city, before) AND right(node.city, after) = right(other.city, after)"""
    return candidate_edges.filter(match_condition).select("node", "other")


def _filter_by_similar_length(spellings: DataFrame) -> DataFrame:
    """Keep spellings whose length is within one character of another spelling with the same prefix and state."""
    with_length = spellings.selectExpr(
        "id",
        "node.city",
        "xxhash64(prefix, node.state) place",
        "length(node.city) size",
    )
    candidate_lengths = with_length.selectExpr(
        "place", "explode(sequence(size - 1, size + 1)) AS size"
    )
    return lookup_join(
        with_length,
        candidate_lengths.groupBy("place", "size").count().filter("count > 1"),
        ["place", "size"],
        "semi",
    )


def _build_wildcard_patterns(spellings: DataFrame) -> DataFrame:
    """Return the lengths (``before``, ``after``) and hashes (``head``, ``tail``) of the text around each wildcard.

    ``head`` hashes characters with their offsets from the start, and ``tail`` with their offsets from the end, so both
    are cumulative XORs computed in linear time. A trailing sentinel adds a row for the wildcard at the end.
    """
    characters = spellings.selectExpr(
        "id",
        "place",
        "size",
        "posexplode(split(city || '$', '')) AS (position, letter)",
    )
    char_hashes = characters.selectExpr(
        "*",
        "xxhash64(position, letter) early",
        "xxhash64(size - position, letter) late",
    )
    cumulative_hashes = char_hashes.selectExpr(
        "*",
        "bit_xor(early) OVER (PARTITION BY id ORDER BY position) ^ early AS head",
        "bit_xor(late) OVER (PARTITION BY id ORDER BY position DESC) AS rest",
    )
    tail_expr = "stack(2, rest, size - position, rest ^ late, size - position - 1) AS (tail, after)"
    return cumulative_hashes.selectExpr(
        "id", "place", "head", "position AS before", tail_expr
    )

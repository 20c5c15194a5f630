"""Near-duplicate detection using weighted MinHash and locality-sensitive hashing (LSH).

Identical texts are deduplicated first. Each distinct text becomes a TF-IDF vector of word shingles
(``shingle_weights``), whose consistent weighted samples are split into bands (``weighted_minhash``). Texts that share a
band are candidates, candidates that meet the weighted Jaccard similarity threshold are connected by an edge, and each
connected component is a cluster.

Buckets are never capped or expanded into all pairs. The most typical text in a bucket is its pivot, and the others are
compared only with it, which resolves a group of close duplicates of any size in linear time. Only a text that fails to
match its pivot still needs comparing with the pivot's other candidates. Unless pruned by their weights, these are
compared in tiles of bounded size, and each tile returns no more edges than it has texts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from marketmart.llm.arrays import get_bytes_and_offsets, sizes_to_offsets
from marketmart.llm.columns import (
    ROW_COLUMN,
    nest_columns,
    unnest_columns,
    sanitize_text,
)
from marketmart.llm.groups import aggregate_salted, join_salted_aggregates, add_salt
from marketmart.llm.shingle_weights import (
    TfidfConfig,
    build_shingle_vectors,
    unpack_vector,
)
from marketmart.llm.weighted_minhash import band_keys, weighted_jaccard
from marketmart.operators.components import connected_components
from marketmart.operators.dedupe import first_per_key
from marketmart.operators.joins import lookup_join
from marketmart.sources.scratch import materialize, self_cleaning

# Weights are single-precision, so a similarity exactly at the threshold can be computed this much lower.
FLOAT_TOLERANCE = 1e-6

# Tiles are hash-partitioned, so the load is only balanced with several tiles per task.
TILES_PER_TASK = 4

EDGE_SCHEMA = pa.schema({"pivot": pa.binary(), "digest": pa.binary()})


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    The default bands miss fewer than 1 in 10,000 pairs at the default ``threshold``, and far fewer above it.

    ``idf_power`` damps the inverse document frequency: 1 is standard IDF and 0 disables it. Without damping, the text
    shared by a group of near duplicates loses weight as the group grows, until its members no longer match.

    ``tile_elements`` limits the average number of vector elements along each side of a tile. It doesn't affect results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    band_rows: int = 5
    idf_power: float = 0.5
    tile_elements: int = 2**19

    def __post_init__(self) -> None:
        if not FLOAT_TOLERANCE < self.threshold <= 1:
            raise ValueError("The threshold lies above 0 and at most at 1")
        if min(self.shingle_words, self.bands, self.band_rows, self.tile_elements) < 1:
            raise ValueError("Shingles, bands and tiles can't be empty")


def group_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates, replacing ``text`` with ``class_id``, ``class_size`` and ``kept`` in every row.

    The row with the largest ``doc_id`` in each cluster is kept and provides the cluster's id. Null ids sort lowest, and
    exactly one row is kept when ids tie. Words are split on ASCII whitespace and lowercased. A text shorter than one
    shingle only matches texts with the same words, so null, empty and blank texts form one cluster. Identical texts
    count once in the document frequencies, so adding exact duplicates doesn't change any similarity.
    """
    rows = nest_columns(
        documents, doc_id=col("doc_id"), digest=_text_digest()
    ).withColumn(ROW_COLUMN, col(ROW_COLUMN).dropFields("text"))
    with_roots = lookup_join(
        rows, _find_cluster_roots(documents, likeness), "digest", "left"
    )
    members = materialize(
        with_roots.select(
            ROW_COLUMN,
            "doc_id",
            _cluster_key().alias("root"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    members = add_salt(members, "serial")
    max_row_key = F.max(struct("doc_id", "serial"))
    clusters = aggregate_salted(
        members, ["root"], count("*").alias("class_size"), max_row_key.alias("last")
    )
    clustered = join_salted_aggregates(members, clusters, ["root"]).withColumns(
        {"class_id": col("last.doc_id"), "kept": col("serial") == col("last.serial")}
    )
    return unnest_columns(clustered, ["class_id", "class_size", "kept"])


def drop_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row with the largest ``doc_id`` from each ``group_near_duplicates`` cluster, unchanged."""
    rows = nest_columns(documents, doc_id=col("doc_id"), digest=_text_digest())
    max_ids = rows.groupBy("digest").agg(F.max("doc_id").alias("doc_id"))
    with_roots = lookup_join(
        max_ids, _find_cluster_roots(documents, likeness), "digest", "left"
    )
    representatives = (
        with_roots.groupBy(_cluster_key())
        .agg(F.max(struct("doc_id", "digest")).alias("last"))
        .select("last.digest")
    )
    return unnest_columns(
        first_per_key(rows, ["digest"], [desc("doc_id")]).join(
            representatives, "digest", "semi"
        )
    )


def _text_digest() -> Column:
    return substring(unhex(sha2(sanitize_text(), 256)), 1, 16)


def _cluster_key() -> Column:
    return coalesce("root", "digest")


@self_cleaning
def _find_cluster_roots(documents: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Map each text's ``digest`` to its cluster ``root``. Texts that are their own root are omitted."""
    texts = documents.select(
        _text_digest().alias("digest"), sanitize_text().alias("text")
    )
    text_sizes = texts.select("digest", octet_length("text").alias("bytes")).distinct()
    text_count, total_bytes = text_sizes.agg(count("*"), F.sum("bytes")).first()
    tfidf_config = TfidfConfig(likeness.shingle_words, text_count, likeness.idf_power)
    threshold = likeness.threshold - FLOAT_TOLERANCE
    compute_bands = partial(band_keys, bands=likeness.bands, rows=likeness.band_rows)

    distinct_texts = texts.dropDuplicates(["digest"])
    vectors = materialize(
        build_shingle_vectors(
            distinct_texts, tfidf_config, total_bytes or 0, threshold, compute_bands
        )
    )
    scored_pairs = materialize(_compare_with_pivots(vectors))
    edges = scored_pairs.where(col("similarity") >= threshold).select(EDGE_SCHEMA.names)
    edges = edges.union(
        _find_non_pivot_edges(scored_pairs, vectors, threshold, likeness.tile_elements)
    )
    return connected_components(edges).withColumnRenamed("node", "digest")


def _unpack_vectors(
    elements: pa.Array, weights: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return (
        unpack_vector(element_bytes.as_py(), weight_bytes.as_py())
        for element_bytes, weight_bytes in zip(elements, weights, strict=True)
    )


def _compare_with_pivots(vectors: DataFrame) -> DataFrame:
    """Compute each text's ``similarity`` to the ``pivot`` of each of its LSH buckets, once per distinct pivot."""

    @arrow_udf("double")
    def compute_similarity(
        elements: pa.Array,
        weights: pa.Array,
        pivot_elements: pa.Array,
        pivot_weights: pa.Array,
    ) -> pa.Array:
        vector_iterators = _unpack_vectors(elements, weights), _unpack_vectors(
            pivot_elements, pivot_weights
        )
        return pa.array(map(weighted_jaccard, *vector_iterators), pa.float64())

    members = add_salt(
        vectors.select("digest", "rarity", explode("bands").alias("band")), "digest"
    )
    pivot_digest = F.min(struct("rarity", "digest"))["digest"]
    buckets = aggregate_salted(
        members, ["band"], pivot_digest.alias("pivot"), count("*").alias("texts")
    ).where("texts > 1")
    pairs = (
        join_salted_aggregates(members, buckets, ["band"])
        .where("digest != pivot")
        .select(EDGE_SCHEMA.names)
        .distinct()
    )
    pivots = vectors.selectExpr(
        "digest AS pivot", "elements AS pivot_elements", "weights AS pivot_weights"
    )
    pair_vectors = lookup_join(pairs.join(vectors, "digest"), pivots, "pivot")
    similarity = compute_similarity(
        "elements", "weights", "pivot_elements", "pivot_weights"
    )
    size = expr("length(elements) DIV 8 AS size")
    return pair_vectors.select(
        *EDGE_SCHEMA.names, "total", "shared", size, similarity.alias("similarity")
    )


def _find_non_pivot_edges(
    scored_pairs: DataFrame, vectors: DataFrame, threshold: float, tile_elements: int
) -> DataFrame:
    """Find edges between the texts that failed to match a pivot (tile grid rows) and all its candidates (columns)."""
    candidates = materialize(_prune_candidates(scored_pairs, threshold))
    with_positions = _with_grids(candidates, tile_elements).selectExpr(
        "*",
        "if(failed, pmod(xxhash64(digest), rows), -1) AS own_row",
        "pmod(hash(digest), columns) AS own_column",
    )
    tile_expr = """explode(array_union(
        transform(sequence(0, rows - 1), i -> i * columns + own_column),
        if(failed, sequence(own_row * columns, own_row * columns + columns - 1), array()))) AS tile"""
    membership_exprs = (
        "tile DIV columns = own_row AS in_row",
        "tile % columns = own_column AS in_column",
    )
    tiled = with_positions.selectExpr("*", tile_expr).selectExpr(
        *EDGE_SCHEMA.names, "tile", "similarity", *membership_exprs
    )
    tile_groups = tiled.join(
        vectors.select("digest", "elements", "weights", "bands"), "digest"
    ).groupBy("pivot", "tile")
    return tile_groups.applyInArrow(
        lambda tile: _find_tile_edges(tile, threshold), from_arrow_schema(EDGE_SCHEMA)
    )


def _prune_candidates(scored_pairs: DataFrame, threshold: float) -> DataFrame:
    """Drop each pivot's candidates whose weights rule out any edge involving a ``failed`` text.

    The intersection of two texts can't exceed the shared weight of either, which bounds the total weight of any match.
    This prunes all pages that fill a common template with unique words, however many there are.
    """
    max_match_weight = col("shared") * (1 + 1 / threshold) - col("total")
    candidates = scored_pairs.withColumns(
        {"failed": col("similarity") < threshold, "reach": max_match_weight}
    )
    candidates = _add_pivot_aggregates(candidates, "min(total) lightest").where(
        "reach >= lightest"
    )
    return _add_pivot_aggregates(
        candidates, "max(if(failed, reach, NULL)) furthest"
    ).where("failed OR total <= furthest")


def _with_grids(texts: DataFrame, tile_elements: int) -> DataFrame:
    """Add the tile grid dimensions (``rows`` and ``columns``) for each text's pivot.

    Tiles are squares sized to balance the work across tasks (Okcan and Riedewald, "Processing Theta-Joins using
    MapReduce", 2011), and capped to fit in a task's memory.
    """
    agg_exprs = (
        "sum(if(failed, size, 0)) height",
        "sum(size) width",
        "count_if(failed) failures",
        "count(*) texts",
    )
    grids = texts.groupBy("pivot").agg(*map(expr, agg_exprs))
    (total_area,) = grids.selectExpr("coalesce(sum(double(height) * width), 1)").first()
    num_tiles = TILES_PER_TASK * int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    tile_size = min(math.sqrt(total_area / num_tiles), tile_elements)
    num_rows = least(ceil(col("height") / tile_size), "failures")
    num_columns = least(ceil(col("width") / tile_size), "texts")
    return (
        _add_pivot_aggregates(texts, *agg_exprs)
        .where("texts > 1")
        .withColumns({"rows": num_rows, "columns": num_columns})
    )


def _add_pivot_aggregates(texts: DataFrame, *agg_exprs: str) -> DataFrame:
    """Compute per-pivot aggregates and join them back to each text."""
    texts = add_salt(texts, "digest")
    return join_salted_aggregates(
        texts, aggregate_salted(texts, ["pivot"], *map(expr, agg_exprs)), ["pivot"]
    )


def _find_tile_edges(tile: pa.Table, threshold: float) -> pa.Table:
    """Return enough edges to connect each text in the tile's row to the similar texts in its column that share a band."""
    pivot_similarity, in_column, digests = (
        tile[name].to_numpy() for name in ("similarity", "in_column", "digest")
    )
    bands = tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    data, offsets = get_bytes_and_offsets(tile["elements"])
    elements, weights = unpack_vector(data, get_bytes_and_offsets(tile["weights"])[0])
    offsets = offsets // elements.itemsize
    unique_elements, elements = np.unique(elements, return_inverse=True)
    total_weights = np.add.reduceat(weights, offsets[:-1], dtype=np.float64)
    elements, weights = (
        pa.LargeListArray.from_arrays(offsets, values) for values in (elements, weights)
    )

    # Texts that matched the pivot already belong to the same cluster.
    cluster_ids = np.where(pivot_similarity >= threshold, -1, np.arange(len(tile)))
    dense_weights = np.zeros(len(unique_elements), np.float32)
    edges = []
    for i in np.flatnonzero(tile["in_row"].to_numpy()):
        # Jaccard distance is a metric, so by the triangle inequality near duplicates are about equally far from the pivot.
        eligible = (
            in_column
            & (cluster_ids != cluster_ids[i])
            & (np.abs(pivot_similarity - pivot_similarity[i]) <= 1 - threshold)
        )
        candidates = np.flatnonzero(eligible)[(bands[eligible] == bands[i]).any(axis=1)]
        if not len(candidates):
            continue
        dense_weights[elements[i].values] = weights[i].values
        min_weights = np.minimum(
            dense_weights[elements.take(candidates).values.to_numpy()],
            weights.take(candidates).values.to_numpy(),
        )
        dense_weights[elements[i].values] = 0
        intersection = np.add.reduceat(
            min_weights,
            sizes_to_offsets(np.diff(offsets)[candidates])[:-1],
            dtype=np.float64,
        )
        matches = candidates[
            intersection
            >= threshold * (total_weights[i] + total_weights[candidates] - intersection)
        ]
        matched_clusters, first_indices = np.unique(
            cluster_ids[matches], return_index=True
        )
        edges += [
            {"pivot": digests[i], "digest": digests[j]} for j in matches[first_indices]
        ]
        cluster_ids[np.isin(cluster_ids, matched_clusters)] = cluster_ids[i]
    return pa.Table.from_pylist(edges, EDGE_SCHEMA)

"""Exact co-occurrence counts for item pairs that appear together in at least two baskets.

Enumerating every basket's pairs is quadratic in the size of the largest basket, and nearly all of those pairs
occur only once. Two items in two baskets form a four-cycle in the bipartite basket-item graph, and four-cycles
can be found using degree ordering (Chiba and Nishizeki, "Arboricity and subgraph listing algorithms",
1985): rank all nodes by degree, then enumerate the wedges (two-edge paths) from each node that visit only
lower-ranked nodes. A huge basket or a best-selling item is then always the origin of a wedge, never the
middle, so its neighbours are not paired with each other.

Among an item pair and the baskets containing both items, the highest-ranked node's wedges give the full count:

- If it is one of the items, each of those baskets contributes one wedge to the other item.
- If it is a basket, it reaches each of the other baskets through both items.

Wedges from lower-ranked nodes cover only some of the baskets, so the final count is the maximum across origins.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from marketmart.operators.joins import lookup_join
from marketmart.sources.scratch import materialize

# A basket outranks an item only if its degree is more than this multiple of the item's. Any ranking gives the
# same counts, but wedges that start from items are cheaper to process.
ITEM_WEIGHT = 16

# Approximate number of right-side rows per join key and salt bucket in a many-to-many join.
SALT_BUCKET_SIZE = 1024


def find_frequent_pairs(
    basket_items: DataFrame, item_weight: int = ITEM_WEIGHT
) -> DataFrame:
    """Return pairs ``item_a < item_b`` that share at least two baskets, with the count in ``baskets``.

    ``basket_items`` must have distinct, non-null (basket, item) rows. It is read twice, so it should be materialized.
    """
    edges = materialize(_rank_edges(basket_items.toDF("basket", "item"), item_weight))
    pair_counts = _count_pairs_from_items(edges).unionByName(
        _count_pairs_from_baskets(edges)
    )
    return pair_counts.groupBy("item_a", "item_b").agg(
        F.max("baskets").alias("baskets")
    )


def _rank_edges(edges: DataFrame, item_weight: int) -> DataFrame:
    """Prune degree-one nodes, which can't be in a four-cycle, and encode endpoints as structs that sort by rank."""
    for node_col in ("item", "basket"):
        degrees = (
            edges.groupBy(node_col)
            .agg(count("*").alias(f"{node_col}_links"))
            .filter(f"{node_col}_links > 1")
        )
        edges = lookup_join(edges, degrees, node_col)
    return edges.withColumns(
        {
            "basket": expr("struct(basket_links AS weight, 0 AS side, basket AS id)"),
            "item": expr(
                f"struct(item_links * {item_weight} AS weight, 1 AS side, item AS id)"
            ),
        }
    )


def _find_descending_wedges(
    edges: DataFrame, start_col: str, middle_col: str
) -> DataFrame:
    """Return the node ids of all wedges that start at a ``start_col`` node and visit only lower-ranked nodes."""
    hops = edges.withColumns(
        {"middle": col(f"{middle_col}.id"), "size": col(f"{middle_col}_links")}
    )
    is_descending = f"({start_col}.weight, {start_col}.side) > ({middle_col}.weight, {middle_col}.side)"
    first_hops = hops.filter(is_descending).selectExpr(
        "middle", "size", f"{start_col} AS origin"
    )
    second_hops = hops.selectExpr("middle", "size", f"{start_col} AS goal")
    wedges = _salted_join(first_hops, second_hops, ["middle"]).filter("origin > goal")
    return wedges.selectExpr("origin.id AS origin", "middle", "goal.id AS goal")


def _count_pairs_from_items(edges: DataFrame) -> DataFrame:
    wedges = _find_descending_wedges(edges, "item", "basket")
    pairs = wedges.selectExpr(
        "least(origin, goal) AS item_a", "greatest(origin, goal) AS item_b"
    )
    return (
        pairs.groupBy("item_a", "item_b")
        .agg(count("*").alias("baskets"))
        .filter("baskets > 1")
    )


def _count_pairs_from_baskets(edges: DataFrame) -> DataFrame:
    pairs = _find_pairs_in_overlaps(edges)
    return (
        pairs.groupBy("item_a", "item_b", "origin")
        .agg(expr("count(*) + 1 AS baskets"))
        .drop("origin")
    )


def _find_pairs_in_overlaps(edges: DataFrame) -> DataFrame:
    """Generate pairs from the items shared by two baskets. Every generated pair appears in the final result.

    Each item is tagged with its highest-ranked basket. Two items with the same tag are fully counted from that basket,
    so other origins skip them. Many similar baskets therefore emit a pair once per basket, not once per basket pair.
    """
    pair_key = ["origin", "goal"]
    wedges = _find_descending_wedges(edges, "basket", "item")
    overlaps = wedges.groupBy(*pair_key).count().filter("count > 1")
    tags = edges.groupBy(col("item.id").alias("middle")).agg(
        F.max("basket")["id"].alias("tag")
    )
    shared_items = materialize(
        lookup_join(lookup_join(wedges, overlaps, pair_key, "semi"), tags, "middle")
    )

    tag_groups = materialize(
        shared_items.groupBy(*pair_key, "tag").agg(count("*").alias("items"))
    )
    sizes = tag_groups.groupBy(*pair_key).agg(count("*").alias("size"))
    items = shared_items.withColumnsRenamed({"middle": "item", "tag": "own_tag"})
    with_groups = _salted_join(
        lookup_join(items, sizes, pair_key),
        lookup_join(tag_groups, sizes, pair_key),
        pair_key,
    )
    left = with_groups.filter("own_tag < tag OR own_tag = tag AND tag = origin")
    right = lookup_join(shared_items, tag_groups, [*pair_key, "tag"])
    pairs = _salted_join(
        *(side.withColumnRenamed("items", "size") for side in (left, right)),
        [*pair_key, "tag"],
    )
    return pairs.filter("own_tag < tag OR item < middle").selectExpr(
        "least(item, middle) AS item_a", "greatest(item, middle) AS item_b", "origin"
    )


def _salted_join(left: DataFrame, right: DataFrame, key: list[str]) -> DataFrame:
    """Run a salted many-to-many join. Both sides need a ``size`` column with the right side's row count per key.

    Spark sizes tasks by their input and can't tell that the output will be much larger. The partition count is
    therefore set explicitly, which stops Spark from coalescing the salted partitions.
    """
    num_buckets = f"int(ceil(size / {SALT_BUCKET_SIZE}))"
    replicated = left.withColumn(
        "piece", expr(f"explode(sequence(0, {num_buckets} - 1))")
    ).drop("size")
    salted = right.withColumn("piece", expr(f"pmod(hash(*), {num_buckets})")).drop(
        "size"
    )
    salted_key = [*key, "piece"]
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return replicated.repartition(num_partitions, *salted_key).join(
        salted.repartition(num_partitions, *salted_key), salted_key
    )

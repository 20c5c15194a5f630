"""Tests comparing the operators with brute-force results on multi-partition DataFrames."""

import itertools
import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import asc, desc

from marketmart.operators.components import connected_components
from marketmart.operators.cooccurrence import (
    _find_pairs_in_overlaps,
    _rank_edges,
    find_frequent_pairs,
)
from marketmart.operators.dedupe import keep_least_version
from marketmart.operators.joins import lookup_join
from marketmart.operators.keys import ForeignKey, audit_foreign_keys
from marketmart.operators.ordering import (
    add_running_total,
    find_nearest_rows,
    add_row_numbers,
)
from marketmart.operators.percentiles import exact_percentiles
from marketmart.operators.ranking import find_top_members, top_k, top_with_ties
from marketmart.sources.tables import DataFrameTables
from tests.support import LARGE_DATA_SETTINGS, make_df, collect_sorted, settings


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


def test_deduplication_keeps_same_row_regardless_of_input_order(spark):
    versions = [(1, None, 0), (1, "b", 1), (1, "a", None), (1, "a", 9), (2, None, None)]
    for rows in (versions, versions[::-1]):
        deduplicated = keep_least_version(
            make_df(spark, "key int, a string, b int", rows), ["key"]
        )
        assert collect_sorted(deduplicated) == [(1, "a", 9), (2, None, None)]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_plain_join(spark, how):
    df = make_df(
        spark, "key int, a string", [(1, "x"), (1, "y"), (2, "z"), (None, "n")]
    )
    lookup_df = make_df(
        spark, "key int, b string", [(1, "one"), (3, "three"), (None, "none")]
    )
    assert collect_sorted(lookup_join(df, lookup_df, "key", how)) == collect_sorted(
        df.join(lookup_df, "key", how)
    )


def test_audit_foreign_keys(spark):
    tables = {
        "child": make_df(
            spark, "reference int", [(1,), (1,), (7,), (7,), (8,), (None,)]
        ),
        "parent": make_df(spark, "key int", [(1,), (1,), (1,), (2,)]),
        "empty": make_df(spark, "key int", []),
    }
    foreign_keys = [
        ForeignKey("child", "reference", "parent", "key"),
        ForeignKey("empty", "key", "empty", "key"),
    ]
    assert collect_sorted(
        audit_foreign_keys(DataFrameTables(tables), foreign_keys)
    ) == [
        ("child", "parent", 6, 1, 3, 2, 1, 1),
        ("empty", "empty", 0, 0, 0, 0, 0, 0),
    ]


@pytest.mark.parametrize("size", [0, 1, 500])
def test_rows_are_numbered_without_gaps(spark, size):
    ids = [f"{number:x}" for number in random.Random(size).sample(range(10**6), size)]
    numbered = add_row_numbers(
        make_df(spark, "id string", [(row_id,) for row_id in ids]),
        ["id"],
        "key",
        start=5,
    )
    assert collect_sorted(numbered) == list(enumerate(sorted(ids), start=5))


def test_running_totals_accumulate_across_range_partitions(spark):
    rng = random.Random(2)
    rows = [(row_id, rng.randint(-5, 20)) for row_id in range(300)]
    ranked = sorted(rows, key=lambda row: (-row[1], row[0]))
    totals = list(itertools.accumulate(value for _, value in ranked))
    expected = [
        (*row, position + 1, totals[position], totals[-1])
        for position, row in enumerate(ranked)
    ]
    result = add_running_total(
        make_df(spark, "id int, value int", rows), [desc("value"), "id"], "value"
    )
    assert collect_sorted(result) == sorted(expected)


@pytest.mark.parametrize(
    "targets", [[], [50], [10, 20, 190], [-(2**63), 2**63 - 1], list(range(0, 200, 6))]
)
def test_finds_nearest_rows_across_range_partitions(spark, targets):
    probes = make_df(
        spark, "key bigint", [(key,) for key in [None, 7, *range(-3, 200)]]
    )
    result = find_nearest_rows(
        probes, make_df(spark, "key bigint", [(key,) for key in targets]), "key"
    )
    expected = [
        (key, min(targets, key=lambda t, key=key: (abs(t - key), t), default=None))
        for key in range(-3, 200)
    ]
    assert collect_sorted(result, "key", "nearest.key") == expected


def test_ranking_operators_handle_ties_and_nulls(spark):
    scores = [
        ("x", "a", 9),
        ("x", "b", 9),
        ("x", "c", 1),
        ("y", "d", 2),
        ("y", "e", None),
        ("z", "f", None),
    ]
    df = make_df(spark, "team string, name string, score int", scores)
    assert collect_sorted(top_with_ties(df, ["team"], "score", 1), "name") == [
        ("a",),
        ("b",),
        ("d",),
        ("f",),
    ]
    top_three = top_k(df, [desc("score"), asc("name")], 3)
    assert collect_sorted(top_three, "position", "name") == [
        (1, "a"),
        (2, "b"),
        (3, "d"),
    ]
    assert collect_sorted(
        find_top_members(df, ["team"], "name", "score"), "team", "leader.*"
    ) == [("x", None, 18), ("y", "d", 2)]


def test_percentiles_are_exact(spark):
    rng = random.Random(3)
    groups = {
        "single": [7],
        "even": list(range(10)),
        "dense": [rng.randint(4090, 4100) for _ in range(500)],
        "wide": [rng.randint(-(10**6), 10**6) for _ in range(501)],
    }
    counts = [
        (name, value, count)
        for name, values in groups.items()
        for value, count in Counter(values).items()
    ]
    histogram = make_df(spark, "name string, value bigint, n bigint", counts)
    percentiles = {"least": 0, "median": 50, "p90": 90, "greatest": 100}
    result = exact_percentiles(histogram, ["name"], "value", "n", percentiles)
    assert collect_sorted(result) == sorted(
        (
            name,
            *(
                sorted(values)[max(math.ceil(len(values) * p / 100), 1) - 1]
                for p in percentiles.values()
            ),
        )
        for name, values in groups.items()
    )


def test_connected_components_of_chain_star_and_cycle_graphs(spark):
    chain = random.Random(4).sample(range(100), 100)
    edges = [
        *itertools.pairwise(chain),
        *((250, leaf) for leaf in range(200, 250)),
        (300, 301),
        (301, 302),
        (302, 300),
    ]
    result = connected_components(make_df(spark, "a int, b int", [*edges, (400, 400)]))
    nodes = {node for edge in edges for node in edge}
    assert collect_sorted(result) == sorted(
        (node, node // 100 * 100) for node in nodes if node % 100
    )


@pytest.mark.parametrize("item_weight", [0, 1, 16])
def test_frequent_pairs_are_exact_for_any_item_weight(spark, item_weight):
    rng = random.Random(5)
    sizes = [1, 2, 3, 5] * 15 + [20, 60, 90, 100]
    baskets = [
        sorted({int(100 * rng.random() ** 2) for _ in range(size)}) for size in sizes
    ]
    pair_counts = Counter(
        pair for items in baskets for pair in itertools.combinations(items, 2)
    )
    edges = [(basket, item) for basket, items in enumerate(baskets) for item in items]
    basket_items = make_df(spark, "basket int, item int", edges)
    assert collect_sorted(find_frequent_pairs(basket_items, item_weight)) == sorted(
        (*pair, n) for pair, n in pair_counts.items() if n > 1
    )


def test_frequent_pairs_avoid_pair_explosion_on_large_basket(spark):
    """Enumerating the 20 billion item pairs in the large basket, or basket pairs sharing item 0, is infeasible."""
    items = spark.range(200_000)
    large_basket = items.selectExpr("-1L AS basket", "id AS item")
    two_item_baskets = items.filter("id > 0").selectExpr(
        "id AS basket", "explode(array(0L, id)) AS item"
    )
    pairs = find_frequent_pairs(large_basket.union(two_item_baskets))
    assert collect_sorted(pairs.groupBy("item_a", "baskets").count()) == [
        (0, 2, 199_999)
    ]


@pytest.mark.parametrize("baskets", [2, 40])
def test_similar_large_baskets_emit_each_pair_about_once_per_basket(spark, baskets):
    """Each basket omits a different one of the 200 items."""
    basket_items = (
        spark.range(baskets * 200)
        .selectExpr("id DIV 200 AS basket", "id % 200 AS item")
        .filter("item != basket")
    )
    pair_count = _find_pairs_in_overlaps(
        _rank_edges(basket_items, item_weight=0)
    ).count()
    assert pair_count == pytest.approx((baskets - 1) * math.comb(200, 2), rel=0.2)

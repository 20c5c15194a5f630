"""Compare two releases of the star schema to show how a load changes the published data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct

from marketmart.functions.ids import pack_id, unpack_id
from marketmart.functions.numbers import MONEY_TOTAL
from marketmart.gold.dimensions import ENTITY_TYPES
from marketmart.gold.fact import FACT_TABLE, FACT_TYPES
from marketmart.operators.joins import lookup_join, union_all
from marketmart.session import map_concurrently
from marketmart.sources.scratch import materialize
from marketmart.sources.tables import Tables

ITEM_KEY = ["order_id", "order_item_id"]

# Surrogate keys are not stable across releases, so compare natural keys instead.
_NATURAL_KEYS = {f"{entity}_key": f"{entity}_id" for entity in ENTITY_TYPES}
COMPARED_COLUMNS = sorted(
    _NATURAL_KEYS.get(name, name) for name in FACT_TYPES if name not in ITEM_KEY
)

# Shuffle each order's items in chunks of this size. Repeated values compress well within a chunk, and a skewed order
# is still distributed across all tasks.
_RUN_LENGTH = 16


def compare_releases(old: Tables, new: Tables) -> DataFrame:
    """Return one row per order item that differs between two stored Gold releases. Neither release is modified.

    ``change`` is added, removed or changed. For changed rows, ``changed_columns`` lists the columns that differ under
    null-safe comparison. ``revenue_change`` sums to the difference in total revenue.
    """
    releases = {"old": old, "new": new}
    spark = old.read(FACT_TABLE).sparkSession
    # Materialize the mappings so Spark knows their size and shuffles the facts only when many keys were remapped.
    mappings = map_concurrently(
        spark,
        lambda entity: materialize(_build_key_mapping(releases, entity)),
        ENTITY_TYPES,
    )
    old_items, new_items = (
        _normalize_item_keys(gold, side, mappings) for side, gold in releases.items()
    )
    # Match items with >= and <=: an equality would become part of the shuffle key and split up the chunks.
    join_condition = "old_order = new_order AND old_run = new_run AND old_item >= new_item AND old_item <= new_item"
    diff_exprs = ", ".join(
        f"if(old.{name} <=> new.{name}, NULL, '{name}')" for name in COMPARED_COLUMNS
    )
    return (
        old_items.join(new_items, expr(join_condition), "full")
        .filter("old IS DISTINCT FROM new")
        .withColumn(
            "change",
            expr(
                "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' END"
            ),
        )
        .withColumn("packed_order", coalesce("old_order", "new_order"))
        .withColumn("order_id", unpack_id("packed_order"))
        .selectExpr(
            "order_id",
            "coalesce(old_item, new_item) AS order_item_id",
            "coalesce(change, 'changed') AS change",
            f"if(change IS NULL, concat_ws(', ', {diff_exprs}), NULL) AS changed_columns",
            "old.order_date_key AS old_date_key",
            "new.order_date_key AS new_date_key",
            f"CAST(zeroifnull(new.price) - zeroifnull(old.price) AS {MONEY_TOTAL}) AS revenue_change",
        )
    )


def _build_key_mapping(releases: Mapping[str, Tables], entity: str) -> DataFrame:
    """Return the surrogate keys on each ``side`` that cannot be compared directly.

    ``common_key`` is the new release's surrogate key for the same natural key, or null if there is none.
    ``is_orphan`` marks fact keys that are missing from the same release's dimension.
    """
    key = f"{entity}_key"
    member_dfs = []
    orphan_dfs = []
    for side, gold in releases.items():
        dimension = gold.read(f"dim_{entity}", key, f"{entity}_id")
        side_col = lit(side).alias("side")
        member_dfs.append(
            dimension.select(key, pack_id(f"{entity}_id").alias("member"), side_col)
        )
        all_keys = (
            gold.read(FACT_TABLE)
            .selectExpr(key, "false AS is_known")
            .union(dimension.selectExpr(key, "true"))
        )
        key_status = all_keys.groupBy(key).agg(expr("bool_or(is_known) AS is_known"))
        orphan_dfs.append(key_status.filter("NOT is_known").select(key, side_col))
    common_key_expr = (
        f"min(if(side = 'new', {key}, NULL)) OVER (PARTITION BY member) AS common_key"
    )
    mapped_keys = union_all(member_dfs).selectExpr(
        "side", key, common_key_expr, "false AS is_orphan"
    )
    orphan_keys = union_all(orphan_dfs).selectExpr(
        "side", key, "NULL AS common_key", "true AS is_orphan"
    )
    return mapped_keys.filter(f"{key} IS DISTINCT FROM common_key").unionByName(
        orphan_keys
    )


def _normalize_item_keys(
    gold: Tables, side: str, mappings: Mapping[str, DataFrame]
) -> DataFrame:
    """Return a release's fact rows with surrogate keys remapped so they match exactly when the natural keys do."""
    items = gold.read(FACT_TABLE)
    for entity in ENTITY_TYPES:
        key = f"{entity}_key"
        items = (
            lookup_join(
                items,
                mappings[entity].filter(col("side") == side).drop("side"),
                key,
                "left",
            )
            .filter(f"{key} IS NOT NULL AND is_orphan IS NOT TRUE")
            .withColumn(
                f"{entity}_id", expr(f"if(is_orphan IS NULL, {key}, common_key)")
            )
            .drop(key, "common_key", "is_orphan")
        )
    chunk_expr = f"coalesce(try_cast(order_item_id AS bigint) DIV {_RUN_LENGTH}, xxhash64(order_item_id))"
    return items.select(
        pack_id("order_id").alias(f"{side}_order"),
        col("order_item_id").alias(f"{side}_item"),
        expr(chunk_expr).alias(f"{side}_run"),
        struct(*COMPARED_COLUMNS).alias(side),
    )

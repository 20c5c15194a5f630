"""Build and write the full star schema. ``plans.rebuild`` adds a quality gate, restart support and a publish step."""

from dataclasses import replace

from marketmart.gold.dimensions import DIMENSIONS, build_dimension
from marketmart.gold.fact import FACT_TABLE, ITEM_COLUMNS, fact_order_items
from marketmart.rules import Calendar
from marketmart.session import map_concurrently
from marketmart.silver.clean import Silver
from marketmart.sources.scratch import materialize
from marketmart.sources.tables import DataFrameTables, TableFolder, Tables


def build_gold(
    silver: Tables, gold: TableFolder, calendar: Calendar = Calendar()
) -> int:
    """Overwrite the five dimensions and the fact table in ``gold``, and return the Silver order item count.

    Silver does not need to be persisted. Its order items are counted concurrently with the dimension builds.
    """
    spark = gold.spark
    if isinstance(silver, Silver):
        silver = replace(silver, find_repeats_first=True)
    # Materialize geolocation, the only Silver table read by multiple dimensions.
    silver = DataFrameTables(
        {"geolocation": materialize(silver.read("geolocation"))}, silver
    )
    items = silver.read("order_items", *ITEM_COLUMNS)

    def process_table(name: str) -> int:
        if name in DIMENSIONS:
            return gold.overwrite(
                name, build_dimension(spark, silver, name, calendar)
            ).row_count
        return items.count()

    row_counts = map_concurrently(spark, process_table, ["order_items", *DIMENSIONS])
    gold.overwrite(
        FACT_TABLE,
        fact_order_items(
            DataFrameTables({"order_items": items}, silver), gold, calendar
        ),
    )
    return row_counts["order_items"]

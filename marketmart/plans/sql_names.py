"""Register SQL views for the warehouse tables.

Gold tables, ``order_lines`` and ``quality_report`` keep their own names. All other tables are registered as
``<layer>_<name>``. The views read the table folders directly, so repointing one to a new release copies no data.
"""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from marketmart.gold.fact import FACT_TABLE
from marketmart.sources.schemas import quoted
from marketmart.sources.tables import TableFolder

ORDER_LINES_VIEW = "order_lines"
# Surrogate and natural keys map one-to-one, so aggregate on the smaller surrogate keys before joining the dimensions.
ORDER_LINES_SQL = """
    SELECT order_id, product_id, seller_id, quantity, revenue, freight
    FROM (
        SELECT order_id, product_key, seller_key,
            count(*) AS quantity, sum(price) AS revenue, sum(freight_value) AS freight
        FROM ({fact})
        GROUP BY order_id, product_key, seller_key
    ) JOIN ({products}) USING (product_key) JOIN ({sellers}) USING (seller_key)
"""


def get_qualified_name(database: str, layer: str, table: str) -> str:
    """Return the quoted, database-qualified view name for a warehouse table."""
    view_name = (
        table
        if layer == "gold" or table.startswith(f"{layer}_")
        else f"{layer}_{table}"
    )
    return f"{quoted(database)}.{quoted(view_name)}"


def create_database(spark: SparkSession, database: str, path: str) -> None:
    """Create the database if it does not exist. It contains only views, so ``path`` stays empty."""
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION '{location}'")


def register_views(database: str, layer: str, folder: TableFolder) -> None:
    """Create or replace a layer's views over the completed tables in ``folder``, one at a time."""
    queries = {name: _build_select_sql(folder, name) for name in folder.records()}
    if layer == "gold":
        subqueries = {
            "fact": queries[FACT_TABLE],
            "products": queries["dim_product"],
            "sellers": queries["dim_seller"],
        }
        queries[ORDER_LINES_VIEW] = ORDER_LINES_SQL.format(**subqueries)
    for name, query in queries.items():
        folder.spark.sql(
            f"CREATE OR REPLACE VIEW {get_qualified_name(database, layer, name)} AS {query}"
        )


def _build_select_sql(folder: TableFolder, name: str) -> str:
    record = folder.record(name)
    if record.row_count:
        return f"SELECT * FROM {record.table_format}.{quoted(folder.path(name))}"
    # An empty table may have no data files to infer the schema from.
    fields = StructType.fromJson(record.schema).fields
    nulls = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        for field in fields
    )
    return f"SELECT {nulls} WHERE false"

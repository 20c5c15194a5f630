"""Referential integrity checks for foreign keys."""

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr, get, isnull, lit

from marketmart.functions.aggregates import sum_counts
from marketmart.operators.joins import union_all
from marketmart.sources.tables import Tables


class ForeignKey(NamedTuple):
    """A reference from ``column`` in table ``child`` to ``key`` in table ``parent``."""

    child: str
    column: str
    parent: str
    key: str


def audit_foreign_keys(
    tables: Tables, foreign_keys: Sequence[ForeignKey], value_type: str = "string"
) -> DataFrame:
    """Return one row per foreign key, with its ``child`` and ``parent`` tables and these counts:

    - ``child_rows`` and ``null_references``: all child rows, and those with a null foreign key;
    - ``orphan_rows`` and ``missing_keys``: child rows whose non-null value has no parent, and their distinct values;
    - ``childless_parents``: parent rows that no child references;
    - ``repeated_keys``: key values that occur in more than one parent row.

    Each table is read once. Values are cast to ``value_type`` and counted per side instead of joined, so
    hot values and duplicate keys can't cause a join fan-out.
    """
    stack_entries = defaultdict(list)
    for fk_index, (child, column, parent, key) in enumerate(foreign_keys):
        stack_entries[child].append(
            (column, f"{fk_index}, CAST({column} AS {value_type}), 1, 0")
        )
        stack_entries[parent].append(
            (key, f"{fk_index}, CAST({key} AS {value_type}), 0, 1")
        )

    def unpivot_keys(table: str) -> DataFrame:
        columns, row_exprs = zip(*stack_entries[table], strict=True)
        stack_expr = f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS (number, value, children, parents)"
        return tables.read(table, *dict.fromkeys(columns)).selectExpr(stack_expr)

    key_values = union_all(map(unpivot_keys, stack_entries))
    # Zero-count placeholders ensure that every foreign key gets an output row, even if both tables are empty.
    placeholders = key_values.sparkSession.range(
        0, len(foreign_keys), numPartitions=1
    ).selectExpr("int(id) AS number", "NULL AS value", "0 AS children", "0 AS parents")
    value_counts = (
        key_values.unionByName(placeholders)
        .groupBy("number", "value")
        .agg(expr("sum(children) AS children"), expr("sum(parents) AS parents"))
    )
    is_orphan = expr("value IS NOT NULL AND parents = 0")
    audit = value_counts.groupBy("number").agg(
        get(lit([fk.child for fk in foreign_keys]), "number").alias("child"),
        get(lit([fk.parent for fk in foreign_keys]), "number").alias("parent"),
        sum_counts("children").alias("child_rows"),
        sum_counts("children", isnull("value")).alias("null_references"),
        sum_counts("children", is_orphan).alias("orphan_rows"),
        count_if(is_orphan).alias("missing_keys"),
        sum_counts("parents", expr("value IS NULL OR children = 0")).alias(
            "childless_parents"
        ),
        expr("count_if(parents > 1) AS repeated_keys"),
    )
    return audit.drop("number")

import duckdb
import pytest

from marketmart.llm import queries
from tests.support import assert_same_table, run_reference_sql


@pytest.mark.parametrize(
    "query", [queries.url_verdicts, queries.line_quality, queries.exact_copies]
)
def test_query_matches_reference_sql(spark, corpus_dir, query):
    connection = duckdb.connect()
    for table in "documents", "pages":
        connection.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
    assert_same_table(
        query(spark, corpus_dir), run_reference_sql(connection, query.__name__)
    )

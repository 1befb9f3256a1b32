import duckdb
import pytest

from leafline.llm import equivalent_sql, queries
from tests.support import assert_same_table, sample_dir

CASES = {
    "pages": (queries.warc_round_trip, equivalent_sql.ARCHIVED_PAGES_SQL),
    "embeddings": (queries.embedding_duplicates, equivalent_sql.EMBEDDING_CLASSES_SQL),
    "documents": (queries.near_duplicates, equivalent_sql.NEAR_DUPLICATE_CLASSES_SQL),
}


@pytest.mark.parametrize("table", CASES)
def test_query_matches_equivalent_sql(spark, table):
    (query, sql), data_dir = CASES[table], sample_dir("sf0.01")
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(sql).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_table(query(spark, data_dir).toArrow(), expected)

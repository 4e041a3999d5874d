"""Check the corpus queries against brute-force reference SQL on the sample tables."""

import zlib

import duckdb
import pytest

from groundtime.llm import queries, statements
from tests.support import sort_rows, values

SQL_BY_QUERY = {
    queries.near_duplicate_documents: statements.NEAR_DUPLICATE_DOCUMENTS_SQL,
    queries.near_duplicate_vectors: statements.NEAR_DUPLICATE_VECTORS_SQL,
    queries.benchmark_leaks: statements.BENCHMARK_LEAKS_SQL,
    queries.class_model_scores: statements.UNIGRAM_SCORES_SQL,
    queries.archived_pages: statements.PAGE_RECORDS_SQL,
}


def allowing_rounding(value):
    return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value


@pytest.fixture
def tables(sample_dir):
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["varchar"], "bigint"
        )
        for name in ("documents", "embeddings", "benchmark", "pages"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        yield connection


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, sample_dir, tables, query):
    sql_result = tables.sql(SQL_BY_QUERY[query])
    expected = [
        tuple(map(allowing_rounding, row)) for row in sort_rows(sql_result.fetchall())
    ]
    assert expected
    assert values(query(spark, sample_dir), *sql_result.columns) == expected

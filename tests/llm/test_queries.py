"""The corpus queries against their SQL, and on tables without rows."""

from functools import partial

import pytest

from quakelight.errors import InputError
from quakelight.llm import queries, queries_sql
from quakelight.llm.tables import read_corpus_table
from tests.support.compare import assert_same_rows, connect_duckdb
from tests.support.rows import run_concurrently

REFERENCE_SQL = {
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.benchmark_contamination: queries_sql.BENCHMARK_CONTAMINATION,
}
QUERIES_WITHOUT_SQL = (
    queries.document_languages,
    queries.packed_pieces,
    queries.document_quality,
    queries.token_matrices,
    queries.archived_pages,
    queries.page_texts,
)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_result_matches_sql(spark, sample_corpus, query):
    expected = connect_duckdb(sample_corpus).sql(REFERENCE_SQL[query]).to_arrow_table()
    assert_same_rows(query(spark, sample_corpus).toArrow(), expected)


def test_nothing_in_gives_nothing_out(spark, sample_corpus, tmp_path):
    for name in ("documents", "pages", "labels", "benchmark"):
        read_corpus_table(spark, sample_corpus, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )

    def rows_of(query) -> list:
        return query(spark.newSession(), str(tmp_path)).collect()

    results = run_concurrently(
        {
            query.__name__: partial(rows_of, query)
            for query in (*REFERENCE_SQL, *QUERIES_WITHOUT_SQL)
        }
    )
    assert {name: rows.result() for name, rows in results.items()} == dict.fromkeys(
        results, []
    )


def test_a_missing_table_is_named(spark, tmp_path):
    with pytest.raises(InputError, match="input pages is missing"):
        queries.page_texts(spark, str(tmp_path))

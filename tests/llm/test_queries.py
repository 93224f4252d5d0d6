"""Test the corpus queries against their reference SQL and on empty tables."""

import duckdb
import pytest

from ledgerline.llm import queries, queries_sql
from ledgerline.sources.files import get_export_path
from tests.llm.support import TABLE_SCHEMAS, write_corpus
from tests.support import to_multiset, values


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.boilerplate_free_texts, queries_sql.BOILERPLATE_FREE_TEXTS),
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION),
    ],
    ids=["boilerplate", "contamination"],
)
def test_query_matches_reference_sql(spark, medium_export, query, statement):
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{get_export_path(medium_export, name)}'"
            )
        expected = connection.sql(statement)
        actual_df = query(spark, medium_export)
        assert actual_df.columns == expected.columns
        assert to_multiset(values(actual_df)) == to_multiset(expected.fetchall())


@pytest.mark.parametrize(
    "query",
    [
        queries.url_verdicts,
        queries.shuffled_shards,
        queries.quality_verdicts,
        queries.piece_round_trip,
        queries.near_duplicate_components,
        queries.boilerplate_free_texts,
        queries.language_predictions,
        queries.benchmark_contamination,
        queries.repeated_span_removal,
        queries.document_token_counts,
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []

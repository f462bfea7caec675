"""Tests for the corpus queries on the sample tables against reference SQL or direct computation."""

import zlib

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerloom.llm import queries, query_sql
from ledgerloom.llm.tables import read_table
from tests.llm.corpora import sorted_rows
from tests.llm.test_token_shards import read_tokenizer_definition


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicate_components, query_sql.NEAR_DUPLICATE_COMPONENTS),
        (queries.benchmark_contamination, query_sql.BENCHMARK_CONTAMINATION),
        (queries.nearest_vectors, query_sql.NEAREST_VECTORS),
        (queries.repeated_passages, query_sql.REPEATED_PASSAGES),
        (queries.archived_pages, query_sql.ARCHIVED_PAGES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "embeddings", "pages"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'")
    actual_df = query(spark, sample_dir)
    cursor = connection.execute(statement)
    assert actual_df.columns == [column[0] for column in cursor.description]
    assert sorted_rows(actual_df) == sorted_rows(cursor.fetchall())


def test_token_stream_matches_tokenizer_output(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").orderBy("doc_id").collect()
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(queries.CORPUS_TOKENIZER))
    expected, offset = [], 0
    for doc in docs:
        ids = np.array(
            [*tokenizer.encode(doc.text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc.doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert sorted_rows(queries.token_stream(spark, sample_dir)) == sorted_rows(expected)


def test_source_mix_preserves_total_word_count(spark, sample_dir):
    rows = queries.source_mix(spark, sample_dir).collect()
    assert all(row.taken in (0, row.size, 2 * row.size, 3 * row.size) for row in rows)
    total_words = sum(row.size for row in rows)
    assert sum(
        row.target * row.size / row.source_size for row in rows
    ) == pytest.approx(total_words)
    assert sum(row.taken for row in rows) == pytest.approx(total_words, rel=0.02)

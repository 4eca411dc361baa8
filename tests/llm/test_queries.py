"""Tests for corpus queries on empty tables and on tables where every column but the ID is null."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tickstrata.llm import queries

QUERIES = [
    queries.bit_packed_tokens,
    queries.embedding_duplicates,
    queries.language_predictions,
    queries.packed_pieces,
    queries.quality_ledger,
    queries.simhash_groups,
    queries.source_mix,
    queries.web_archive_round_trip,
]


@pytest.fixture(scope="module", params=[0, 2], ids=["no rows", "only ids"])
def bare_tables(request, tmp_path_factory):
    """Write the tables and return their directory and row count. All-null text columns use the null type."""
    data_dir = tmp_path_factory.mktemp("bare")
    ids = pa.array(range(request.param), pa.int64())
    nulls = pa.nulls(len(ids))
    null_vectors = pa.nulls(len(ids), pa.list_(pa.float32()))
    tables = {
        "documents": {"doc_id": ids, "text": nulls, "lang": nulls, "source": nulls},
        "embeddings": {"vec_id": ids, "embedding": null_vectors},
        "pages": {"page_id": ids, "url": nulls, "html": nulls},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir), len(ids)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_returns_one_result_per_input_row(spark, bare_tables, query):
    data_dir, row_count = bare_tables
    assert sorted(row[0] for row in query(spark, data_dir).collect()) == list(
        range(row_count)
    )

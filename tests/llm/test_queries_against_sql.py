import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ebbline.llm import queries, queries_sql
from tests.support import assert_tables_equal


def run_duckdb_sql(sql, data_dir, table_name):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
        return connection.sql(sql).to_arrow_table()


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS),
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES),
    ],
    ids=["near duplicates", "repeated passages"],
)
def test_document_queries_match_reference_sql(spark, sample, query, sql):
    assert_tables_equal(query(spark, sample), run_duckdb_sql(sql, sample, "documents"))


def test_embedding_groups_match_reference_sql_on_noisy_duplicates(
    spark, sample, tmp_path
):
    table = pq.read_table(f"{sample}/embeddings.parquet")
    vectors = np.tile(table["embedding"].to_pylist(), (3, 1))
    vectors += np.random.default_rng(0).normal(scale=0.02, size=vectors.shape)
    columns = [
        np.arange(len(vectors)),
        list(vectors.astype("f4")),
        np.tile(table["label"], 3),
    ]
    pq.write_table(
        pa.table(columns, table.column_names), tmp_path / "embeddings.parquet"
    )
    expected = run_duckdb_sql(queries_sql.EMBEDDING_GROUPS, tmp_path, "embeddings")
    assert min(expected["n_links"].to_pylist()) >= 2
    assert_tables_equal(queries.embedding_groups(spark, str(tmp_path)), expected)

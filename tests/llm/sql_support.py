"""Helper for running the package's SQL statements in DuckDB."""

import duckdb


def run_corpus_sql(statement, data_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()

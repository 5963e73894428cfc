"""Compare the corpus queries expressible in SQL against brute-force results from DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from crosstab_metrics.llm.queries import best_matches, duplicate_groups
from crosstab_metrics.sql import load_statement
from tests.helpers import assert_rows_equal


@pytest.mark.parametrize("query", [best_matches, duplicate_groups])
def test_matches_duckdb_on_sample_tables(spark, data_root, query):
    data_dir = f"{data_root}/sf0.01"
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.sql(load_statement(query.__name__)).to_arrow_table()
    actual = query(spark, data_dir).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(actual, expected)

from __future__ import annotations

import os

import pytest

from crosstab_metrics.cli import QUERIES
from crosstab_metrics.session import build_session
from crosstab_metrics.settings import (
    CHUNK_LINES,
    MAX_BROADCAST_BYTES,
    MAX_GROUP_ROWS,
    changed_settings,
)
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.helpers import make_line_rows

# Thresholds low enough that a few rows trigger the large-scale code paths, such as chunking and salting.
TINY_LIMITS = {
    MAX_GROUP_ROWS.key: 3,
    CHUNK_LINES.key: 12,
    MAX_BROADCAST_BYTES.key: 1,
    "spark.sql.adaptive.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    os.environ.setdefault("SPARK_SUBMIT_OPTS", "-XX:+UseParallelGC")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # DST skips midnight in this time zone, which exposes any time zone dependence in results.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the root directory of the sf0.001, sf0.01 and sf0.1 datasets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def tiny_limits(spark):
    with changed_settings(spark, TINY_LIMITS):
        yield


@pytest.fixture(params=[{}, TINY_LIMITS], ids=["usual_limits", "tiny_limits"])
def any_limits(request, spark):
    with changed_settings(spark, request.param):
        yield


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def query(spark, tmp_path):
    """Return a function that writes the given rows and CSV exports as tables and runs a named query."""

    def run_query(name: str, facts=(), corrections=(), exports=None, deliveries=()):
        rows_by_table = {
            "billing_facts": facts,
            "fact_corrections": corrections,
            "export_lines": make_line_rows(exports or {}),
            "edited_export_lines": make_line_rows(exports or {}),
            "export_files": deliveries,
        }
        return QUERIES[name](spark, write_tables(tmp_path, rows_by_table))

    return run_query

"""Helpers for building test inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crosstab_metrics.sources import tables
from crosstab_metrics.sources.store import Store

TABLE_SCHEMAS = {
    "export_files": tables.EXPORT_FILES_SCHEMA,
    "export_lines": tables.EXPORT_LINES_SCHEMA,
    "edited_export_lines": tables.EXPORT_LINES_SCHEMA,
    "billing_facts": tables.BILLING_FACTS_SCHEMA,
    "fact_corrections": tables.FACT_CORRECTIONS_SCHEMA,
}


def to_datetime(text: str | None) -> datetime | None:
    return text and datetime.fromisoformat(text)


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def make_line_rows(exports: Mapping[int, str]) -> list[tuple]:
    """Split CSV texts keyed by export ID into rows, in reverse order and with gaps in the line numbers."""
    rows = [
        (export_id, 2 * index + 5, line)
        for export_id, text in exports.items()
        for index, line in enumerate(text.split("\n"))
    ]
    return rows[::-1]


def make_lines_df(spark: SparkSession, exports: Mapping[int, str]) -> DataFrame:
    return make_df(spark, make_line_rows(exports), tables.EXPORT_LINES_SCHEMA)


def make_fact(
    value: float,
    date: str | None = "2016-01-01",
    segment: str | None = "Retail",
    period: str | None = "Monthly",
    type: str | None = "Market",
    subtype: str | None = "DE",
    source_id: int = 1,
    loaded_at: str = "2016-02-01",
) -> tuple:
    return (
        source_id,
        to_datetime(date),
        segment,
        period,
        type,
        subtype,
        float(value),
        to_datetime(loaded_at),
    )


def make_correction(
    correction_id: int, value: float | None, issued_at: str, **cell
) -> tuple:
    return correction_id, *make_fact(0, **cell)[:6], value, to_datetime(issued_at)


def make_facts_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, tables.BILLING_FACTS_SCHEMA)


def make_corrections_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, tables.FACT_CORRECTIONS_SCHEMA)


def make_deliveries_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(
        spark,
        [(*row[:3], to_datetime(row[3])) for row in rows],
        tables.EXPORT_FILES_SCHEMA,
    )


def collect_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def assert_rows_equal(actual, expected, tolerance: float = 1e-7) -> None:
    """Assert that rows match, ignoring order. Floats may differ by rounding error or ``tolerance``."""

    def sort_key(row: tuple) -> tuple:
        numeric_values = [
            float(f"{cell:.7g}") for cell in row if isinstance(cell, (int, float))
        ]
        return [
            str(cell) for cell in row if not isinstance(cell, (int, float))
        ], numeric_values

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, (int, float)):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance)
        return left == right

    actual = sorted(collect_rows(actual), key=sort_key)
    expected = sorted(collect_rows(expected), key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    num_compared = min(len(actual), len(expected))
    extra_rows = actual[num_compared:]
    missing_rows = expected[num_compared:]
    assert (
        not extra_rows and not missing_rows
    ), f"extra {extra_rows[:3]}, lost {missing_rows[:3]}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{Path(data_dir, name)}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that the schema and rows match DuckDB's result for ``sql``, and return the row count."""

    def get_column_types(table: pa.Table) -> list:
        return [(f.name, getattr(f.type, "value_type", f.type)) for f in table.schema]

    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert get_column_types(actual) == get_column_types(
        expected
    ), f"{get_column_types(actual)} != {get_column_types(expected)}"
    assert_rows_equal(actual, expected)
    return len(actual)


def evaluate(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    inputs: Iterable,
    input_type: str = "string",
) -> list:
    """Apply a column function to ``inputs`` and return the results in input order."""
    input_df = make_df(spark, enumerate(inputs), f"place int, input {input_type}")
    return [
        result
        for _, result in sorted(
            collect_rows(input_df.select("place", column_fn(input_df.input)))
        )
    ]


def write_files(directory: Path, contents: Mapping[str, str]) -> str:
    for name, text in contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(text.encode())
    return str(directory)


@contextmanager
def measured(spark: SparkSession) -> Iterator[dict[str, int]]:
    """Yield a dict that is populated on exit with metrics for the jobs run in the block.

    Reports input rows ``read``, rows ``shuffled``, bytes ``spilled`` and the ``most_tasks`` in any stage.
    """
    jvm_context = spark.sparkContext._jsc.sc()
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    metrics = {"read": 0, "shuffled": 0, "most_tasks": 0, "spilled": 0}
    yield metrics
    jvm_context.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, jvm_context.dagScheduler().nextStageId())
    # Beyond 1,000 stages, Spark evicts skipped stages (which did no work) and then the oldest ones.
    assert len(stage_ids) < 500
    for stage_id in filter(spark.sparkContext.statusTracker().getStageInfo, stage_ids):
        stage = jvm_context.statusStore().lastStageAttempt(stage_id)
        metrics["read"] += stage.inputRecords()
        metrics["shuffled"] += stage.shuffleWriteRecords()
        metrics["most_tasks"] = max(metrics["most_tasks"], stage.numCompleteTasks())
        metrics["spilled"] += stage.diskBytesSpilled()


@contextmanager
def sorts_spill_at(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily force sorts to spill after buffering ``rows`` rows, simulating memory pressure."""
    key = "spark.shuffle.spill.numElementsForceSpillThreshold"
    conf = spark.sparkContext._jsc.sc().env().conf()
    conf.set(key, str(rows))
    try:
        yield
    finally:
        conf.remove(key)


@contextmanager
def stop_before_commit() -> Iterator[None]:
    """Inject a failure after all files are written but before the commit, and expect the job to raise it."""
    error = RuntimeError("stopped by the test")
    with patch.object(Store, "commit", side_effect=error):
        with pytest.raises(Exception, match=str(error)):
            yield

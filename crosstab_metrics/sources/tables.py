"""Schemas and readers for the tables in a data directory, each stored as ``NAME.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_LABELS_SCHEMA = "segment string, period string, type string, subtype string"

EXPORT_FILES_SCHEMA = (
    "export_id bigint, source_id bigint, file_name string, received_at timestamp_ntz"
)
EXPORT_LINES_SCHEMA = "export_id bigint, line_no bigint, line string"
BILLING_FACTS_SCHEMA = f"source_id bigint, date timestamp_ntz, {_LABELS_SCHEMA}, value double, loaded_at timestamp_ntz"
FACT_CORRECTIONS_SCHEMA = (
    f"correction_id bigint, source_id bigint, date timestamp_ntz, {_LABELS_SCHEMA}, value double, "
    "issued_at timestamp_ntz"
)


def export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read export metadata: one row per export with its source, file name and time received."""
    return _read(spark, data_dir, "export_files", EXPORT_FILES_SCHEMA)


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw export text, one row per line."""
    return _read(spark, data_dir, "export_lines", EXPORT_LINES_SCHEMA)


def edited_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw text of manually edited exports, which may contain multiline records."""
    return _read(spark, data_dir, "edited_export_lines", EXPORT_LINES_SCHEMA)


def billing_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the master table, one row per billed amount."""
    return _read(spark, data_dir, "billing_facts", BILLING_FACTS_SCHEMA)


def fact_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read corrections to master table cells. A null or NaN value withdraws the cell."""
    return _read(spark, data_dir, "fact_corrections", FACT_CORRECTIONS_SCHEMA)


def _read(spark: SparkSession, data_dir: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")

"""Reading the engine's tables with their fixed schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quote_engine.schemas import CHANGES, CSV_LINES, MESSAGES, TICKS

#: Table name to schema for the tables a data folder holds.
TABLE_SCHEMAS: dict[str, StructType] = {
    "quote_ticks": TICKS,
    "tick_csv_lines": CSV_LINES,
    "pair_changes": CHANGES,
    "rate_messages": MESSAGES,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in ``data_dir`` (a Parquet file or folder)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads a table with its declared schema; column pruning and filters reach the scan."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quote_ticks")


def read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pair_changes")


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rate_messages")


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tick_csv_lines")


def scan_snapshot(
    spark: SparkSession, source: str, *, jdbc_url: str | None = None, properties: dict[str, str] | None = None
) -> DataFrame:
    """Every row of a change table: a database table through JDBC, a Parquet path, or a catalog table.

    With ``jdbc_url`` the table is read with Spark's JDBC source (untested
    here: no database driver is installed).
    """
    if jdbc_url:
        return spark.read.jdbc(jdbc_url, source, properties=properties or {})
    if "/" in source or ":" in source:
        return spark.read.schema(CHANGES).parquet(source)
    return spark.table(source)

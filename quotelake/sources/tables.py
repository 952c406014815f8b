"""Readers for the Parquet tables the pipelines exchange."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(tables_dir, name))


def table_columns(spark: SparkSession, path: str) -> list[str] | None:
    """The columns of the Parquet table at ``path``, or None if there is none."""
    try:
        return spark.read.parquet(path).columns
    except AnalysisException:
        return None


def stored_bars(spark: SparkSession, tables_dir: str) -> tuple[str, DataFrame | None]:
    """Where loads write the bars of a folder of tables, and the bars to begin that table with.

    A bar table without the column ``trade_day`` cannot be updated by day. It stays as it is, and its bars go into
    ``stock_bars_by_day`` beside it, which is used in its place from then on.
    """
    plain, by_day = table_path(tables_dir, "stock_bars"), table_path(tables_dir, "stock_bars_by_day")
    if table_columns(spark, by_day):
        return by_day, None
    columns = table_columns(spark, plain)
    return (by_day, spark.read.parquet(plain)) if columns and "trade_day" not in columns else (plain, None)


def bar_table_scan(spark: SparkSession, path: str, fmt: str = "parquet",
                   options: dict | None = None) -> DataFrame:
    """Read the stored daily bars from any Spark source (Parquet by default)."""
    reader = spark.read.format(fmt)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(path) if path else reader.load()

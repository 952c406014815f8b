"""Text files as ``(path, line_no, line)`` rows, the shape the CSV loaders take."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_line_files(spark: SparkSession, path: str, recursive: bool = True, keep_returns: bool = False) -> DataFrame:
    """Read every file under ``path`` as numbered lines (1-based), keyed by file path.

    A large file is read by many tasks, a block each. Lines are counted for each block, and the sums of
    the blocks before give exact numbers. Lines end with a line feed, which the last one may lack. A carriage return before it
    is dropped unless ``keep_returns`` is set.
    """
    raw = spark.read.option("recursiveFileLookup", recursive).option("lineSep", "\n").text(path)
    lines = raw.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("_block"),
                       F.monotonically_increasing_id().alias("_id"), "value")
    blocks = lines.groupBy("path", "_block").agg(F.count("*").alias("n"), F.min("_id").alias("first"))
    before = Window.partitionBy("path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    # The lines of a block are read in one go, so their ids follow each other.
    shift = blocks.select("path", "_block", (F.coalesce(F.sum("n").over(before), F.lit(0)) + 1 - F.col("first")).alias("_shift"))
    line = F.col("value") if keep_returns else F.regexp_replace("value", r"\r\z", "")
    return lines.join(shift, ["path", "_block"]).select("path", (F.col("_id") + F.col("_shift")).alias("line_no"), line.alias("line"))


def _read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.option("header", True).option("inferSchema", False).option("nanValue", "nan")
            .option("recursiveFileLookup", True).option("multiLine", False).option("mode", "PERMISSIVE")
            .csv(path))


def landing_csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read landed CSV files (a file or a folder) as typed bars, no schema inference."""
    from quotelake.operators.csv_lines import normalize_landing
    return normalize_landing(_read_csv_text(spark, path))


def backfill_csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read historical CSV files as typed bars, binding columns by each file's own header."""
    from quotelake.operators.csv_lines import parse_backfill_lines
    return parse_backfill_lines(read_line_files(spark, path)).select(
        "symbol", "trading_date", "high", "low", "open", "close", "volume")

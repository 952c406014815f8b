"""Report jobs over the stored bar table in a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators import reports as R
from quotelake.sources.tables import read_table, stored_bars

DEFAULT_DAY = "2024-05-15"


def _bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored bars, with those that files were loaded into."""
    path, seed = stored_bars(spark, tables_dir)
    return spark.read.parquet(path) if seed is None else seed


def daily_report(spark: SparkSession, tables_dir: str, day=DEFAULT_DAY, n: int = 10,
                 zone: str = "UTC", drop_undefined: bool = False) -> DataFrame:
    """Ten top gainers, losers and volume bars of one day (verb ``statistic``)."""
    return R.daily_report(_bars(spark, tables_dir), day, n, zone, drop_undefined)


def smallest_symbol(bars: DataFrame) -> str | None:
    """The smallest stored symbol text, the default ticker of a history."""
    return bars.agg(F.min("symbol")).first()[0]


def symbol_history(spark: SparkSession, tables_dir: str, ticker: str | None = None,
                   n: int = 10) -> DataFrame:
    """The ten most recent bars of one ticker (verb ``history``)."""
    bars = _bars(spark, tables_dir)
    if ticker is None:
        ticker = smallest_symbol(bars)
    return R.symbol_history(bars, ticker, n)


def daily_leaders_all_days(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The three leaderboards of every stored trading day."""
    return R.daily_leaders_all_days(read_table(spark, tables_dir, "stock_bars"), n)


def latest_bars_all_symbols(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The latest n bars of every symbol."""
    return R.latest_bars_all_symbols(read_table(spark, tables_dir, "stock_bars"), n)


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 10,
                 ordered: bool = False) -> DataFrame:
    """A quick look at the first rows of the stored bar table."""
    return R.preview_rows(read_table(spark, tables_dir, "stock_bars"), n, ordered)

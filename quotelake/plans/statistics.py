"""Statistical jobs over the stored bar table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators import stats
from quotelake.session import work_path
from quotelake.sinks.bar_table import write_predicted_prices
from quotelake.sources.tables import read_table


def _bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stock_bars")


def return_correlation(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """Pairwise correlation of daily returns among the n most traded symbols."""
    return stats.return_correlation(_bars(spark, tables_dir), n)


def market_beta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's beta, alpha and r-squared against the equal-weight market."""
    return stats.market_beta(_bars(spark, tables_dir))


def symbol_clusters(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """K-means clusters of symbols by return, volatility and traded volume."""
    return stats.symbol_clusters(_bars(spark, tables_dir), k)


def predict_next_bar(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Predict each symbol's next bar, write the predicted-price table, return the predictions.

    The held-out error report is written beside the table as ``<table>_report``.
    """
    preds, report = stats.predict_next_bar(_bars(spark, tables_dir))
    path = table_path or work_path(spark, "predicted_price")
    write_predicted_prices(spark, preds, path)
    report.write.mode("overwrite").parquet(path.rstrip("/") + "_report")
    return spark.read.parquet(path).select("symbol", "high", "low", "open", "close")

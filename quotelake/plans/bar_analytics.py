"""Analytics jobs over the stored daily-bar table in a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators import bar_quality, bar_series, market
from quotelake.session import stored, work_path
from quotelake.sinks.bar_table import create_bar_table
from quotelake.sources.symbols import symbol_universe
from quotelake.sources.tables import read_table


def _bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stock_bars")


def daily_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close-to-previous-close percent return of every stored bar."""
    return bar_series.daily_returns(_bars(spark, tables_dir))


def moving_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five- and twenty-bar simple moving averages of the close."""
    return bar_series.moving_averages(_bars(spark, tables_dir), 5, 20)


def rolling_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty-bar sample standard deviation of the daily return."""
    return bar_series.rolling_volatility(_bars(spark, tables_dir), 20)


def volume_spikes(spark: SparkSession, tables_dir: str, factor: float = 3.0,
                  window: int = 20) -> DataFrame:
    """Bars trading at least ``factor`` times the average volume of the previous bars."""
    return bar_series.volume_spikes(_bars(spark, tables_dir), factor, window)


def opening_gaps(spark: SparkSession, tables_dir: str, threshold: float = 3.0) -> DataFrame:
    """Bars that opened at least ``threshold`` percent away from the previous close."""
    return bar_series.opening_gaps(_bars(spark, tables_dir), threshold)


def limit_moves(spark: SparkSession, tables_dir: str, threshold: float = 6.5) -> DataFrame:
    """Bars whose close moved near the daily price limit against the previous close."""
    return bar_series.limit_moves(_bars(spark, tables_dir), threshold)


def up_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's longest run of closes above the previous close."""
    return bar_series.up_streaks(_bars(spark, tables_dir))


def max_drawdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's largest peak-to-trough fall of the close."""
    return bar_series.max_drawdown(_bars(spark, tables_dir))


def period_highs(spark: SparkSession, tables_dir: str, days: int = 365) -> DataFrame:
    """Bars whose close beats every close of the preceding year."""
    return bar_series.period_highs(_bars(spark, tables_dir), days)


def weekly_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One OHLCV bar per symbol and calendar week (Monday start)."""
    return bar_series.resample(_bars(spark, tables_dir), "week")


def monthly_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One OHLCV bar per symbol and calendar month."""
    return bar_series.resample(_bars(spark, tables_dir), "month")


def exponential_moving_average(spark: SparkSession, tables_dir: str, span: int = 10) -> DataFrame:
    """Exponential moving average of the close (ten bars by default)."""
    return bar_series.exponential_moving_average(_bars(spark, tables_dir), span)


def relative_strength_index(spark: SparkSession, tables_dir: str, period: int = 14) -> DataFrame:
    """Wilder's relative strength index of the close (fourteen bars by default)."""
    return bar_series.relative_strength_index(_bars(spark, tables_dir), period)


def market_breadth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: bars that rose, fell, stayed flat or are undefined."""
    return market.market_breadth(_bars(spark, tables_dir))


def market_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: bars, symbols, total volume and mean percent change."""
    return market.market_daily_summary(_bars(spark, tables_dir))


def symbol_lifespans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: first and last trading instants, rows and distinct days."""
    return market.symbol_lifespans(_bars(spark, tables_dir))


def period_leaders(spark: SparkSession, tables_dir: str, start: str = "2024-01-02",
                   end: str = "2024-05-31", n: int = 10) -> DataFrame:
    """The n best performers from first open to last close over a date range."""
    return market.period_leaders(_bars(spark, tables_dir), start, end, n)


def trading_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market days inside a symbol's listed span on which it has no bar."""
    return market.trading_gaps(_bars(spark, tables_dir))


def duplicate_day_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols whose one exchange-local day is stored under several instants."""
    return market.duplicate_day_bars(_bars(spark, tables_dir))


def approx_change_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of the daily change per day."""
    return market.approx_change_quantiles(_bars(spark, tables_dir))


def bar_quality_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored bar with its failed checks; passing and failing bars are also written to two tables."""
    root = work_path(spark, "bar-quality")
    return bar_quality.write_quality_split(_bars(spark, tables_dir), f"{root}/validated", f"{root}/quarantine")


def recrawl_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quote requests that would fill every gap of the stored bars."""
    return market.recrawl_plan(symbol_universe(read_table(spark, tables_dir, "symbol_lines")), _bars(spark, tables_dir))


def unify_bar_days(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """The stored bars with one bar for each symbol and exchange day.

    The repaired bars are written as a bar table at ``table``, and the stored rows that went to ``<table>-dropped``.
    """
    table, bars = table or work_path(spark, "unified-bars"), _bars(spark, tables_dir)
    kept = stored(market.one_bar_a_day(bars), "one-bar-a-day")
    create_bar_table(spark, table, kept)
    bars.join(kept.select("symbol", F.col("kept_from").alias("trading_date")), ["symbol", "trading_date"], "left_anti").write.parquet(f"{table}-dropped")
    return kept.drop("kept_from")


def momentum_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A monthly portfolio of the strongest symbols against the whole market."""
    return market.momentum_portfolio(_bars(spark, tables_dir))


def crossover_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A moving-average crossover on every stored symbol against buying and holding."""
    return bar_series.crossover_backtest(_bars(spark, tables_dir))


def weekly_breadth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar week: symbols whose weekly bar rose, fell, stayed flat or is undefined."""
    return market.weekly_breadth(bar_series.resample(_bars(spark, tables_dir), "week"))

"""Jobs over the tick and bar topics (dumped as tables in a folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators import ticks, topic_audit
from quotelake.session import work_path
from quotelake.sources.tables import read_table


def _ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tick_feed")


def bars_from_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily OHLCV bars per symbol built from the tick topic."""
    return ticks.bars_from_ticks(_ticks(spark, tables_dir))


def intraday_candles(spark: SparkSession, tables_dir: str, minutes: int = 5) -> DataFrame:
    """OHLCV candles per symbol on a grid of trade instants (five minutes by default)."""
    return ticks.intraday_candles(_ticks(spark, tables_dir), minutes)


def tick_vwap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume-weighted average trade price per symbol and trade day."""
    return ticks.tick_vwap(_ticks(spark, tables_dir))


def volume_at_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traded volume per price level per symbol and trade day, with its share."""
    return ticks.volume_at_price(_ticks(spark, tables_dir))


def late_tick_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late tick messages arrive after their trade, in delay bands per day."""
    return ticks.late_tick_report(_ticks(spark, tables_dir))


def price_outlier_ticks(spark: SparkSession, tables_dir: str, limit: float = 5.0) -> DataFrame:
    """Ticks priced more than ``limit`` percent from the symbol's daily median."""
    return ticks.price_outlier_ticks(_ticks(spark, tables_dir), limit)


def latest_tick_per_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest trade of each symbol on each trade day, typed."""
    return ticks.latest_tick_per_symbol(_ticks(spark, tables_dir))


def approx_active_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct trading symbols and exact usable ticks per day."""
    return ticks.approx_active_symbols(_ticks(spark, tables_dir))


def approx_top_traded(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The n symbols with the most usable ticks over the whole topic."""
    return ticks.top_traded(_ticks(spark, tables_dir), n)


def tick_message_defects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed tick messages counted per day and kind of defect, and written to a quarantine table."""
    topic_audit.quarantine_tick_defects(_ticks(spark, tables_dir), work_path(spark, "tick-defects"))
    return topic_audit.tick_message_defects(_ticks(spark, tables_dir))


def duplicate_message_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages delivered more than once with identical bytes, per topic."""
    return topic_audit.duplicate_message_audit(read_table(spark, tables_dir, "bar_feed"),
                                               _ticks(spark, tables_dir))


def stale_bar_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bar messages whose bar is older than the local day they were sent."""
    return topic_audit.stale_bar_report(read_table(spark, tables_dir, "bar_feed"))


def reconcile_feed_with_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line texts whose count on the bar topic differs from the landed files."""
    return topic_audit.reconcile_feed_with_landing(read_table(spark, tables_dir, "bar_feed"),
                                                   read_table(spark, tables_dir, "landed_csv"))


def reconcile_bars_with_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tick-built daily bars against the last end-of-day bar message."""
    return topic_audit.reconcile_bars_with_ticks(_ticks(spark, tables_dir),
                                                 read_table(spark, tables_dir, "bar_feed"))


def bar_feed_vs_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bar messages whose values differ from every quote reply that they may come from."""
    return topic_audit.bar_feed_vs_replies(read_table(spark, tables_dir, "bar_feed"), read_table(spark, tables_dir, "bar_replies"))


def session_volume_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks, volume and VWAP per trade day, symbol and trading session."""
    return ticks.session_volume_profile(_ticks(spark, tables_dir))


def session_silence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session minutes without a trade per trade day and symbol, and the longest silent run."""
    return ticks.session_silence(_ticks(spark, tables_dir))

"""Loading landed and historical CSV files into the stored bar table.

Each load parses its files, drops rejects (returned with a reason), picks one
winner per key and upserts the winners into the bar table; loading the same
files again leaves the table unchanged. The job functions taking only a
folder of tables work on a fresh copy of ``stock_bars`` under the session's
checkpoint folder and return the whole resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators import bar_history, csv_lines
from quotelake.operators.landing_archive import read_archive, write_compacted
from quotelake.operators.ticks import ORDER_KEY, bars_of_trades, first_copies, traded_by_clock, usable_ticks
from quotelake.operators.topic_audit import parsed_bar_messages
from quotelake.schemas import BAR_COLUMNS, LANDING_HEADER
from quotelake.session import stored, work_path
from quotelake.sinks.bar_table import BAR_KEY, read_bar_table, read_current_bars, update_current_bars, upsert_bars
from quotelake.sinks.external_store import BarStore
from quotelake.sinks.keyed_table import table_exists, winners_per_key
from quotelake.sources.line_files import read_line_files
from quotelake.sources.symbols import symbol_universe
from quotelake.sources.tables import read_table


def _load(spark: SparkSession, parsed: DataFrame, order: list[str], target: str | BarStore, seed: DataFrame | None) -> DataFrame:
    bars = csv_lines.accepted(parsed).select(*BAR_COLUMNS, *order)
    columns = [F.col(c) for c in order]
    if isinstance(target, BarStore):
        target.send(stored(winners_per_key(bars, BAR_KEY, columns).select(*BAR_COLUMNS), "bars-to-send"))
    else:
        upsert_bars(spark, bars, target, columns, seed)
    return csv_lines.rejected(parsed)


def load_landing_lines(spark: SparkSession, lines: DataFrame, target: str | BarStore,
                       seed: DataFrame | None = None) -> DataFrame:
    """Upsert landed CSV lines into the bar table at a path, or an external store; returns the rejected lines.

    ``seed`` holds the stored bars when the table does not exist yet. Each key is written once.
    """
    return _load(spark, csv_lines.parse_landing_lines(lines), csv_lines.LANDING_ORDER, target, seed)


def load_backfill_lines(spark: SparkSession, lines: DataFrame, target: str | BarStore,
                        seed: DataFrame | None = None) -> DataFrame:
    """Upsert historical CSV lines like :func:`load_landing_lines`."""
    return _load(spark, csv_lines.parse_backfill_lines(lines), csv_lines.BACKFILL_ORDER, target, seed)


def _target(spark: SparkSession, tables_dir: str, table_path: str | None):
    """The table to load into, and the stored bars to seed it with when it is new."""
    path = table_path or work_path(spark, "stock_bars")
    seed = None if table_exists(spark, path) else read_table(spark, tables_dir, "stock_bars")
    return path, seed


def load_landing(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Load ``landed_csv`` into (a copy of) the bar table and return the whole table.

    Rejected lines go to the folder ``<table>-rejects``, with their reasons.
    """
    path, seed = _target(spark, tables_dir, table_path)
    rejected = load_landing_lines(spark, read_table(spark, tables_dir, "landed_csv"), path, seed)
    rejected.write.mode("append").parquet(f"{path}-rejects")
    return read_bar_table(spark, path)


def load_backfill(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Load ``history_csv`` like :func:`load_landing`."""
    path, seed = _target(spark, tables_dir, table_path)
    rejected = load_backfill_lines(spark, read_table(spark, tables_dir, "history_csv"), path, seed)
    rejected.write.mode("append").parquet(f"{path}-rejects")
    return read_bar_table(spark, path)


def load_files(spark: SparkSession, kind: str, files: str, target: str | BarStore, seed: DataFrame | None = None) -> DataFrame:
    """Load a CSV file, or a folder with all below it, into a bar table or store; returns the rejected lines.

    ``kind`` is ``landing`` or ``backfill``. A path that does not exist is an
    error and leaves the table as it was.
    """
    load = {"landing": load_landing_lines, "backfill": load_backfill_lines}[kind]
    return load(spark, read_line_files(spark, files), target, seed)


def backfill_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bar keys the historical files give more than once with different values."""
    return csv_lines.backfill_conflicts(read_table(spark, tables_dir, "history_csv"))


def correction_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored bars the backfill and landing loads would change."""
    return csv_lines.correction_report(read_table(spark, tables_dir, "stock_bars"),
                                       read_table(spark, tables_dir, "landed_csv"),
                                       read_table(spark, tables_dir, "history_csv"))


def bar_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version that each daily bar has had, with the instants between which it held."""
    return bar_history.bar_versions(read_table(spark, tables_dir, "stock_bars"), read_table(spark, tables_dir, "landed_csv"))


def trace_lost_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every crawled bar followed through topic, landing archive and bar table, with the stage that lost it."""
    symbols, replies, feed, landed, bars = (read_table(spark, tables_dir, name) for name in (
        "symbol_lines", "bar_replies", "bar_feed", "landed_csv", "stock_bars"))
    return bar_history.trace_lost_bars(replies, symbol_universe(symbols), feed, landed, bars)


def provisional_bars(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Bring the current-bar table up to date from both topics and return it.

    Official bars come from the bar topic, over the stored bars when the table is new. Where a listed
    symbol has traded but has no official bar for the day, its ticks give a provisional one.
    """
    path = table_path or work_path(spark, "current-bars")
    sent = parsed_bar_messages(read_table(spark, tables_dir, "bar_feed")).where("symbol != ''")
    official = sent.withColumnRenamed("trading_ts", "trading_date").select(*BAR_COLUMNS, *ORDER_KEY)
    if not table_exists(spark, path):
        official = official.unionByName(read_table(spark, tables_dir, "stock_bars").select(*BAR_COLUMNS), allowMissingColumns=True)
    listed = symbol_universe(read_table(spark, tables_dir, "symbol_lines"))
    ticks = usable_ticks(read_table(spark, tables_dir, "tick_feed")).join(listed, "symbol", "left_semi")
    traded = bars_of_trades(first_copies(traded_by_clock(ticks)))
    midnight = F.timestamp_seconds(F.unix_date("trade_day").cast("bigint") * 86_400)
    update_current_bars(spark, winners_per_key(official, BAR_KEY, [F.col(c) for c in ORDER_KEY]),
                        traded.withColumn("trading_date", midnight), path)
    return read_current_bars(spark, path)


def landing_file_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: folder date, data lines, bytes, header check, repeats."""
    return csv_lines.landing_file_stats(read_table(spark, tables_dir, "landed_csv"), LANDING_HEADER)


def compact_landing(spark: SparkSession, tables_dir: str, archive: str | None = None) -> DataFrame:
    """Rewrite the landing archive as few large files in a new folder; returns its data lines."""
    archive = archive or work_path(spark, "compacted-landing")
    write_compacted(read_table(spark, tables_dir, "landed_csv"), archive)
    return read_archive(spark, archive)

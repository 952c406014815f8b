"""Market reports over the stored daily-bar table.

The reports are filter, sort and limit: a day's leaderboards (gainers,
losers, volume) and a symbol's latest bars, each with the day's percent
change against its own open. Top-k is ``orderBy().limit()`` for one day or
one symbol (a TakeOrderedAndProject), and ``row_number() <= n`` per group for
all days or all symbols at once, which Spark runs with a partial group limit
before the shuffle, so a hot day or symbol never sends more than n rows per
input partition across the network.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.columns import is_number, percent_change, utc_date
from quotelake.schemas import BAR_COLUMNS

BOARDS = ("gainers", "losers", "volume")


def with_change(bars: DataFrame) -> DataFrame:
    """Add ``change = (close - open) / open * 100`` against the same day's open."""
    return bars.withColumn("change", percent_change("close", "open"))


def parse_day(day) -> dt.date:
    """A date, or ISO ``YYYY-MM-DD`` text; malformed text raises ValueError."""
    if isinstance(day, dt.datetime):
        return day.date()
    if isinstance(day, dt.date):
        return day
    if not isinstance(day, str):
        raise ValueError(f"not a date: {day!r}")
    try:
        return dt.date.fromisoformat(day.strip())
    except ValueError as exc:
        raise ValueError(f"malformed date {day!r}; expected YYYY-MM-DD") from exc


def day_bounds(day, zone: str = "UTC") -> tuple[dt.datetime, dt.datetime]:
    """The UTC instants [start, end) of a calendar day in a time zone."""
    d = parse_day(day)
    tz = ZoneInfo(zone)
    start = dt.datetime.combine(d, dt.time(0), tzinfo=tz).astimezone(dt.timezone.utc)
    end = dt.datetime.combine(d + dt.timedelta(days=1), dt.time(0), tzinfo=tz).astimezone(dt.timezone.utc)
    return start, end


def filter_trading_day(bars: DataFrame, day, zone: str = "UTC") -> DataFrame:
    """Keep bars whose ``trading_date`` falls on ``day`` in ``zone``.

    Written as a timestamp range so the predicate reaches the Parquet scan
    and prunes row groups; a table partitioned by ``trade_day`` also gets
    its partitions pruned.
    """
    start, end = day_bounds(day, zone)
    cond = (F.col("trading_date") >= F.lit(start)) & (F.col("trading_date") < F.lit(end))
    if "trade_day" in bars.columns and zone == "UTC":
        cond = cond & (F.col("trade_day") == F.lit(parse_day(day)))
    return bars.filter(cond)


def filter_symbol(bars: DataFrame, ticker: str) -> DataFrame:
    """Keep one symbol: exact, case-sensitive, untrimmed."""
    return bars.filter(F.col("symbol") == F.lit(ticker))


def board_order(board: str) -> list[Column]:
    """Sort order of a leaderboard; ties break by symbol, then trading_date."""
    tie = [F.col("symbol").asc(), F.col("trading_date").asc()]
    if board == "gainers":
        return [F.col("change").desc_nulls_last()] + tie   # NaN sorts first
    if board == "losers":
        return [F.col("change").asc_nulls_first()] + tie   # NaN sorts last
    if board == "volume":
        return [F.col("volume").desc_nulls_last()] + tie
    raise ValueError(f"unknown board {board!r}")


def top_board(bars: DataFrame, board: str, n: int = 10, drop_undefined: bool = False) -> DataFrame:
    """The first n bars of one leaderboard, with ``board`` and ``rank``.

    By default a NULL or NaN change takes part (NaN sorts first among
    gainers, NULL first among losers); ``drop_undefined`` leaves such bars
    out of the gainers and losers.
    """
    ranked = with_change(bars) if "change" not in bars.columns else bars
    if drop_undefined and board in ("gainers", "losers"):
        ranked = ranked.filter(F.col("change").isNotNull() & ~F.isnan("change"))
    w = Window.orderBy(*board_order(board))
    top = ranked.orderBy(*board_order(board)).limit(n)
    return (top.withColumn("rank", F.row_number().over(w).cast("int"))
            .withColumn("board", F.lit(board)))


def top_gainers(bars: DataFrame, day, n: int = 10, zone: str = "UTC", drop_undefined: bool = False) -> DataFrame:
    return top_board(filter_trading_day(bars, day, zone), "gainers", n, drop_undefined)


def top_losers(bars: DataFrame, day, n: int = 10, zone: str = "UTC", drop_undefined: bool = False) -> DataFrame:
    return top_board(filter_trading_day(bars, day, zone), "losers", n, drop_undefined)


def top_volume(bars: DataFrame, day, n: int = 10, zone: str = "UTC") -> DataFrame:
    return top_board(filter_trading_day(bars, day, zone), "volume", n)


def daily_report(bars: DataFrame, day, n: int = 10, zone: str = "UTC",
                 drop_undefined: bool = False) -> DataFrame:
    """Top-n gainers, losers and volume of one day, as one DataFrame.

    The day's bars are read once and fanned out to the three boards; each
    task keeps its n best rows of a board before they are shuffled.
    """
    ranked = _boards(with_change(filter_trading_day(bars, day, zone).select(*BAR_COLUMNS)), [], n, drop_undefined)
    return ranked.select("board", "rank", *BAR_COLUMNS, "change")


def symbol_history(bars: DataFrame, ticker: str, n: int = 10) -> DataFrame:
    """The n most recent bars of one symbol, newest first (rank 1)."""
    one = with_change(filter_symbol(bars.select(*BAR_COLUMNS), ticker))
    order = [F.col("trading_date").desc()]
    top = one.orderBy(*order).limit(n)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank", *BAR_COLUMNS, "change"))


def _ranked_per_group(df: DataFrame, group: list[str], order: list[Column], n: int) -> DataFrame:
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n) \
             .withColumn("rank", F.col("rank").cast("int"))


def _board_sort_key(board: str) -> Column:
    """A (rank class, value) key that sorts ascending like ``board_order(board)``.

    Rank class 0 holds NaN for the descending boards and 2 holds it for the
    losers; NULL goes last on gainers and volume, first on losers.
    """
    value = F.col("volume") if board == "volume" else F.col("change")
    nan_class, null_class = (2, 0) if board == "losers" else (0, 2)
    cls = F.when(value.isNull(), null_class).when(F.isnan(value), nan_class).otherwise(1)
    num = value if board == "losers" else -value
    return F.struct(cls.alias("c"), F.when(cls == 1, num).alias("v"))


def daily_leaders_all_days(bars: DataFrame, n: int = 10) -> DataFrame:
    """The three top-n boards for every UTC trading day at once.

    The bars are read once and fanned out to the three boards, each with a
    sort key that orders like its board; one ``row_number() <= n`` over
    (trade_day, board) then runs with a partial group limit on the map side,
    so only n rows per day, board and input partition reach the shuffle.
    """
    base = with_change(bars.select("symbol", "trading_date", "open", "close", "volume")) \
        .withColumn("trade_day", utc_date("trading_date"))
    return _boards(base, ["trade_day"], n).select("trade_day", "board", "rank", "symbol", "trading_date", "open",
                                                  "close", "volume", "change")


def _boards(bars: DataFrame, group: list[str], n: int, drop_undefined: bool = False) -> DataFrame:
    """The n best bars of every group and board, with ``board`` and ``rank``."""
    fan = F.explode(F.array(*[F.struct(F.lit(b).alias("board"), _board_sort_key(b).alias("key"))
                              for b in BOARDS]))
    boards = bars.select("*", fan.alias("b")).select("*", "b.board", "b.key").drop("b")
    if drop_undefined:
        boards = boards.filter((F.col("board") == "volume") | is_number("change"))
    w = Window.partitionBy(*group, "board").orderBy(
        F.col("key.c"), F.col("key.v"), F.col("symbol"), F.col("trading_date"))
    ranked = boards.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def latest_bars_all_symbols(bars: DataFrame, n: int = 10) -> DataFrame:
    """The n most recent bars of every symbol, rank 1 the newest."""
    base = with_change(bars.select(*BAR_COLUMNS))
    out = _ranked_per_group(base, ["symbol"], [F.col("trading_date").desc()], n)
    return out.select("symbol", "rank", "trading_date", "high", "low", "open", "close",
                      "volume", "change")


def preview_rows(df: DataFrame, n: int = 10, ordered: bool = False,
                 key: tuple[str, ...] = ("symbol", "trading_date")) -> DataFrame:
    """The first n rows of a table for a quick look.

    Unordered, this is a plain limit (any n real rows, each once). Ordered,
    it is a top-n by the key, so the answer is repeatable.
    """
    if ordered:
        return df.orderBy(*[F.col(k).asc() for k in key]).limit(n)
    return df.limit(n)

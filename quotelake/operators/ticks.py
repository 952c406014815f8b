"""Analytics over the intraday tick topic.

A *usable* tick is a message whose bytes are valid UTF-8 and whose line has
a non-empty symbol (field 1, exact text), a ``HH:MM:SS`` time (field 10), a
positive price (field 2) and a non-negative volume (field 3). ``trade_day``
is the UTC date of the message timestamp; the trade instant is that day at
the trade time in exchange local time (UTC+7).

Re-sent messages are removed by grouping on ``(trade_day, value)`` and
keeping the first copy by ``(timestamp, partition, offset)``; the group key
is the message bytes, which spread evenly even when one symbol dominates.
Every per-symbol aggregate is combinable (min/max/sum/count and ``min_by``
/``max_by`` on a struct), so partial aggregation runs before each shuffle
and a hot symbol never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.columns import (
    MICROS_PER_DAY, TIME_OF_DAY_PATTERN, evaluate_once, is_number, local_time_instant, parse_decimal, utc_date)
from quotelake.functions.messages import decoded_text, is_valid_text
from quotelake.schemas import EXCHANGE_UTC_OFFSET_HOURS, TICK_FIELDS

ORDER_KEY = ["timestamp", "partition", "offset"]


def usable_ticks(feed: DataFrame, offset_hours: int = EXCHANGE_UTC_OFFSET_HOURS) -> DataFrame:
    """Parse and filter tick messages to usable trades (copies kept).

    The line is split once per message and each field parsed once; the
    filter then tests the parsed columns.
    """
    base = feed.select("value", "partition", "offset", "timestamp",
                       is_valid_text("value").alias("valid"),
                       F.split(decoded_text("value"), ",", -1).alias("parts"))
    parts = F.col("parts")
    parsed = evaluate_once(base, ["value", "partition", "offset", "timestamp", "valid"], [
        F.get(parts, 0).alias("symbol"),
        F.get(parts, 9).alias("time"),
        parse_decimal(F.get(parts, 1)).alias("price"),
        parse_decimal(F.get(parts, 2)).alias("volume")])
    usable = (F.col("valid") & (F.length("symbol") > 0)
              & F.coalesce(F.col("time").rlike(TIME_OF_DAY_PATTERN), F.lit(False))
              & is_number("price") & (F.col("price") > 0)
              & is_number("volume") & (F.col("volume") >= 0))
    out = parsed.filter(usable).drop("valid").withColumn("trade_day", utc_date("timestamp"))
    return out.withColumn("trade_ts", local_time_instant("trade_day", "time", offset_hours))


def first_copies(ticks: DataFrame) -> DataFrame:
    """Keep one row per ``(trade_day, value)``: the first copy by (timestamp, partition, offset).

    All parsed fields are functions of the bytes, so they ride along in the
    struct whose minimum is taken; the aggregate is partial before the shuffle.
    """
    rest = [c for c in ticks.columns if c not in ("trade_day", "value", *ORDER_KEY)]
    first = F.min(F.struct(*[F.col(c) for c in ORDER_KEY + rest])).alias("first")
    return ticks.groupBy("trade_day", "value").agg(first).select(
        "trade_day", "value", *[F.col(f"first.{c}").alias(c) for c in ORDER_KEY + rest])


def traded_by_clock(ticks: DataFrame, offset_hours: int = EXCHANGE_UTC_OFFSET_HOURS) -> DataFrame:
    """Usable ticks dated by the last instant, up to their message's, at which the exchange's clock showed their time.

    A tick that is sent after local midnight thus belongs to the day before, which ``trade_day`` then names in local time.
    """
    sent = F.unix_micros("timestamp") + F.lit(offset_hours * 3_600_000_000)
    clock = F.unix_micros(local_time_instant(F.lit("1970-01-01").cast("date"), "time", 0))
    day = F.floor((sent - clock) / F.lit(MICROS_PER_DAY)).cast("int")
    return (ticks.withColumn("trade_day", F.date_from_unix_date(day))
            .withColumn("trade_ts", local_time_instant("trade_day", "time", offset_hours)))


def bars_from_ticks(feed: DataFrame) -> DataFrame:
    """Daily OHLCV bars per (trade_day, symbol) from usable, de-duplicated ticks."""
    return bars_of_trades(first_copies(usable_ticks(feed)))


def bars_of_trades(ticks: DataFrame) -> DataFrame:
    """One OHLCV bar for each trade day and symbol of de-duplicated ticks."""
    key = F.struct("time", *ORDER_KEY)
    return ticks.groupBy("trade_day", "symbol").agg(
        F.min_by("price", key).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", key).alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("ticks"))


def intraday_candles(feed: DataFrame, minutes: int = 5) -> DataFrame:
    """OHLCV candles per symbol on a ``minutes`` grid of trade instants (UTC)."""
    ticks = first_copies(usable_ticks(feed))
    size = minutes * 60
    bucket = F.timestamp_seconds(F.floor(F.unix_seconds("trade_ts") / size) * size)
    key = F.struct("trade_ts", *ORDER_KEY)
    return ticks.withColumn("bucket_start", bucket).groupBy("symbol", "bucket_start").agg(
        F.min_by("price", key).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", key).alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("ticks"))


def tick_vwap(feed: DataFrame) -> DataFrame:
    """Volume-weighted average price per (trade_day, symbol); NULL when no volume traded."""
    ticks = first_copies(usable_ticks(feed))
    out = ticks.groupBy("trade_day", "symbol").agg(
        F.sum(F.col("price") * F.col("volume")).alias("notional"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("ticks"))
    return out.select("trade_day", "symbol", F.try_divide("notional", "volume").alias("vwap"),
                      "volume", "ticks")


def volume_at_price(feed: DataFrame) -> DataFrame:
    """Volume and trade count per price level, with the level's share of the day's volume.

    The share divides by a window over (trade_day, symbol) whose rows are
    price levels, so its size is bounded by the day's price range.
    """
    ticks = first_copies(usable_ticks(feed))
    levels = ticks.groupBy("trade_day", "symbol", "price").agg(
        F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("ticks"))
    day_total = F.sum("volume").over(Window.partitionBy("trade_day", "symbol"))
    return levels.withColumn("share", F.try_divide(F.col("volume"), day_total))


DELAY_BANDS = [(0, "early"), (60, "<1m"), (3_600, "1m-1h"), (86_400, "1h-1d")]


def late_tick_report(feed: DataFrame) -> DataFrame:
    """Ticks per (trade_day, delay band) and the largest delay, copies included."""
    ticks = usable_ticks(feed)
    delay = (F.unix_micros("timestamp") - F.unix_micros("trade_ts")) / F.lit(1e6)
    band = F.when(F.col("delay") < 0, "early")
    for limit, name in DELAY_BANDS[1:]:
        band = band.when(F.col("delay") < limit, name)
    band = band.otherwise(">=1d")
    return (ticks.withColumn("delay", delay).withColumn("band", band)
            .groupBy("trade_day", "band")
            .agg(F.count(F.lit(1)).alias("ticks"), F.max("delay").alias("max_delay_s")))


def daily_median_price(ticks: DataFrame) -> DataFrame:
    """Exact median price per (trade_day, symbol), without gathering a group's ticks.

    Ticks are first counted per price level (partial aggregation), then a
    running count over each symbol-day's levels locates the middle rank(s).
    A window partition holds price levels, not ticks.
    """
    levels = ticks.groupBy("trade_day", "symbol", "price").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("trade_day", "symbol").orderBy("price")
    whole = Window.partitionBy("trade_day", "symbol")
    levels = (levels.withColumn("cum", F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("total", F.sum("n").over(whole)))
    lo = F.floor((F.col("total") + 1) / 2)
    hi = F.floor(F.col("total") / 2) + 1

    def at_rank(rank):
        return F.max(F.when((F.col("cum") - F.col("n") < rank) & (rank <= F.col("cum")), F.col("price")))

    return levels.groupBy("trade_day", "symbol").agg(
        ((at_rank(lo) + at_rank(hi)) / 2).alias("median"))


def price_outlier_ticks(feed: DataFrame, limit: float = 5.0) -> DataFrame:
    """Ticks priced more than ``limit`` percent away from the symbol's median that day.

    The medians (one row per symbol-day) join back to the ticks; AQE
    broadcasts them when small and splits a skewed symbol otherwise.
    """
    ticks = first_copies(usable_ticks(feed))
    medians = daily_median_price(ticks)
    joined = ticks.join(medians, ["trade_day", "symbol"])
    dev = (F.col("price") / F.col("median") - 1) * 100
    return (joined.withColumn("deviation", dev).filter(F.abs("deviation") > limit)
            .select("partition", "offset", "trade_day", "symbol", "time", "price", "median", "deviation"))


def latest_tick_per_symbol(feed: DataFrame) -> DataFrame:
    """Newest trade per (trade_day, symbol): greatest time text, then (timestamp, partition, offset)."""
    from quotelake.functions.messages import typed_tick_columns
    base = feed.filter(is_valid_text("value")).select(
        "partition", "offset", "timestamp", F.split(decoded_text("value"), ",", -1).alias("parts"))
    parts = F.col("parts")
    rows = evaluate_once(base, ["partition", "offset", "timestamp"],
                         [F.get(parts, i).alias(name) for i, name in enumerate(TICK_FIELDS)])
    rows = rows.filter((F.length("symbol") > 0) & (F.length("time") > 0))
    rows = rows.select("symbol", "time", "partition", "offset", "timestamp", *typed_tick_columns())
    rows = rows.withColumn("trade_day", utc_date("timestamp"))
    measures = ["price", "volume", "cp", "rcp", "ba", "sa", "hl", "pcp"]
    win = F.max_by(F.struct("time", *measures, "timestamp"), F.struct("time", *ORDER_KEY)).alias("w")
    out = rows.groupBy("trade_day", "symbol").agg(win)
    return out.select("trade_day", "symbol", "w.time", *[f"w.{m}" for m in measures], "w.timestamp")


def approx_active_symbols(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per trade day: HyperLogLog estimate of distinct symbols, and exact usable ticks."""
    ticks = usable_ticks(feed)
    return ticks.groupBy("trade_day").agg(
        F.approx_count_distinct("symbol", rsd).cast("double").alias("symbols_est"),
        F.count(F.lit(1)).alias("ticks"))


def top_traded(feed: DataFrame, n: int = 10) -> DataFrame:
    """The n symbols with the most usable ticks over the whole topic.

    Counting per symbol is a combinable aggregate, so the count is exact and
    costs one small shuffle (one row per symbol per input partition), which
    is well inside the error any sketch would be allowed.
    """
    counts = usable_ticks(feed).groupBy("symbol").agg(F.count(F.lit(1)).cast("double").alias("est"))
    order = [F.col("est").desc(), F.col("symbol").asc()]
    top = counts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "symbol", "est")


# Exchange trading sessions in local time, without their last instant.
SESSIONS = [("morning", "09:00:00", "11:30:00"), ("afternoon", "13:00:00", "14:30:00")]


def session_volume_profile(feed: DataFrame) -> DataFrame:
    """Ticks, volume and VWAP per (trade_day, symbol, trading session) from usable ticks.

    A trade belongs to the morning or afternoon session by its local time
    (a trade at the closing instant does not), otherwise to 'outside'. Copies count once per trade
    day, as in the daily bars.
    """
    ticks = first_copies(usable_ticks(feed))
    session = None
    for name, start, end in SESSIONS:
        cond = (F.col("time") >= start) & (F.col("time") < end)
        session = F.when(cond, name) if session is None else session.when(cond, name)
    out = ticks.withColumn("session", session.otherwise("outside")).groupBy("trade_day", "symbol", "session").agg(
        F.count(F.lit(1)).alias("ticks"), F.sum("volume").alias("volume"),
        F.sum(F.col("price") * F.col("volume")).alias("notional"))
    return out.select("trade_day", "symbol", "session", "ticks", "volume",
                      F.try_divide("notional", "volume").alias("vwap"))


# Session minutes as slots: 09:00-11:29 are slots 0-149, 13:00-14:29 slots 150-239.
SESSION_SLOTS = [(9 * 60, 11 * 60 + 30), (13 * 60, 14 * 60 + 30)]


def session_slot(time_col) -> F.Column:
    """The session slot of a local HH:MM:SS trade time, NULL outside the sessions."""
    parts = F.split(time_col, ":")
    minute = F.get(parts, 0).cast("int") * 60 + F.get(parts, 1).cast("int")
    slot, base = None, 0
    for start, end in SESSION_SLOTS:
        cond = (minute >= start) & (minute < end)
        value = minute - F.lit(start) + F.lit(base)
        slot = F.when(cond, value) if slot is None else slot.when(cond, value)
        base += end - start
    return slot


def session_silence(feed: DataFrame) -> DataFrame:
    """Per trade day and symbol with usable ticks: session minutes with no trade, and the longest run.

    Active minutes are found with a distinct (partial before the shuffle);
    the longest silent run comes from the gaps between consecutive active
    slots, a window over at most one row per session minute.
    """
    total = sum(end - start for start, end in SESSION_SLOTS)
    slots = usable_ticks(feed).select("trade_day", "symbol", session_slot(F.col("time")).alias("slot")).distinct()
    # A NULL slot stands for trades outside the sessions; it comes first and makes no gap.
    w = Window.partitionBy("trade_day", "symbol").orderBy("slot")
    gaps = slots.withColumn("gap", F.col("slot") - F.coalesce(F.lag("slot").over(w), F.lit(-1)) - 1) \
        .withColumn("tail", F.when(F.lead("slot").over(w).isNull(), F.lit(total - 1) - F.col("slot")))
    per = gaps.groupBy("trade_day", "symbol").agg(
        F.count("slot").alias("active_minutes"),
        F.greatest(F.max("gap"), F.max("tail")).alias("longest_silence"))
    active_n = F.col("active_minutes").cast("int")
    return per.select("trade_day", "symbol", active_n.alias("active_minutes"),
                      (F.lit(total) - active_n).alias("silent_minutes"),
                      F.coalesce(F.col("longest_silence"), F.lit(total)).cast("int").alias("longest_silence"))

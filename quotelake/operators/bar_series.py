"""Per-symbol time-series analytics over stored daily bars.

Each operator is a window over ``partitionBy('symbol').orderBy('trading_date')``.
One symbol holds at most a couple of rows per trading day, so a window
partition is bounded by the trading calendar, not by the size of the table;
the table-wide work is a single shuffle by symbol, reused by every later
window and aggregate keyed by symbol.

The two recursive indicators (EMA and Wilder's RSI) have no closed form that
stays numerically safe over long histories, so they run as a grouped
``applyInPandas`` per symbol, again bounded by the calendar.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.functions.columns import is_number, number_or_null, percent_change, utc_date

MICROS_PER_DAY = 86_400_000_000


def by_symbol() -> Window:
    return Window.partitionBy("symbol").orderBy("trading_date")


def daily_returns(bars: DataFrame) -> DataFrame:
    """Close-to-previous-close percent return of every bar."""
    w = by_symbol()
    return (bars.select("symbol", "trading_date", "close")
            .withColumn("prev_close", F.lag("close").over(w))
            .withColumn("ret", percent_change("close", "prev_close")))


def moving_averages(bars: DataFrame, short: int = 5, long: int = 20) -> DataFrame:
    """Simple moving averages of the close over the last ``short`` and ``long`` rows.

    NULL closes are left out of a mean, a NaN close makes it NaN, and the
    average is NULL until the symbol has a full window of rows.
    """
    w = by_symbol()
    out = bars.select("symbol", "trading_date", "close")
    for size, name in ((short, f"sma_{short}"), (long, f"sma_{long}")):
        frame = w.rowsBetween(-(size - 1), 0)
        out = out.withColumn(name, F.when(F.count(F.lit(1)).over(frame) >= size,
                                          F.avg("close").over(frame)))
    return out


def rolling_volatility(bars: DataFrame, window: int = 20) -> DataFrame:
    """Sample standard deviation of the daily return over the last ``window`` rows."""
    frame = by_symbol().rowsBetween(-(window - 1), 0)
    rets = daily_returns(bars)
    return rets.select(
        "symbol", "trading_date", "ret",
        F.when((F.count(F.lit(1)).over(frame) >= window) & (F.count("ret").over(frame) >= 2),
               F.stddev_samp("ret").over(frame)).alias(f"vol_{window}"))


def volume_spikes(bars: DataFrame, factor: float = 3.0, window: int = 20) -> DataFrame:
    """Bars whose volume is at least ``factor`` times the mean of the previous ``window`` bars."""
    frame = by_symbol().rowsBetween(-window, -1)
    avg = F.when(F.count(F.lit(1)).over(frame) == window, F.avg(number_or_null("volume")).over(frame))
    out = bars.select("symbol", "trading_date", "volume").withColumn("avg_volume", avg)
    spike = is_number("volume") & (F.col("avg_volume") > 0) & \
        (F.col("volume") >= F.lit(factor) * F.col("avg_volume"))
    return (out.filter(spike)
            .withColumn("ratio", F.try_divide(F.col("volume"), F.col("avg_volume"))))


def _usable_nonzero(c: str):
    return is_number(c) & (F.col(c) != 0)


def opening_gaps(bars: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Bars that opened at least ``threshold`` percent away from the previous close."""
    w = by_symbol()
    out = (bars.select("symbol", "trading_date", "open", "close")
           .withColumn("prev_close", F.lag("close").over(w)))
    ok = _usable_nonzero("open") & _usable_nonzero("prev_close")
    out = out.withColumn("gap", F.when(ok, (F.col("open") - F.col("prev_close"))
                                       / F.col("prev_close") * 100))
    return (out.filter(F.abs("gap") >= threshold)
            .withColumn("direction", F.when(F.col("gap") > 0, "up").otherwise("down"))
            .select("symbol", "trading_date", "prev_close", "open", "gap", "direction"))


def limit_moves(bars: DataFrame, threshold: float = 6.5) -> DataFrame:
    """Bars whose close moved at least ``threshold`` percent against the previous close."""
    w = by_symbol()
    out = (bars.select("symbol", "trading_date", "close")
           .withColumn("prev_close", F.lag("close").over(w)))
    ok = _usable_nonzero("close") & _usable_nonzero("prev_close")
    out = out.withColumn("ret", F.when(ok, (F.col("close") - F.col("prev_close"))
                                       / F.col("prev_close") * 100))
    return (out.filter(F.abs("ret") >= threshold)
            .withColumn("direction", F.when(F.col("ret") > 0, "ceiling").otherwise("floor"))
            .select("symbol", "trading_date", "prev_close", "close", "ret", "direction"))


def up_streaks(bars: DataFrame) -> DataFrame:
    """Each symbol's longest run of bars closing above the previous close.

    Gaps and islands: a running count of non-up rows labels each run, runs
    are aggregated per (symbol, label), then per symbol. Both aggregates
    reuse the shuffle by symbol of the window.
    """
    w = by_symbol()
    prev = F.lag("close").over(w)
    rows = (bars.select("symbol", "trading_date", "close")
            .withColumn("up", is_number("close") & is_number(prev) & (F.col("close") > prev)))
    rows = rows.withColumn("run", F.sum(F.when(F.col("up"), 0).otherwise(1))
                           .over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = rows.groupBy("symbol", "run").agg(
        F.sum(F.col("up").cast("int")).alias("length"),
        F.max(F.when(F.col("up"), F.col("trading_date"))).alias("end"))
    best = runs.groupBy("symbol").agg(
        F.max("length").alias("longest"),
        F.max_by("end", F.struct(F.col("length"), -F.unix_micros("end"))).alias("end"))
    return best.select("symbol", F.col("longest").cast("int").alias("longest"),
                       F.when(F.col("longest") > 0, F.col("end")).alias("streak_end"))


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Each symbol's largest peak-to-trough fall of the close, in percent."""
    usable = bars.select("symbol", "trading_date", "close").filter(is_number("close") & (F.col("close") > 0))
    w = by_symbol()
    whole = Window.partitionBy("symbol")
    rows = (usable.withColumn("peak", F.max("close").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("dd", (F.col("peak") - F.col("close")) / F.col("peak") * 100))
    rows = rows.withColumn("max_dd", F.max("dd").over(whole))
    rows = rows.withColumn("trough", F.min(F.when(F.col("dd") == F.col("max_dd"), F.col("trading_date"))).over(whole))
    rows = rows.withColumn("trough_peak", F.max(F.when(F.col("trading_date") == F.col("trough"), F.col("peak"))).over(whole))
    rows = rows.withColumn("peak_at", F.min(F.when((F.col("close") == F.col("trough_peak"))
                                                   & (F.col("trading_date") <= F.col("trough")),
                                                   F.col("trading_date"))).over(whole))
    out = rows.groupBy("symbol").agg(F.max("max_dd").alias("max_drawdown"),
                                     F.max("peak_at").alias("peak_at"), F.max("trough").alias("trough"))
    has_fall = F.col("max_drawdown") > 0
    return out.select("symbol", "max_drawdown",
                      F.when(has_fall, F.col("peak_at")).alias("peak_date"),
                      F.when(has_fall, F.col("trough")).alias("trough_date"))


def period_highs(bars: DataFrame, days: int = 365) -> DataFrame:
    """Bars whose close beats every numeric close of the preceding ``days`` days."""
    w = (Window.partitionBy("symbol").orderBy(F.unix_micros("trading_date"))
         .rangeBetween(-days * MICROS_PER_DAY, -1))
    out = (bars.select("symbol", "trading_date", "close")
           .withColumn("prior_high", F.max(number_or_null("close")).over(w)))
    return out.filter(is_number("close") & F.col("prior_high").isNotNull()
                      & (F.col("close") > F.col("prior_high")))


def resample(bars: DataFrame, period: str) -> DataFrame:
    """One OHLCV bar per symbol and calendar week (Monday) or month.

    A plain grouped aggregate: partial aggregation runs before the shuffle,
    so a heavily traded symbol does not skew the reduce side.
    """
    day = utc_date("trading_date")
    if period == "week":
        start, name = F.date_sub(day, F.weekday(day)), "week_start"
    elif period == "month":
        start, name = F.trunc(day, "month"), "month_start"
    else:
        raise ValueError(f"unknown period {period!r}")
    return (bars.withColumn(name, start).groupBy("symbol", name).agg(
        F.min_by("open", F.when(is_number("open"), F.col("trading_date"))).alias("open"),
        F.max(number_or_null("high")).alias("high"),
        F.min(number_or_null("low")).alias("low"),
        F.max_by("close", F.when(is_number("close"), F.col("trading_date"))).alias("close"),
        F.sum(number_or_null("volume")).alias("volume"),
        F.count(F.lit(1)).cast("int").alias("days")))


EMA_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("trading_date", T.TimestampType()),
    T.StructField("close", T.DoubleType()), T.StructField("not_a_number", T.BooleanType()),
    T.StructField("ema", T.DoubleType())])


def _ema_group(alpha: float):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("trading_date", kind="stable")
        closes = pdf["close"].to_numpy(dtype="float64", na_value=np.nan)
        ema = pd.Series(closes).ewm(alpha=alpha, adjust=False, ignore_na=True).mean()
        return pd.DataFrame({"symbol": pdf["symbol"].to_numpy(), "trading_date": pdf["trading_date"].to_numpy(),
                             "close": closes, "not_a_number": pdf["not_a_number"].to_numpy(), "ema": ema.to_numpy()})
    return run


def exponential_moving_average(bars: DataFrame, span: int = 10) -> DataFrame:
    """EMA of the close with alpha = 2 / (span + 1); non-numeric closes carry the last value."""
    alpha = 2.0 / (span + 1)
    # pandas does not tell NaN from NULL, so a flag carries the difference.
    rows = bars.select("symbol", "trading_date", "close", F.coalesce(F.isnan("close"), F.lit(False)).alias("not_a_number"))
    out = rows.groupBy("symbol").applyInPandas(_ema_group(alpha), EMA_SCHEMA)
    out = out.withColumn("close", F.when(F.col("not_a_number"), F.lit(float("nan"))).otherwise(number_or_null("close")))
    return out.select("symbol", "trading_date", "close",
                      F.when(~F.isnan("ema"), F.col("ema")).alias(f"ema_{span}"))


RSI_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("trading_date", T.TimestampType()),
    T.StructField("close", T.DoubleType()), T.StructField("rsi", T.DoubleType())])


def _rsi_group(period: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("trading_date", kind="stable")
        closes = pdf["close"].to_numpy(dtype="float64")
        diffs = np.diff(closes)
        gains, losses = np.maximum(diffs, 0.0), np.maximum(-diffs, 0.0)
        n = len(diffs)
        rsis = []
        if n >= period:
            ag, al = gains[:period].mean(), losses[:period].mean()
            for k in range(period - 1, n):
                if k >= period:
                    ag = (ag * (period - 1) + gains[k]) / period
                    al = (al * (period - 1) + losses[k]) / period
                if al == 0:
                    rsis.append(100.0 if ag > 0 else 50.0)
                else:
                    rsis.append(100.0 - 100.0 / (1.0 + ag / al))
        keep = pdf.iloc[period:period + len(rsis)]
        return pd.DataFrame({"symbol": keep["symbol"].to_numpy(), "trading_date": keep["trading_date"].to_numpy(),
                             "close": keep["close"].to_numpy(), "rsi": np.asarray(rsis, dtype="float64")})
    return run


def relative_strength_index(bars: DataFrame, period: int = 14) -> DataFrame:
    """Wilder's RSI of the numeric closes, from the (period + 1)-th kept row on."""
    usable = bars.select("symbol", "trading_date", "close").filter(is_number("close"))
    out = usable.groupBy("symbol").applyInPandas(_rsi_group(period), RSI_SCHEMA)
    return out.withColumnRenamed("rsi", f"rsi_{period}")


def crossover_backtest(bars: DataFrame, short: int = 5, long: int = 20, margin: float = 1e-9) -> DataFrame:
    """Growth from holding a symbol while its short moving average is above the long one, and from holding it throughout.

    A step leads from one bar's close to the next and begins once the long average is full. Bars without a positive close are
    left out, and so are symbols without a step. Trades cost nothing.
    """
    w = by_symbol()
    usable = bars.select("symbol", "trading_date", "close").where(is_number("close") & (F.col("close") > 0) & (F.col("close") < float("inf")))
    fast, slow = (F.avg("close").over(w.rowsBetween(1 - n, 0)) for n in (short, long))
    steps = usable.select("symbol", "close", F.row_number().over(w).alias("n"), F.lead("close").over(w).alias("next"),
                          (fast > slow * (1 + margin)).alias("above"))
    steps = steps.where((F.col("n") >= long) & F.col("next").isNotNull())
    steps = steps.withColumn("entry", F.col("above") & ~F.lag("above", 1, False).over(Window.partitionBy("symbol").orderBy("n")))
    growth = F.col("next") / F.col("close")
    return steps.groupBy("symbol").agg(
        F.count("*").alias("steps"), F.count_if("above").alias("held"), F.count_if("entry").alias("entries"),
        F.product(F.when(F.col("above"), growth).otherwise(1.0)).alias("strategy_growth"),
        (F.max_by("next", "n") / F.min_by("close", "n")).alias("hold_growth"))

"""Market-wide aggregates over stored daily bars: per day and per symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.columns import is_number, number_or_null, offset_date, percent_change, utc_date
from quotelake.operators.reports import day_bounds
from quotelake.schemas import EXCHANGE_UTC_OFFSET_HOURS, VALUE_COLUMNS


def with_trade_day(bars: DataFrame) -> DataFrame:
    """Add ``trade_day``, the UTC date of ``trading_date``."""
    return bars.withColumn("trade_day", utc_date("trading_date"))


def market_breadth(bars: DataFrame) -> DataFrame:
    """Per UTC day: bars that rose, fell, stayed flat or are undefined against their open."""
    defined = is_number("open") & is_number("close")
    b = with_trade_day(bars.select("trading_date", "open", "close"))
    return b.groupBy("trade_day").agg(
        F.count_if(defined & (F.col("close") > F.col("open"))).alias("advancers"),
        F.count_if(defined & (F.col("close") < F.col("open"))).alias("decliners"),
        F.count_if(defined & (F.col("close") == F.col("open"))).alias("unchanged"),
        F.count_if(~defined).alias("undefined"),
        F.count(F.lit(1)).alias("total"))


def market_daily_summary(bars: DataFrame) -> DataFrame:
    """Per UTC day: bars, distinct symbols, total volume and mean percent change."""
    b = with_trade_day(bars.select("symbol", "trading_date", "open", "close", "volume"))
    b = b.withColumn("change", percent_change("close", "open"))
    return b.groupBy("trade_day").agg(
        F.count(F.lit(1)).alias("bars"),
        F.count_distinct("symbol").alias("symbols"),
        F.sum(number_or_null("volume")).alias("total_volume"),
        F.avg(number_or_null("change")).alias("avg_change"))


def symbol_lifespans(bars: DataFrame) -> DataFrame:
    """Per symbol: first and last trading instants, rows and distinct UTC days."""
    return bars.groupBy("symbol").agg(
        F.min("trading_date").alias("first_trading"),
        F.max("trading_date").alias("last_trading"),
        F.count(F.lit(1)).alias("bars"),
        F.count_distinct(utc_date("trading_date")).alias("days"))


def period_leaders(bars: DataFrame, start="2024-01-02", end="2024-05-31", n: int = 10) -> DataFrame:
    """Top-n symbols by percent move from first open to last close in [start, end] (UTC dates)."""
    lo, _ = day_bounds(start)
    _, hi = day_bounds(end)
    inside = bars.filter((F.col("trading_date") >= F.lit(lo)) & (F.col("trading_date") < F.lit(hi)))
    per = inside.groupBy("symbol").agg(
        F.min("trading_date").alias("first_date"),
        F.max("trading_date").alias("last_date"),
        F.min_by("open", "trading_date").alias("first_open"),
        F.max_by("close", "trading_date").alias("last_close"))
    per = per.withColumn("perf", percent_change("last_close", "first_open")).filter(is_number("perf"))
    order = [F.col("perf").desc(), F.col("symbol").asc()]
    top = per.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "symbol", "first_date", "last_date", "first_open", "last_close", "perf")


def trading_gaps(bars: DataFrame) -> DataFrame:
    """Market days inside a symbol's listed span on which it has no stored bar.

    A symbol's span is expanded to calendar days with ``sequence`` (bounded by
    the calendar), kept where the market traded (an equi-join with the
    distinct market days, which AQE broadcasts when small) and removed where
    the symbol has a bar (an anti-join on (symbol, day)).
    """
    days = bars.select("symbol", utc_date("trading_date").alias("day"))
    stored = days.distinct()
    market = days.select("day").distinct()
    spans = stored.groupBy("symbol").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = spans.select("symbol", F.explode(F.sequence("first", "last")).alias("day"))
    open_days = calendar.join(market, "day", "left_semi")
    missing = open_days.join(stored, ["symbol", "day"], "left_anti")
    return missing.select("symbol", F.col("day").alias("missing_day"))


def _values_equal_all(cols: list[str]):
    """Count of distinct value tuples; Spark groups NULL with NULL and NaN with NaN."""
    return F.count_distinct(F.struct(*[F.col(c) for c in cols]))


def duplicate_day_bars(bars: DataFrame, offset_hours: int = EXCHANGE_UTC_OFFSET_HOURS) -> DataFrame:
    """(symbol, exchange-local day) pairs stored under more than one row.

    Copies of one instant are pre-counted before the group by local day,
    so no group collects more than its distinct instants plus their counts.
    """
    b = bars.withColumn("local_day", offset_date("trading_date", offset_hours))
    per_instant = b.groupBy("symbol", "local_day", "trading_date", *VALUE_COLUMNS).agg(
        F.count(F.lit(1)).alias("n"))
    grouped = per_instant.groupBy("symbol", "local_day").agg(
        F.sum("n").alias("copies"),
        F.flatten(F.collect_list(F.array_repeat("trading_date", F.col("n").cast("int")))).alias("instants"),
        _values_equal_all(VALUE_COLUMNS).alias("variants"))
    return grouped.filter(F.col("copies") > 1).select(
        "symbol", "local_day", "copies", F.array_sort("instants").alias("instants"),
        (F.col("variants") == 1).alias("same_values"))


def approx_change_quantiles(bars: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of the daily percent change per UTC day.

    ``percentile_approx`` keeps a mergeable sketch per day (partial on the map
    side), with rank error at most n / accuracy; small days are exact.
    """
    b = with_trade_day(bars.select("trading_date", "open", "close"))
    b = b.withColumn("change", percent_change("close", "open")).filter(is_number("change"))
    q = F.percentile_approx("change", [0.1, 0.5, 0.9], accuracy)
    out = b.groupBy("trade_day").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("trade_day", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                      F.col("q")[2].alias("p90"))


def weekly_breadth(weekly: DataFrame) -> DataFrame:
    """Per calendar week: symbols whose weekly bar rose, fell, stayed flat or is undefined.

    Takes weekly bars (``bar_series.resample(bars, 'week')``): a week is
    undefined for a symbol when its weekly open or close is missing.
    """
    defined = F.col("open").isNotNull() & F.col("close").isNotNull()
    return weekly.groupBy("week_start").agg(
        F.count_if(defined & (F.col("close") > F.col("open"))).alias("advancers"),
        F.count_if(defined & (F.col("close") < F.col("open"))).alias("decliners"),
        F.count_if(defined & (F.col("close") == F.col("open"))).alias("unchanged"),
        F.count_if(~defined).alias("undefined"),
        F.count(F.lit(1)).alias("symbols"))


def recrawl_plan(universe: DataFrame, bars: DataFrame, offset_hours: int = EXCHANGE_UTC_OFFSET_HOURS) -> DataFrame:
    """One quote request for each symbol and unbroken run of market days on which it has no bar.

    Market days are numbered in order (the window over them holds one row for each day), so a run lies between the numbers of
    two neighbouring bars of a symbol, and no pair of symbol and missing day is made.
    """
    local = bars.select("symbol", offset_date("trading_date", offset_hours).alias("day")).distinct()
    days = local.select("day").distinct().withColumn("n", F.row_number().over(Window.orderBy("day")))
    symbols = universe.select("symbol").distinct()
    held = local.join(symbols, "symbol", "left_semi").join(days, "day").select("symbol", "n")
    # Every symbol is given a bar before the first market day and one after the last.
    ends = symbols.select("symbol", F.explode(F.array(F.lit(0), F.lit(days.count() + 1))).alias("n"))
    before = F.lag("n").over(Window.partitionBy("symbol").orderBy("n"))
    runs = held.unionByName(ends).withColumn("before", before).where("n - before > 1").select(
        "symbol", (F.col("before") + 1).alias("first"), (F.col("n") - 1).alias("last"))

    def dated(name: str) -> DataFrame:
        return days.select(F.col("n").alias(name), F.col("day").alias(f"{name}_day"))

    def midnight(day):
        return F.unix_date(day).cast("long") * 86_400 - offset_hours * 3_600

    return runs.join(dated("first"), "first").join(dated("last"), "last").select(
        "symbol", "first_day", "last_day", (F.col("last") - F.col("first") + 1).cast("long").alias("days"),
        midnight(F.date_sub("first_day", 1)).alias("range_from"), midnight(F.col("last_day")).alias("range_to"))


def one_bar_a_day(bars: DataFrame, offset_hours: int = EXCHANGE_UTC_OFFSET_HOURS) -> DataFrame:
    """One bar for each symbol and exchange day, dated midnight UTC of that day, with ``copies``, the rows stored for it.

    All values come from one stored row, that of midnight UTC or else the latest, whose instant is ``kept_from``.
    """
    day = offset_date("trading_date", offset_hours)
    midnight = F.timestamp_micros(F.unix_date("day").cast("long") * 86_400_000_000)
    rows = bars.select("symbol", "trading_date", *VALUE_COLUMNS, day.alias("day"))
    row = F.struct("trading_date", *VALUE_COLUMNS)
    kept = rows.groupBy("symbol", "day").agg(
        F.max_by(row, F.struct(F.col("trading_date") == midnight, "trading_date")).alias("row"), F.count("*").alias("copies"))
    return kept.select("symbol", midnight.alias("trading_date"), *[f"row.{name}" for name in ("high", "low", "open", "close", "volume")],
                       "copies", F.col("row.trading_date").alias("kept_from"))


def momentum_portfolio(bars: DataFrame, held: int = 10, months: int = 3, offset_hours: int = EXCHANGE_UTC_OFFSET_HOURS) -> DataFrame:
    """Monthly growth of the symbols that rose most over the months before, and of the whole market, with running totals.

    A symbol without a close in a month keeps its value, so delisted symbols stay in. Only the closing prices of months are
    compared, and the running totals go over one row for each month.
    """
    day = offset_date("trading_date", offset_hours)
    priced = bars.where(is_number("close") & (F.col("close") > 0) & (F.col("close") < float("inf")))
    closes = priced.groupBy("symbol", (F.year(day) * 12 + F.month(day)).alias("n")).agg(F.max_by("close", "trading_date").alias("close"))

    def earlier(by: int, name: str) -> DataFrame:
        return closes.select("symbol", (F.col("n") + by).alias("n"), F.col("close").alias(name))

    eligible = (earlier(1, "last").join(earlier(1 + months, "first"), ["symbol", "n"]).join(closes, ["symbol", "n"], "left")
                .join(closes.select("n").distinct(), "n", "left_semi")
                .select("n", "symbol", (F.col("last") / F.col("first")).alias("rise"), F.coalesce(F.col("close") / F.col("last"), F.lit(1.0)).alias("growth")))
    market = eligible.groupBy("n").agg(F.count("*").alias("eligible"), F.avg("growth").alias("market"))
    rank = F.row_number().over(Window.partitionBy("n").orderBy(F.desc("rise"), "symbol"))
    chosen = eligible.withColumn("rank", rank).where(F.col("rank") <= held).groupBy("n").agg(
        F.array_sort(F.collect_list("symbol")).alias("held"), F.avg("growth").alias("portfolio"))
    so_far = Window.orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    first_day = F.make_date(F.floor((F.col("n") - 1) / 12).cast("int"), ((F.col("n") - 1) % 12 + 1).cast("int"), F.lit(1))
    return market.join(chosen, "n").select(
        first_day.alias("month"), "eligible", "held", "portfolio", "market",
        F.product("portfolio").over(so_far).alias("portfolio_total"), F.product("market").over(so_far).alias("market_total"))

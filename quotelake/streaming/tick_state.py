"""Stateful tick streams: daily bars, running top movers, breakout alerts and an arrival monitor.

Bars count each distinct message of a trade day once, by its first copy in
(timestamp, partition, offset) order. Spark's state store remembers the first
copy of each message, and when a message was first seen and first used, so
each batch knows what is new in it. It adds one row for each symbol that it
touches to a log of changes; no earlier tick or bar is read or written again.
The merged log is the same however the stream is cut into batches, and
a batch that is repeated after a stop replaces its own rows.

State is kept in the executors' memory by default. For streams with many
messages a day, set ``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB provider.
A stream that runs for long should also be given ``forget_after``, such as ``"7 days"``: the state of
a day is then dropped once messages are that much newer, and older messages are ignored. Without it
every message counts, in whatever order the topic's files or partitions are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotelake.functions.columns import number_or_null, utc_date
from quotelake.operators.ticks import ORDER_KEY, usable_ticks
from quotelake.operators.topic_audit import tick_rate_per_minute
from quotelake.sinks.change_log import read_changes, write_changes
from quotelake.sinks.keyed_table import upsert, write_tasks

LATE_SECONDS = 2 * 3600

_ORDER = "timestamp: timestamp, partition: int, offset: bigint"
BAR_CHANGES = (
    f"trade_day date, symbol string, seen bigint, ticks bigint, volume double, high double, low double, "
    f"open struct<time: string, {_ORDER}, price: double>, time string, last array<struct<value: binary, {_ORDER}, price: double>>")


def _remembered(stream: DataFrame, forget_after: str | None) -> DataFrame:
    return stream.withWatermark("timestamp", forget_after) if forget_after else stream


def first_seen_ticks(stream: DataFrame, late_seconds: int | None, forget_after: str | None = None) -> DataFrame:
    """Each usable message that a batch brings, with its first copy so far.

    ``is_new`` tells messages that no earlier batch had. ``use`` is ``now`` for those that count from this batch on, ``before``
    for those that counted already and NULL for those that are late, which means that all copies were sent more than
    ``late_seconds`` after the trade.
    """
    ticks = usable_ticks(_remembered(stream, forget_after))
    delay = F.unix_micros("timestamp") - F.unix_micros("trade_ts")
    on_time = F.lit(True) if late_seconds is None else delay <= F.lit(late_seconds * 1_000_000)
    # The time of a batch is fixed when it is planned and stays the same when it is repeated.
    kept = ticks.withColumn("_batch", F.current_timestamp()).groupBy(F.window("timestamp", "1 day").alias("day"), "symbol", "time", "value").agg(
        F.min(F.struct(*ORDER_KEY, "price", "volume")).alias("first"), F.min("_batch").alias("seen"),
        F.min(F.when(on_time, F.col("_batch"))).alias("used"), F.max("_batch").alias("touched"))
    return kept.select(utc_date("day.start").alias("trade_day"), "symbol", "time", "value", "first.*",
                       (F.col("seen") == F.col("touched")).alias("is_new"),
                       F.when(F.col("used") == F.col("touched"), "now").when(F.col("used").isNotNull(), "before").alias("use"))


def bar_changes(ticks: DataFrame) -> DataFrame:
    """One row for each message of :func:`first_seen_ticks`, in the form in which changes of bars are merged."""
    counts, used = F.coalesce(F.col("use") == "now", F.lit(False)), F.col("use").isNotNull()
    return ticks.select(
        "trade_day", "symbol", F.col("is_new").cast("long").alias("seen"), counts.cast("long").alias("ticks"),
        F.when(counts, F.col("volume")).otherwise(0.0).alias("volume"), F.when(used, F.col("price")).alias("high"),
        F.when(used, F.col("price")).alias("low"), F.when(used, F.struct("time", *ORDER_KEY, "price")).alias("open"),
        F.when(used, F.col("time")).alias("time"), F.when(used, F.array(F.struct("value", *ORDER_KEY, "price"))).alias("last"))


def merge_bars(changes: DataFrame) -> DataFrame:
    """Changes of one (trade_day, symbol) as one.

    Of the trades only those of the last second are kept, as an earlier copy of one of them may still change which was last.
    """
    common = [F.sum("seen").alias("seen"), F.sum("ticks").alias("ticks"), F.sum("volume").alias("volume"),
              F.max("high").alias("high"), F.min("low").alias("low"), F.min("open").alias("open")]
    seconds = changes.groupBy("trade_day", "symbol", "time").agg(*common, F.array_distinct(F.flatten(F.collect_list("last"))).alias("last"))
    merged = seconds.groupBy("trade_day", "symbol").agg(*common, F.max("time").alias("time"), F.max_by("last", "time").alias("last"))
    return merged.select(*changes.columns)


def daily_bars(merged: DataFrame) -> DataFrame:
    """Merged changes as bars; symbols with late ticks alone have none."""
    copies = F.array_sort("last")
    first = F.filter("_last", lambda copy, i: (i == 0) | (F.get("_last", i - 1).value != copy.value))
    close = F.array_max(F.transform(first, lambda copy: F.struct(*[copy[name] for name in (*ORDER_KEY, "price")]))).price
    return merged.where("ticks > 0").withColumn("_last", copies).select(
        "trade_day", "symbol", F.col("open.price").alias("open"), "high", "low", close.alias("close"), "volume", "ticks")


def _start(rows: DataFrame, save, checkpoint: str, trigger: dict | None, mode: str = "update") -> StreamingQuery:
    writer = rows.writeStream.outputMode(mode).foreachBatch(save).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "0 seconds"})).start()


def streaming_daily_bars(stream: DataFrame, log: str, checkpoint: str, trigger: dict | None = None,
                         late_seconds: int | None = LATE_SECONDS, forget_after: str | None = None) -> StreamingQuery:
    """Daily bars kept up to date from the tick stream; ticks over two hours late are counted, not used."""
    def save(batch: DataFrame, batch_id: int) -> None:
        write_changes(merge_bars(bar_changes(batch)), log, batch_id, merge_bars)

    return _start(first_seen_ticks(stream, late_seconds, forget_after), save, checkpoint, trigger)


def read_daily_bars(spark: SparkSession, log: str) -> DataFrame:
    """The bars of :func:`streaming_daily_bars` as they stand."""
    return daily_bars(merge_bars(read_changes(spark, log, BAR_CHANGES)))


def read_late_counts(spark: SparkSession, log: str) -> DataFrame:
    """For each trade day, the distinct ticks that came too late for the bars."""
    return read_changes(spark, log, BAR_CHANGES).groupBy("trade_day").agg((F.sum("seen") - F.sum("ticks")).alias("late_ticks"))


def top_movers(bars: DataFrame, n: int = 10) -> DataFrame:
    """Per trade day, the n symbols with the largest first-to-last trade change."""
    moved = bars.withColumn("change", (F.col("close") - F.col("open")) / F.col("open") * 100)
    w = Window.partitionBy("trade_day").orderBy(F.col("change").desc(), F.col("symbol").asc())
    ranked = moved.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return ranked.select("trade_day", F.col("rank").cast("int"), "symbol", "open", "close", "change")


def streaming_top_movers(stream: DataFrame, log: str, board: str, checkpoint: str, trigger: dict | None = None,
                         forget_after: str | None = None) -> StreamingQuery:
    """Running top-ten gainers, published to ``board`` after every batch for the trade days that it touches."""
    spark = stream.sparkSession

    def save(batch: DataFrame, batch_id: int) -> None:
        write_changes(merge_bars(bar_changes(batch)), log, batch_id, merge_bars)
        days = [row.trade_day for row in batch.select("trade_day").distinct().collect()]
        changes = read_changes(spark, log, BAR_CHANGES).where(F.col("trade_day").isin(days))
        movers = top_movers(daily_bars(merge_bars(changes)))
        (movers.repartition(write_tasks(movers), "trade_day").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("trade_day").parquet(board))

    return _start(first_seen_ticks(stream, None, forget_after), save, checkpoint, trigger)


def closing_highs(bars: DataFrame) -> DataFrame:
    """(symbol, level): the highest stored close of every symbol that has one."""
    return bars.groupBy("symbol").agg(F.max(number_or_null("close")).alias("level")).where("level IS NOT NULL")


def breakouts(ticks: DataFrame, levels: DataFrame) -> DataFrame:
    """Usable ticks above their symbol's level, as candidates for its alert of the day."""
    above = F.try_divide(F.col("price"), F.col("level"))
    return ticks.join(levels, "symbol").where("price > level").select(
        F.window("timestamp", "1 day").alias("day"), "symbol",
        F.struct(*ORDER_KEY, "time", "price", "level", ((above - 1) * 100).alias("above")).alias("alert"))


ALERTS = (
    f"trade_day date, symbol string, alert struct<{_ORDER}, time: string, price: double, level: double, above: double>")


def first_alerts(alerts: DataFrame) -> DataFrame:
    """One alert for each (trade_day, symbol): that of the earliest message."""
    return alerts.groupBy("trade_day", "symbol").agg(F.min("alert").alias("alert"))


def live_breakout_alerts(stream: DataFrame, bars: DataFrame, log: str, checkpoint: str, trigger: dict | None = None,
                         forget_after: str | None = None) -> StreamingQuery:
    """Alert when a symbol trades above every close in its stored history, once for each symbol and trade day.

    The state store holds one row for each alert. A batch publishes
    those that it raises; only a message sent earlier than that of an alert replaces it. The stored bars are read beside each batch.
    """
    found = breakouts(usable_ticks(_remembered(stream, forget_after)), closing_highs(bars))
    alerts = found.groupBy("day", "symbol").agg(F.min("alert").alias("alert")).select(
        utc_date("day.start").alias("trade_day"), "symbol", "alert")

    def save(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, log, batch_id, first_alerts)

    return _start(alerts, save, checkpoint, trigger)


def read_alerts(spark: SparkSession, log: str) -> DataFrame:
    """The alerts of :func:`live_breakout_alerts` as they stand."""
    alerts = first_alerts(read_changes(spark, log, ALERTS))
    return alerts.select("trade_day", "symbol", *[f"alert.{name}" for name in ("time", "price", "level", "above")],
                         F.col("alert.timestamp").alias("alerted_at"))


def tick_rate_stream(stream: DataFrame, table: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Per-minute arrival counts, bytes and partitions; each update replaces the minute's row."""
    spark = stream.sparkSession
    rates = tick_rate_per_minute(stream)

    def save(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("day", F.to_date("minute"))
        upsert(spark, rows, table, ["minute"], "day", ["minute", "messages", "bytes", "partitions", "day"])

    return _start(rates, save, checkpoint, trigger)

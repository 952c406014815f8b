"""Audits of the message topics: defects, duplicates, lateness and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.columns import (
    DECIMAL_PATTERN, evaluate_once, is_number, iso_instant, offset_date, parse_decimal, utc_date)
from quotelake.functions.json_replies import get_ci, json_number, json_text
from quotelake.functions.messages import decoded_text, is_valid_text
from quotelake.operators.replies import first_record
from quotelake.operators.ticks import ORDER_KEY, bars_from_ticks
from quotelake.schemas import BAR_LINE_FIELDS, EXCHANGE_UTC_OFFSET_HOURS, TICK_FIELDS

FLAG_TEXTS = ["True", "False", "1", "0", "1.0", "0.0"]
NUMERIC_TICK_FIELDS = ["price", "volume", "cp", "rcp", "ba", "sa", "pcp"]


def classify_tick_defects(feed: DataFrame) -> DataFrame:
    """Add ``day`` and ``defect``: the first failed rule, or 'ok'."""
    base = feed.select("*", is_valid_text("value").alias("valid"), decoded_text("value").alias("text"))
    base = base.withColumn("parts", F.split("text", ",", -1))
    parts = F.col("parts")
    rows = evaluate_once(base, [*feed.columns, "valid", "text"],
                         [F.size(parts).alias("nfields")]
                         + [F.get(parts, i).alias(name) for i, name in enumerate(TICK_FIELDS)])
    blank = F.greatest(*[F.coalesce(F.col(f) == "", F.lit(False)) for f in TICK_FIELDS])
    bad_number = F.greatest(*[~F.coalesce(F.col(f).rlike(DECIMAL_PATTERN), F.lit(False))
                              for f in NUMERIC_TICK_FIELDS])
    defect = (F.when(~F.col("valid"), "not_utf8")
              .when(F.col("text") == "", "empty")
              .when(F.col("nfields") < 10, "short")
              .when(F.col("nfields") > 10, "long")
              .when(blank, "blank_field")
              .when(bad_number, "bad_number")
              .when(~F.col("hl").isin(FLAG_TEXTS), "bad_flag")
              .when(F.col("symbol").rlike(r"\s") | F.col("symbol").rlike("[a-z]"), "symbol_form")
              .otherwise("ok"))
    return rows.withColumn("day", utc_date("timestamp")).withColumn("defect", defect)


def tick_message_defects(feed: DataFrame) -> DataFrame:
    """Count of tick messages per (day, defect kind)."""
    return (classify_tick_defects(feed).groupBy("day", "defect")
            .agg(F.count(F.lit(1)).alias("messages")))


def quarantine_tick_defects(feed: DataFrame, quarantine_path: str) -> None:
    """Write every message with a defect other than 'ok' to a quarantine table."""
    bad = classify_tick_defects(feed).filter(F.col("defect") != "ok")
    (bad.select(*feed.columns, "day", "defect").write.mode("overwrite")
     .partitionBy("day").parquet(quarantine_path))


def duplicate_message_audit(*feeds: DataFrame) -> DataFrame:
    """Groups of messages with identical bytes per topic, with how far apart they arrived.

    Count, min and max combine on the map side, so a value sent a million
    times costs one partial row per input partition.
    """
    union = None
    for feed in feeds:
        part = feed.select("topic", "value", "timestamp").filter(F.col("value").isNotNull())
        union = part if union is None else union.unionByName(part)
    grouped = union.groupBy("topic", "value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"))
    return (grouped.filter(F.col("copies") > 1)
            .withColumn("spread_seconds",
                        (F.unix_micros("last_ts") - F.unix_micros("first_ts")) / F.lit(1e6)))


def parsed_bar_messages(feed: DataFrame) -> DataFrame:
    """Valid bar messages split into symbol, five doubles and a parsed instant."""
    base = feed.filter(is_valid_text("value")).select(
        "partition", "offset", "timestamp", F.split(decoded_text("value"), ",", -1).alias("parts"))
    parts = F.col("parts")
    rows = evaluate_once(base, ["partition", "offset", "timestamp"], [
        F.get(parts, 0).alias("symbol"),
        *[parse_decimal(F.get(parts, i)).alias(n) for i, n in enumerate(BAR_LINE_FIELDS[1:6], start=1)],
        iso_instant(F.get(parts, 6)).alias("trading_ts")])
    return rows.filter(F.col("trading_ts").isNotNull())


def stale_bar_report(feed: DataFrame, offset_hours: int = EXCHANGE_UTC_OFFSET_HOURS) -> DataFrame:
    """Bar messages whose bar's local day is before the local day they were sent."""
    rows = parsed_bar_messages(feed)
    rows = (rows.withColumn("trading_day", offset_date("trading_ts", offset_hours))
            .withColumn("send_day", offset_date("timestamp", offset_hours)))
    return (rows.filter(F.col("trading_day") < F.col("send_day"))
            .select("partition", "offset", "symbol", "trading_day", "send_day",
                    F.datediff("send_day", "trading_day").alias("lag_days")))


def reconcile_feed_with_landing(bar_feed: DataFrame, landed_lines: DataFrame) -> DataFrame:
    """Line texts whose count on the topic differs from their count in landed files."""
    feed = (bar_feed.filter(is_valid_text("value")).select(decoded_text("value").alias("line"))
            .groupBy("line").agg(F.count(F.lit(1)).alias("in_feed")))
    landed = (landed_lines.filter(F.col("line_no") != 1).groupBy("line")
              .agg(F.count(F.lit(1)).alias("in_landing")))
    both = feed.join(landed, "line", "full_outer").select(
        "line", F.coalesce("in_feed", F.lit(0)).alias("in_feed"),
        F.coalesce("in_landing", F.lit(0)).alias("in_landing"))
    return both.filter(F.col("in_feed") != F.col("in_landing"))


def reconcile_bars_with_ticks(tick_feed: DataFrame, bar_feed: DataFrame,
                              offset_hours: int = EXCHANGE_UTC_OFFSET_HOURS) -> DataFrame:
    """Daily bars built from ticks against the last end-of-day bar message per (day, symbol)."""
    ticks = bars_from_ticks(tick_feed).select(
        F.col("trade_day").alias("day"), "symbol",
        *[F.col(c).alias(f"tick_{c}") for c in ("high", "low", "close", "volume")])
    msgs = parsed_bar_messages(bar_feed).withColumn("day", offset_date("trading_ts", offset_hours))
    last = msgs.groupBy("day", "symbol").agg(
        F.max_by(F.struct("high", "low", "close", "volume"), F.struct(*ORDER_KEY)).alias("m"))
    feed = last.select("day", "symbol", *[F.col(f"m.{c}").alias(f"feed_{c}")
                                          for c in ("high", "low", "close", "volume")])
    joined = ticks.join(feed, ["day", "symbol"])
    same = None
    for c in ("high", "low", "close", "volume"):
        eq = is_number(f"tick_{c}") & is_number(f"feed_{c}") & (F.col(f"tick_{c}") == F.col(f"feed_{c}"))
        same = eq if same is None else same & eq
    return joined.select("day", "symbol", "tick_high", "feed_high", "tick_low", "feed_low",
                         "tick_close", "feed_close", "tick_volume", "feed_volume",
                         F.coalesce(same, F.lit(False)).alias("matches"))


def tick_rate_per_minute(feed: DataFrame) -> DataFrame:
    """Messages, bytes and distinct partitions per minute of message timestamp.

    Works on a batch or a streaming DataFrame; a set of partition numbers is
    bounded by the topic's partition count.
    """
    minute = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 60) * 60)
    return (feed.withColumn("minute", minute).groupBy("minute").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).cast("long").alias("bytes"),
        F.size(F.collect_set("partition")).cast("int").alias("partitions")))


_NUMBERS = ["open", "high", "low", "close", "volume"]


def bar_feed_vs_replies(feed: DataFrame, replies: DataFrame) -> DataFrame:
    """Bar messages that agree with no quote reply that they may come from.

    A message may come from any reply for its symbol whose first record has its trading date. Messages meet the distinct
    values of these replies in one join and the latest reply in another, so each meets one row, however many replies there are.
    """
    said = feed.where(is_valid_text("value")).select("partition", "offset", F.split(decoded_text("value"), ",", -1).alias("parts"))
    numbers = F.struct(*[parse_decimal(F.get("parts", F.lit(BAR_LINE_FIELDS.index(n)))).alias(n) for n in _NUMBERS])
    messages = said.select("partition", "offset", F.get("parts", F.lit(0)).alias("symbol"),
                           F.get("parts", F.lit(6)).alias("trading_date"), numbers.alias("sent"))
    found = first_record(replies).where("has_data").select(
        F.col("symbol").alias("_symbol"), F.coalesce(json_text(get_ci(F.col("rec"), "tradingDate")), F.lit("")).alias("_date"),
        F.struct(*[json_number(get_ci(F.col("rec"), n)).alias(n) for n in _NUMBERS]).alias("replied"), "request_id", "requested_at")
    source = (F.col("symbol") == F.col("_symbol")) & (F.coalesce("trading_date", F.lit("")) == F.col("_date"))
    right = found.select("_symbol", "_date", "replied").distinct()
    wrong = messages.join(right, source & F.col("sent").eqNullSafe(F.col("replied")), "left_anti")
    latest = found.groupBy("_symbol", "_date").agg(
        F.max_by(F.struct("request_id", "replied"), F.struct("requested_at", "request_id")).alias("latest"))
    differs = F.array_compact(F.array(*[F.when(~F.col(f"sent.{n}").eqNullSafe(F.col(f"latest.replied.{n}")), n) for n in _NUMBERS]))
    has_source = F.col("latest").isNotNull()
    return wrong.join(latest, source, "left").select(
        "partition", "offset", "symbol", "trading_date", F.when(has_source, "differs").otherwise("no_reply").alias("reason"),
        F.col("latest.request_id").alias("request_id"), F.when(has_source, differs).alias("changed"))

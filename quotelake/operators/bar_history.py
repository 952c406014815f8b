"""Where daily bars come from over time: their versions, and the stage that lost them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.columns import iso_instant
from quotelake.operators.csv_lines import LANDING_ORDER, VALUES, accepted, parse_landing_lines
from quotelake.operators.replies import crawl_daily_bars
from quotelake.operators.topic_audit import parsed_bar_messages
from quotelake.sinks.bar_table import BAR_KEY
from quotelake.sinks.keyed_table import winners_per_key

_SECONDS_PER_DAY = 86_400


def _changes(rows: DataFrame, group: list[str]) -> DataFrame:
    """Rows whose values differ from the row before in load order; the first row of a group stays."""
    before = F.lag("values").over(Window.partitionBy(*group).orderBy(*LANDING_ORDER))
    return rows.withColumn("_before", before).where(~F.col("values").eqNullSafe(F.col("_before"))).drop("_before")


def bar_versions(stored: DataFrame, landed_lines: DataFrame) -> DataFrame:
    """Every version that each bar has had, with the instants between which it held.

    A key's first version is its stored row, else its first landed line; each later line with other values starts the
    next. Lines are compared within the day that they landed first, so a bar that
    lands over and over brings few rows to the comparison of its whole history.
    """
    values = F.struct(*VALUES).alias("values")
    first = winners_per_key(stored.select(*BAR_KEY, *VALUES), BAR_KEY, []).select(
        *BAR_KEY, values, *[F.lit(None).cast(kind).alias(name) for name, kind in
                            zip(LANDING_ORDER, ["decimal(38,0)", "string", "bigint"])])
    landed = accepted(parse_landing_lines(landed_lines)).select(*BAR_KEY, values, *[
        F.col(name).cast("bigint") if name == "line_no" else F.col(name) for name in LANDING_ORDER])
    day = F.floor(F.col("file_epoch") / _SECONDS_PER_DAY)
    landed = _changes(landed.withColumn("landed_day", day), [*BAR_KEY, "landed_day"]).drop("landed_day")
    history = Window.partitionBy(*BAR_KEY).orderBy(*LANDING_ORDER)
    versions = _changes(first.unionByName(landed), BAR_KEY).withColumn(
        "valid_from", F.timestamp_seconds(F.col("file_epoch").cast("bigint")))
    return versions.select(
        *BAR_KEY, F.row_number().over(history).cast("bigint").alias("version"),
        *[F.col(f"values.{name}").alias(name) for name in ("high", "low", "open", "close", "volume")],
        "valid_from", F.lead("valid_from").over(history).alias("valid_to"))


def trace_lost_bars(replies: DataFrame, universe: DataFrame, feed: DataFrame, landed_lines: DataFrame,
                    stored: DataFrame) -> DataFrame:
    """Every crawled bar with its messages, landed lines and stored row, and the first stage that lost it.

    Each stage is counted for each bar before it is joined, so copies of one bar never meet one another.
    """
    crawled = (crawl_daily_bars(replies, universe, keep=("requested_at",))
               .select("symbol", iso_instant("trading_date").alias("trading_date"), "requested_at")
               .where("trading_date IS NOT NULL").groupBy(*BAR_KEY).agg(F.min("requested_at").alias("crawled_at")))
    sent = parsed_bar_messages(feed).groupBy("symbol", F.col("trading_ts").alias("trading_date")).agg(F.count("*").alias("sent"))
    landed = accepted(parse_landing_lines(landed_lines)).groupBy(*BAR_KEY).agg(F.count("*").alias("lines"))
    kept = stored.select(*BAR_KEY).distinct().withColumn("kept", F.lit(True))
    traced = crawled.join(sent, BAR_KEY, "left").join(landed, BAR_KEY, "left").join(kept, BAR_KEY, "left").select(
        *BAR_KEY, "crawled_at", F.coalesce("sent", F.lit(0)).alias("messages"), F.coalesce("lines", F.lit(0)).alias("landed"),
        F.coalesce("kept", F.lit(False)).alias("stored"))
    lost = F.when(F.col("stored"), None).when(F.col("messages") == 0, "topic").when(F.col("landed") == 0, "landing").otherwise("table")
    return traced.withColumn("lost_at", lost)

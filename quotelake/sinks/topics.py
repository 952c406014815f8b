"""Publishing encoded lines as unkeyed UTF-8 topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_messages(lines: DataFrame, topic: str, value_col: str = "value",
                timestamp_col: str | None = None) -> DataFrame:
    """Lines as topic rows: NULL key, UTF-8 value bytes, topic, one partition, send time and rising offsets."""
    ts = F.col(timestamp_col) if timestamp_col else F.current_timestamp()
    return lines.select(F.lit(None).cast("binary").alias("key"),
                        F.encode(F.col(value_col), "UTF-8").alias("value"),
                        F.lit(topic).alias("topic"), F.lit(0).alias("partition"),
                        F.monotonically_increasing_id().alias("offset"), ts.alias("timestamp"),
                        F.lit(0).alias("timestampType"))


def publish(messages: DataFrame, topic: str, fmt: str = "parquet", path: str | None = None,
            options: dict | None = None) -> None:
    """Send messages to a topic: Kafka's writer, or an append to a topic folder.

    Each task sends its own rows; no row passes through the driver. Offsets of
    a topic folder go on after the largest one that it holds.
    """
    if fmt == "kafka":
        writer = messages.select("key", "value").write.format("kafka").option("topic", topic)
        for key, value in (options or {}).items():
            writer = writer.option(key, value)
        writer.save()
        return
    spark = messages.sparkSession
    messages.limit(0).write.mode("ignore").format(fmt).save(path)
    sent = spark.read.format(fmt).schema(messages.schema).load(path).agg(F.max("offset")).first()[0]
    if sent is not None:
        messages = messages.withColumn("offset", F.col("offset") + F.lit(sent + 1))
    messages.write.mode("append").format(fmt).save(path)


def publish_bars(bar_messages: DataFrame, topic: str = "eod-bars", fmt: str = "parquet",
                 path: str | None = None, options: dict | None = None) -> None:
    """Send encoded bar lines (a ``value`` text column) as unkeyed messages."""
    publish(as_messages(bar_messages, topic), topic, fmt, path, options)


def publish_ticks(tick_messages: DataFrame, topic: str = "intraday-ticks", fmt: str = "parquet",
                  path: str | None = None, options: dict | None = None) -> None:
    """Send encoded tick lines (a ``value`` text column) as unkeyed messages."""
    publish(as_messages(tick_messages, topic), topic, fmt, path, options)

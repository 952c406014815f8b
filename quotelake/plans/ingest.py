"""The whole end-of-day chain: replies -> bar messages -> landed CSV -> bar table.

1. Crawl: the first bar record of every usable reply of a listed symbol
   becomes a bar message; failed replies are recorded, not fatal.
2. Publish: messages go to the bar topic, sent at the reply's request time.
3. Land: the landing stream archives the topic as dated CSV files.
4. Load: the landed lines are upserted into the bar table. Within the load
   the bar from the latest reply wins a key (then the greater request id);
   identical lines carry identical values, so each landed text takes the
   latest request that produced it.

Running the chain again on the same replies leaves the table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.columns import iso_instant, parse_decimal
from quotelake.operators import replies as R
from quotelake.sinks.keyed_table import table_exists
from quotelake.schemas import BAR_COLUMNS, BAR_LINE_FIELDS
from quotelake.session import stored, work_path
from quotelake.sinks.bar_table import read_bar_table, upsert_bars
from quotelake.sinks.topics import publish
from quotelake.sources.symbols import symbol_universe
from quotelake.sources.tables import read_table
from quotelake.sources.topics import topic_stream
from quotelake.streaming.documents import read_tick_store, upsert_tick_documents
from quotelake.streaming.landing import land_bar_stream, read_landed

BAR_TOPIC = "eod-bars"


def parse_bar_lines(lines: DataFrame, col: str = "line") -> DataFrame:
    """Bar lines as typed bars: symbol, trading_date (ISO instant) and five doubles."""
    parts = F.split(F.col(col), ",", -1)
    return lines.select(
        col, F.get(parts, 0).alias("symbol"),
        *[parse_decimal(F.get(parts, i)).alias(n) for i, n in enumerate(BAR_LINE_FIELDS[1:6], start=1)],
        iso_instant(F.get(parts, 6)).alias("trading_date"))


def end_of_day_chain(spark: SparkSession, symbol_lines: DataFrame, bar_replies: DataFrame,
                     table_path: str, work_dir: str, seed: DataFrame | None = None) -> DataFrame:
    """Run the chain into the bar table at ``table_path``; returns the rejected landed lines.

    ``seed`` holds the stored bars when the table does not exist yet.
    """
    universe = symbol_universe(symbol_lines)
    messages = R.crawl_daily_bars(bar_replies, universe, keep=("requested_at",)).persist()
    R.crawl_failures(bar_replies, universe).write.mode("overwrite").parquet(f"{work_dir}/fetch_failures")

    topic_dir = f"{work_dir}/topic"
    rows = messages.select(
            F.lit(None).cast("binary").alias("key"), F.encode("value", "UTF-8").alias("value"),
            F.lit(BAR_TOPIC).alias("topic"), F.lit(0).alias("partition"),
            F.col("request_id").alias("offset"), F.col("requested_at").alias("timestamp"),
            F.lit(0).alias("timestampType"))
    publish(rows, BAR_TOPIC, "parquet", topic_dir)

    landing_root = f"{work_dir}/landing"
    land_bar_stream(topic_stream(spark, topic_dir), landing_root, f"{work_dir}/checkpoints",
                    f"{work_dir}/quarantine", trigger={"availableNow": True}).awaitTermination()

    order = messages.groupBy(F.col("value").alias("line")).agg(
        F.max(F.struct("requested_at", "request_id")).alias("sent"))
    landed = parse_bar_lines(read_landed(spark, landing_root))
    ok = (F.length("symbol") > 0) & F.col("trading_date").isNotNull()
    rejects = landed.filter(~ok)
    bars = landed.filter(ok).join(order, "line", "left").select(*BAR_COLUMNS, "sent")
    upsert_bars(spark, bars, table_path, [F.col("sent")], seed)
    messages.unpersist()
    return rejects


def end_of_day_ingest(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Run the chain over the stored replies into (a copy of) the bar table; return the table."""
    path = table_path or work_path(spark, "stock_bars")
    seed = None if table_exists(spark, path) else read_table(spark, tables_dir, "stock_bars")
    work_dir = work_path(spark, "eod-run")
    rejects = end_of_day_chain(spark, read_table(spark, tables_dir, "symbol_lines"),
                               read_table(spark, tables_dir, "bar_replies"), path, work_dir, seed)
    rejects.write.parquet(f"{work_dir}/rejects")
    return read_bar_table(spark, path)


TICK_TOPIC = "intraday-ticks"


def intraday_chain(spark: SparkSession, symbol_lines: DataFrame, tick_replies: DataFrame, store: str, work_dir: str) -> DataFrame:
    """Publish the newest trade of every usable reply and keep the topic's ticks in the keyed store; returns that store.

    ``work_dir`` holds the topic, the failed symbols, the stream's checkpoint, the rejects and what is not UTF-8. A
    second run on the same folder publishes and records only what is new in the replies.
    """
    def new(rows: DataFrame, path: str, key: list[str]) -> DataFrame:
        return rows.join(spark.read.parquet(path), key, "left_anti").select(*rows.columns) if table_exists(spark, path) else rows

    universe, topic = symbol_universe(symbol_lines), f"{work_dir}/topic"
    failures = R.crawl_failures(tick_replies, universe)
    stored(new(failures, f"{work_dir}/fetch_failures", ["request_id"]), "new-failures").write.mode("append").parquet(f"{work_dir}/fetch_failures")
    ticks = R.crawl_intraday_ticks(tick_replies, universe, keep=("requested_at",))
    # Offsets follow the request ids, which decide between replies of one moment.
    messages = ticks.select(
        F.lit(None).cast("binary").alias("key"), F.encode("value", "UTF-8").alias("value"), F.lit(TICK_TOPIC).alias("topic"),
        F.lit(0).alias("partition"), F.col("request_id").alias("offset"), F.col("requested_at").alias("timestamp"), F.lit(0).alias("timestampType"))
    publish(stored(new(messages, topic, ["timestamp", "value"]), "new-messages"), TICK_TOPIC, "parquet", topic)
    upsert_tick_documents(topic_stream(spark, topic), store, f"{work_dir}/rejects", f"{work_dir}/quarantine",
                          f"{work_dir}/checkpoint", {"availableNow": True}).awaitTermination()
    return read_tick_store(spark, store)


def intraday_ingest(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The keyed tick store after a run over the stored replies."""
    work_dir = work_dir or work_path(spark, "intraday-run")
    return intraday_chain(spark, read_table(spark, tables_dir, "symbol_lines"), read_table(spark, tables_dir, "tick_replies"),
                          f"{work_dir}/store", work_dir)

"""The landing zone: archive the bar topic as dated CSV files, and load them continuously.

``land_bar_stream`` writes each micro-batch into folders of its own below those of the
day, and commits its offsets only afterwards. A batch that is repeated after a
stop replaces its own files, so no message is lost or landed twice. Each data line is
the message text unchanged, below the landing header that begins every file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotelake.functions.columns import utc_date
from quotelake.functions.messages import decoded_text, is_valid_text
from quotelake.operators import csv_lines
from quotelake.schemas import BAR_COLUMNS, LANDING_HEADER
from quotelake.sinks.bar_table import BAR_KEY, with_trade_day
from quotelake.sinks.keyed_table import upsert
from quotelake.streaming.documents import quarantine_invalid

def landing_files(messages: DataFrame, max_records: int) -> DataFrame:
    """Valid bar messages as whole files: year, month, day (UTC date of the send time) and text.

    A range of ``max_records`` offsets is gathered at a time, so a task holds no more than that
    many lines of each topic partition.
    """
    day = utc_date("timestamp")
    lines = messages.filter(is_valid_text("value")).groupBy(
        F.year(day).alias("year"), F.month(day).alias("month"), F.dayofmonth(day).alias("day"),
        F.floor(F.col("offset") / max_records)).agg(
        F.array_sort(F.collect_list(F.struct("partition", "offset", decoded_text("value").alias("line")))).alias("lines"))
    starts = F.sequence(F.lit(1), F.size("lines"), F.lit(max_records))
    parts = lines.select("year", "month", "day", F.explode(F.transform(starts, lambda i: F.slice("lines", i, max_records))).alias("part"))
    return parts.select("year", "month", "day", F.concat_ws("\n", F.lit(LANDING_HEADER), "part.line").alias("value"))


def land_bar_stream(stream: DataFrame, root: str, checkpoint: str, quarantine: str,
                    max_records: int = 10_000, trigger: dict | None = None) -> StreamingQuery:
    """Archive bar messages under ``year=/month=/day=/batch=``; those that are not UTF-8 go to ``quarantine``."""
    def save(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            files = landing_files(batch, max_records).withColumn("batch", F.lit(batch_id))
            # Each row is a whole file.
            (files.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("maxRecordsPerFile", 1)
             .partitionBy("year", "month", "day", "batch").text(root))
            quarantine_invalid(batch, batch_id, quarantine)
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(save).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "0 seconds"})).start()


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    """Landed data lines read back: year, month, day, line. No bar message has the text of the header."""
    lines = spark.read.schema("value string, year int, month int, day int, batch bigint").option("lineSep", "\n").text(root)
    return lines.filter(F.col("value") != LANDING_HEADER).select("year", "month", "day", F.col("value").alias("line"))


# Load provenance kept beside each bar so that a later file wins a key
# whatever order the files arrive in.
PROVENANCE = ["file_epoch", "path", "line_no"]
CONTINUOUS_COLUMNS = BAR_COLUMNS + ["trade_day"] + PROVENANCE


def landed_file_lines(files: DataFrame) -> DataFrame:
    """Whole landed files (``path``, ``value``) as numbered lines."""
    body = F.regexp_replace(F.col("value"), r"\r?\n$", "")
    lines = files.select("path", F.posexplode(F.split(body, r"\r?\n", -1)).alias("pos", "line"))
    return lines.select("path", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def load_landed_batch(spark: SparkSession, lines: DataFrame, table: str, rejects: str,
                      batch_id: int) -> None:
    """Upsert one batch of landed lines; rows carry their provenance to compete with stored rows."""
    parsed = csv_lines.parse_landing_lines(lines)
    bad = csv_lines.rejected(parsed).withColumn("batch_id", F.lit(batch_id).cast("long"))
    (bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(rejects))
    bars = with_trade_day(csv_lines.accepted(parsed).select(*BAR_COLUMNS, *PROVENANCE))
    order = [F.col(c) for c in PROVENANCE]
    upsert(spark, bars, table, BAR_KEY, "trade_day", CONTINUOUS_COLUMNS, order, compare_stored=True)


def seed_continuous_table(spark: SparkSession, bars: DataFrame, table: str) -> None:
    """Create the table from stored bars, with empty provenance (any loaded line replaces them)."""
    seeded = with_trade_day(bars.select(*BAR_COLUMNS)).select(
        *BAR_COLUMNS, "trade_day", F.lit(None).cast("decimal(38,0)").alias("file_epoch"),
        F.lit(None).cast("string").alias("path"), F.lit(None).cast("int").alias("line_no"))
    upsert(spark, seeded, table, BAR_KEY, "trade_day", CONTINUOUS_COLUMNS, [])


def continuous_landing_load(spark: SparkSession, landing_dir: str, table: str, rejects: str,
                            checkpoint: str, max_files_per_trigger: int | None = None,
                            trigger: dict | None = None) -> StreamingQuery:
    """Watch a landing folder and upsert each new file's bars into the table as it arrives.

    Files are read whole (landing files are rolled at a bounded size), so
    line numbers are exact; the file source's checkpoint loads each file once.
    """
    reader = (spark.readStream.format("text").option("wholetext", "true")
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(landing_dir).select(F.col("_metadata.file_path").alias("path"), "value")

    def save(batch: DataFrame, batch_id: int) -> None:
        load_landed_batch(spark, landed_file_lines(batch), table, rejects, batch_id)

    writer = files.writeStream.foreachBatch(save).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "0 seconds"})).start()


def read_continuous_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(*BAR_COLUMNS, "trade_day")


def landing_partition(messages: DataFrame) -> DataFrame:
    """Unpadded year, month and day of each message's UTC send date (the landing folders)."""
    day = utc_date("timestamp")
    return messages.withColumn("year", F.year(day)).withColumn("month", F.month(day)) \
        .withColumn("day", F.dayofmonth(day))

"""The stored daily-bar table and the predicted-price table.

Bars are keyed by ``(symbol, trading_date)`` and partitioned by
``trade_day``, the UTC date of ``trading_date``, so a load rewrites only the
days it touches and a day's report prunes to one folder. Predicted prices
are keyed by ``symbol`` and partitioned by ``bucket``, a fixed hash of the
symbol into 16 buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.columns import offset_date, utc_date
from quotelake.schemas import BAR_COLUMNS, EXCHANGE_UTC_OFFSET_HOURS, PREDICTED_COLUMNS
from quotelake.session import stored
from quotelake.sinks.keyed_table import table_exists, upsert, winners_per_key, write_tasks

BAR_KEY = ["symbol", "trading_date"]
BAR_TABLE_COLUMNS = BAR_COLUMNS + ["trade_day"]


def with_trade_day(bars: DataFrame) -> DataFrame:
    return bars.withColumn("trade_day", utc_date("trading_date"))


def upsert_bars(spark: SparkSession, bars: DataFrame, path: str,
                order_by: list[Column] | None = None, seed: DataFrame | None = None) -> DataFrame:
    """Upsert bars (the seven stored columns plus ordering columns) into the bar table.

    ``seed`` gives the stored bars of a table not written yet; the seed and
    the load are merged and written once.
    """
    base = with_trade_day(seed.select(*BAR_COLUMNS)) if seed is not None else None
    return upsert(spark, with_trade_day(bars), path, BAR_KEY, "trade_day", BAR_TABLE_COLUMNS, order_by,
                  base=base)


def create_bar_table(spark: SparkSession, path: str, seed: DataFrame | None = None) -> None:
    """Create the bar table at ``path``, optionally holding ``seed``'s bars (key enforced)."""
    if seed is None:
        seed = spark.createDataFrame([], "symbol string, trading_date timestamp, high double, "
                                         "low double, open double, close double, volume double")
    upsert_bars(spark, seed.select(*BAR_COLUMNS), path)


def read_bar_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*BAR_TABLE_COLUMNS)


CURRENT_COLUMNS = BAR_COLUMNS + ["provisional"]


def update_current_bars(spark: SparkSession, official: DataFrame, provisional: DataFrame, path: str) -> None:
    """Merge bars into a table that holds a provisional bar wherever a symbol has no official one for an exchange day.

    Both inputs have the seven stored columns, one row for each key. An official bar replaces its older version and
    every provisional bar of its symbol and day. The table is partitioned by exchange day, and only the days of new bars are written.
    """
    new = official.select(*BAR_COLUMNS, F.lit(False).alias("provisional")).unionByName(
        provisional.select(*BAR_COLUMNS, F.lit(True).alias("provisional")))
    new = stored(new.withColumn("exchange_day", offset_date("trading_date", EXCHANGE_UTC_OFFSET_HOURS)), "new-bars")
    rows = new.withColumn("is_new", F.lit(True))
    if table_exists(spark, path):
        old = spark.read.parquet(path).join(new.select("exchange_day").distinct(), "exchange_day", "left_semi")
        rows = rows.unionByName(old.withColumn("is_new", F.lit(False)))
    rows = winners_per_key(rows, [*BAR_KEY, "exchange_day"], [~F.col("provisional"), F.col("is_new")]).drop("is_new")
    final = rows.where("NOT provisional")
    waiting = rows.where("provisional").join(final.select("symbol", "exchange_day"), ["symbol", "exchange_day"], "left_anti")
    merged = final.unionByName(waiting)
    (merged.repartition(write_tasks(merged), "exchange_day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("exchange_day").parquet(path))


def read_current_bars(spark: SparkSession, path: str) -> DataFrame:
    """The bars of :func:`update_current_bars`; ``provisional`` tells those that no official bar has replaced yet."""
    return spark.read.parquet(path).select(*CURRENT_COLUMNS)


def predicted_bucket(symbol: Column) -> Column:
    """A fixed bucket of a symbol in 0..15: the last hex digit of the MD5 of its UTF-8 text.

    Equal symbols get equal buckets on every engine that has MD5, and the
    digit is evenly spread.
    """
    return F.conv(F.substring(F.md5(symbol), 32, 1), 16, 10).cast("int")


def write_predicted_prices(spark: SparkSession, rows: DataFrame, path: str,
                           order_col: str | None = None) -> DataFrame:
    """Write next-day price rows keyed by symbol; returns rows rejected for a NULL symbol.

    ``order_col`` gives input order: for a symbol written twice in one call,
    the row with the greater value wins.
    """
    rejects = rows.filter(F.col("symbol").isNull())
    good = rows.filter(F.col("symbol").isNotNull()).withColumn("bucket", predicted_bucket(F.col("symbol")))
    order = [F.col(order_col)] if order_col else []
    upsert(spark, good, path, ["symbol"], "bucket", PREDICTED_COLUMNS + ["bucket"], order)
    return rejects


def declare_bar_table(spark: SparkSession, name: str, location: str) -> None:
    """Declare the bar table in the catalog over ``location`` (created only if absent)."""
    spark.sql(f"""CREATE TABLE IF NOT EXISTS {name} (
        symbol STRING, trading_date TIMESTAMP, high DOUBLE, low DOUBLE, open DOUBLE, close DOUBLE,
        volume DOUBLE, trade_day DATE)
        USING parquet PARTITIONED BY (trade_day) LOCATION '{location}'""")
    spark.catalog.recoverPartitions(name)


def declare_predicted_price_table(spark: SparkSession, name: str, location: str) -> None:
    """Declare the predicted-price table in the catalog over ``location``."""
    spark.sql(f"""CREATE TABLE IF NOT EXISTS {name} (
        symbol STRING, high DOUBLE, low DOUBLE, open DOUBLE, close DOUBLE, bucket INT)
        USING parquet PARTITIONED BY (bucket) LOCATION '{location}'""")
    spark.catalog.recoverPartitions(name)

"""Public sources, sinks and codecs exercised on small built inputs (all rows invented)."""

import datetime as dt
import os

from pyspark.sql import functions as F

from quotelake.functions.messages import decode_messages, split_ticks
from quotelake.operators import reports as R
from quotelake.operators.bar_quality import write_quality_split
from quotelake.operators.topic_audit import quarantine_tick_defects
from quotelake.schemas import TOPIC_SCHEMA
from quotelake.session import work_path
from quotelake.sinks.bar_table import create_bar_table, declare_predicted_price_table, write_predicted_prices
from quotelake.sources.tables import bar_table_scan
from quotelake.streaming.landing import landing_partition


def _sample(sf001):
    return os.path.join(sf001, "stock_bars.parquet")


def test_quality_split_writes_both_tables(spark, sf001):
    bars = spark.read.parquet(_sample(sf001))
    ok_path, bad_path = work_path(spark, "validated"), work_path(spark, "quarantine")
    checked = write_quality_split(bars, ok_path, bad_path)
    total = checked.count()
    good, bad = spark.read.parquet(ok_path), spark.read.parquet(bad_path)
    assert good.count() + bad.count() == total
    assert bad.filter(F.size("reasons") == 0).count() == 0
    assert good.count() == checked.filter("ok").count()


def test_tick_quarantine_keeps_only_defects(spark, sf001):
    feed = spark.read.parquet(os.path.join(sf001, "tick_feed.parquet"))
    path = work_path(spark, "tick-defects")
    quarantine_tick_defects(feed, path)
    q = spark.read.parquet(path)
    assert q.filter(F.col("defect") == "ok").count() == 0
    assert q.count() > 0


def test_single_day_boards(spark, sf001):
    bars = spark.read.parquet(_sample(sf001))
    for fn, board in ((R.top_gainers, "gainers"), (R.top_losers, "losers"), (R.top_volume, "volume")):
        rows = fn(bars, "2024-05-15", n=3).collect()
        assert [r.rank for r in rows] == [1, 2, 3] and {r.board for r in rows} == {board}


def test_split_and_partition_columns(spark):
    rows = [(None, bytearray(b"AAA,1,2,3,4,5,6,True,7,09:00:00,extra"), "t", 0, 1, dt.datetime(2024, 6, 3, 23, 59), 0),
            (None, bytearray(b"BBB,1"), "t", 0, 2, dt.datetime(2024, 6, 4, 0, 1), 0)]
    msgs = decode_messages(spark.createDataFrame(rows, TOPIC_SCHEMA))
    split = split_ticks(msgs).orderBy("offset").collect()
    assert split[0].time == "09:00:00" and split[1].price == "1" and split[1].time is None
    parts = landing_partition(msgs).orderBy("offset").select("year", "month", "day").collect()
    assert [tuple(p) for p in parts] == [(2024, 6, 3), (2024, 6, 4)]


def test_table_scans_and_catalog(spark, sf001):
    bars_path = work_path(spark, "scan")
    create_bar_table(spark, bars_path, spark.read.parquet(_sample(sf001)))
    assert bar_table_scan(spark, bars_path).count() == spark.read.parquet(_sample(sf001)).count()
    pred = work_path(spark, "pred-table")
    write_predicted_prices(spark, spark.createDataFrame([("AAA", 2.0, 1.0, 1.5, 1.5)],
                                                        "symbol string, high double, low double, open double, close double"), pred)
    name = "pred_" + pred.rsplit("-", 1)[-1]
    declare_predicted_price_table(spark, name, pred)
    assert spark.table(name).count() == 1
    spark.sql(f"DROP TABLE {name}")

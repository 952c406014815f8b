"""Stream laws on built messages: cut independence, restarts, idempotent batches."""

import datetime as dt
import math
import os

from pyspark.sql import functions as F

from quotelake.operators.ticks import bars_from_ticks
from quotelake.schemas import TOPIC_SCHEMA
from quotelake.sinks.change_log import read_changes, write_changes
from quotelake.session import work_path

DONE = {"availableNow": True}
T0 = dt.datetime(2024, 6, 17, 2, 0, 0)


def _messages():
    # Made-up tick messages: copies, a late trade, short and long lines,
    # an empty value and bytes that are not UTF-8.
    lines = [
        b"AAA,10.0,100,0,0,0,0,True,0,09:00:01",
        b"AAA,10.5,200,0,0,0,0,False,0,09:00:05",
        b"AAA,10.5,200,0,0,0,0,False,0,09:00:05",
        b"BBB,20,50,0,0,0,0,1.0,0,09:01:00",
        b"BBB,21,nan,0,0,0,0,1.0,0,09:02:00",
        b"CCC,5.0,100",
        b"DDD,8.0,400,0,0,0,0,0,0,09:03:00,extra",
        b"",
        b"\xff\xfeAAA,1,1,1,1,1,1,True,1,09:00:00",
        b"AAA,11.0,300,0,0,0,0,True,0,09:00:05",
        b"EEE,7.0,10,0,0,0,0,True,0,06:00:00",
    ]
    rows = []
    for i, value in enumerate(lines):
        part = i % 3
        rows.append((None, bytearray(value), "intraday-ticks", part, 100 + i, T0 + dt.timedelta(seconds=10 * i), 0))
    return rows


def _stage(spark, rows, pieces):
    root = work_path(spark, "topic")
    df = spark.createDataFrame(rows, TOPIC_SCHEMA)
    for i in range(pieces):
        df.filter(F.col("offset") % pieces == i).coalesce(1).write.mode("append").parquet(root)
    return root


def _rows(df):
    return sorted((tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.collect()),
                  key=repr)


def test_log_snapshots_change_nothing(spark):
    log = work_path(spark, "log")

    def merge(rows):
        return rows.groupBy("k").agg(F.sum("n").alias("n"))

    for batch in (0, 1, 2, 2, 3, 4, 4, 5):  # some batches are repeated, as after a stop
        write_changes(spark.createDataFrame([(batch % 2, 10 ** batch)], "k int, n long"), log, batch, merge, every=2)
    rows = read_changes(spark, log, "k int, n long")
    assert rows.count() == 4  # a snapshot of two keys and two batches
    assert {(r.k, r.n) for r in merge(rows).collect()} == {(0, 10101), (1, 101010)}

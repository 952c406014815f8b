import datetime as dt

from pyspark.sql import functions as F

from quotelake.functions.requests import (
    daily_request_url, intraday_request_url, request_window, with_request_windows)
from quotelake.sources.fetch import fetch


def flaky_transport():
    # A made-up service: AAA answers, BBB times out, CCC answers after one 503.
    calls = {}

    def call(row):
        sym = row["symbol"]
        calls[sym] = calls.get(sym, 0) + 1
        if sym == "BBB":
            raise TimeoutError("timed out")
        if sym == "CCC" and calls[sym] == 1:
            return 503, "busy"
        return 200, '{"data": []}'
    return call


def test_fetch_records_every_request(spark):
    reqs = spark.createDataFrame([("AAA", "u1"), ("BBB", "u2"), ("CCC", "u3")], "symbol string, url string")
    got = {r.symbol: r for r in fetch(reqs, flaky_transport, parallelism=2, retries=1, backoff=0.0).collect()}
    assert set(got) == {"AAA", "BBB", "CCC"}
    assert got["AAA"].http_status == 200 and got["AAA"].error is None
    assert got["BBB"].http_status is None and "TimeoutError" in got["BBB"].error
    assert got["CCC"].http_status == 200 and got["CCC"].attempts == 2


def test_request_window_is_local_midnights():
    lo, hi = request_window(dt.date(2024, 6, 4))
    assert (lo, hi) == (1717347600, 1717434000)


def test_request_urls(spark):
    uni = spark.createDataFrame([("AAA",)], "symbol string")
    days = [dt.date(2024, 6, 7), dt.date(2024, 6, 8)]
    reqs = with_request_windows(uni, days).withColumn("page", F.lit(0)).withColumn("page_size", F.lit(1))
    rows = reqs.select("as_of", daily_request_url("http://svc").alias("d"),
                       intraday_request_url("http://svc").alias("i")).orderBy("as_of").collect()
    assert rows[0].d.startswith("http://svc?ticker=AAA&type=stock&resolution=D&from=")
    assert not rows[0].i.endswith("headIndex=-1") and rows[1].i.endswith("&headIndex=-1")

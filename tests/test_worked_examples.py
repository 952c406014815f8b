"""Small worked examples with exact expected answers (all rows invented for the tests)."""

import datetime as dt

from quotelake.operators import reports as R
from quotelake.plans.loads import load_backfill_lines, load_landing_lines
from quotelake.schemas import TOPIC_SCHEMA
from quotelake.session import work_path
from quotelake.sinks.bar_table import read_bar_table

HEADER = "Symbol, Open, High, Low, Close, Volume, Trading date"
# Invented landed file: a zero open, a 'nan' open, a warrant stored at 18:00 UTC.
LANDED = [
    "AAA,100.0,130.0,95.0,125.0,5000,2024-01-15T00:00:00.000Z",
    "BBB,200.0,205.0,140.0,150.0,12345678,2024-01-15T00:00:00.000Z",
    "CCC,40.0,52.0,40.0,50.0,5000,2024-01-15T00:00:00.000Z",
    "DDD,80.0,80.0,80.0,80.0,0,2024-01-15T00:00:00.000Z",
    "ZRO,0.0,10.0,0.0,10.0,100,2024-01-15T00:00:00.000Z",
    "NNN,nan,12.0,9.0,11.0,200,2024-01-15T00:00:00.000Z",
    "FUND0001,16.0,18.0,16.0,18.0,300,2024-01-15T18:00:00.000Z",
    "AAA,80.0,101.0,79.0,100.0,4000,2024-01-12T00:00:00.000Z",
]


def _landed(spark):
    path = "stockData/2024/1/15/1705330000-c0.csv"
    rows = [(path, 1, HEADER)] + [(path, i + 2, line) for i, line in enumerate(LANDED)]
    lines = spark.createDataFrame(rows, "path string, line_no int, line string")
    table = work_path(spark, "worked")
    load_landing_lines(spark, lines, table)
    return table


def test_leaderboards_order_nan_null_and_ties(spark):
    bars = read_bar_table(spark, _landed(spark))
    report = R.daily_report(bars, "2024-01-15", n=10).collect()
    board = {b: [r.symbol for r in sorted((r for r in report if r.board == b), key=lambda r: r.rank)]
             for b in ("gainers", "losers", "volume")}
    assert board["gainers"] == ["NNN", "AAA", "CCC", "FUND0001", "DDD", "BBB", "ZRO"]
    assert board["losers"] == ["ZRO", "BBB", "DDD", "FUND0001", "AAA", "CCC", "NNN"]
    assert board["volume"] == ["BBB", "AAA", "CCC", "FUND0001", "NNN", "ZRO", "DDD"]
    change = {r.symbol: r.change for r in report if r.board == "gainers"}
    assert change["AAA"] == 25.0 and change["BBB"] == -25.0 and change["FUND0001"] == 12.5
    assert change["ZRO"] is None and change["NNN"] != change["NNN"]
    strict = R.daily_report(bars, "2024-01-15", drop_undefined=True).collect()
    for b in ("gainers", "losers"):
        assert {r.symbol for r in strict if r.board == b} == {"AAA", "BBB", "CCC", "DDD", "FUND0001"}
    assert len([r for r in strict if r.board == "volume"]) == 7
    local = {r.symbol for r in R.daily_report(bars, "2024-01-16", zone="Asia/Ho_Chi_Minh").collect()}
    assert local == {"FUND0001"}
    hist = R.symbol_history(bars, "AAA").collect()
    assert [r.trading_date.date() for r in hist] == [dt.date(2024, 1, 15), dt.date(2024, 1, 12)]
    assert R.symbol_history(bars, "aaa").count() == 0


def test_backfill_after_landing(spark):
    table = _landed(spark)
    path = "backfill/2024.csv"
    rows = [(path, 1, "Open,High,Low,Close,Volume,Tradingdate,Stockcode,Note"),
            (path, 2, "100.0,155.0,95.0,150.0,,2024-01-15T00:00:00.000Z,AAA,correction"),
            (path, 3, "10.0,11.0,9.0,11.0,700,2024-01-15T00:00:00.000Z,EEE,new"),
            (path, 4, "10.0,11.0,9.0,11.0,700,not-a-date,BAD,reject")]
    lines = spark.createDataFrame(rows, "path string, line_no int, line string")
    rejects = load_backfill_lines(spark, lines, table)
    assert [r.line_no for r in rejects.collect()] == [4]
    first = read_bar_table(spark, table).collect()
    assert len(first) == 9
    aaa = [r for r in first if r.symbol == "AAA" and r.trading_date == dt.datetime(2024, 1, 15)][0]
    assert aaa.close == 150.0 and aaa.volume is None
    load_backfill_lines(spark, lines, table)
    again = read_bar_table(spark, table).collect()
    norm = lambda rs: sorted((tuple("NaN" if v != v else v for v in r) for r in rs), key=repr)
    assert norm(again) == norm(first)


TICKS = [
    b"AAA,125.0,100,25.0,0.25,0.0,0.0,True,1.0,09:15:00",
    b"AAA,126.0,200,26.0,0.26,0.0,0.0,False,1.0,09:15:00",
    b"BBB,150.0,300,-50.0,-0.25,10.0,20.0,1.0,-1.0,14:45:01",
    b"CCC,50.0,100",
    b"DDD,80.0,400,0.0,0.0,0.0,0.0,0.0,0.0,10:00:00,extra",
]


def _tick_batch(spark):
    # Invented tick messages taken as one batch on one day, in one partition.
    ts = dt.datetime(2024, 1, 15, 3, 0, 0)
    rows = [(None, bytearray(v), "intraday-ticks", 0, i, ts + dt.timedelta(seconds=i), 0) for i, v in enumerate(TICKS)]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def test_session_silence_edges(spark):
    from quotelake.operators.ticks import session_silence
    # Invented trades: AAA at the first and last session minutes, BBB only before the open,
    # CCC just before and after the lunch break.
    ts = dt.datetime(2024, 1, 15, 3, 0, 0)
    lines = [b"AAA,10,100,0,0,0,0,True,0,09:00:05", b"AAA,10,100,0,0,0,0,True,0,14:29:59",
             b"BBB,5,100,0,0,0,0,True,0,08:59:59", b"CCC,7,100,0,0,0,0,True,0,11:29:00",
             b"CCC,7,100,0,0,0,0,True,0,13:00:00"]
    rows = [(None, bytearray(v), "t", 0, i, ts, 0) for i, v in enumerate(lines)]
    got = {r.symbol: (r.active_minutes, r.silent_minutes, r.longest_silence)
           for r in session_silence(spark.createDataFrame(rows, TOPIC_SCHEMA)).collect()}
    assert got["AAA"] == (2, 238, 238)
    assert got["BBB"] == (0, 240, 240)
    assert got["CCC"] == (2, 238, 149)

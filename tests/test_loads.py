import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from quotelake.plans import loads
from quotelake.session import work_path
from quotelake.sinks.bar_table import read_bar_table
from tests.oracle import assert_same, duck_result
from tests.sqlfiles import sql

KEY = ["symbol", "trading_date"]


def _tables(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", [loads.backfill_conflicts, loads.landing_file_stats, loads.correction_report],
                         ids=["conflicts", "file_stats", "corrections"])
def test_report_matches_sql(spark, folder, job):
    t = _tables(folder)
    key = ["path"] if job is loads.landing_file_stats else KEY
    assert_same(job(spark, t), duck_result(sql(f"plans/{job.__name__}.sql"), t), key)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_compaction_matches_sql(spark, folder):
    t = _tables(folder)
    assert_same(loads.compact_landing(spark, t), duck_result(sql("plans/compact_landing.sql"), t), ["line"])


def _rows(df):
    return sorted((tuple("NaN" if v != v else v for v in r) for r in df.collect()), key=repr)


def test_second_load_changes_nothing(spark, sf01):
    path = work_path(spark, "bars-twice")
    first = _rows(loads.load_landing(spark, sf01, path))
    second = _rows(loads.load_landing(spark, sf01, path))
    assert first == second
    back = _rows(loads.load_backfill(spark, sf01, path))
    assert _rows(loads.load_backfill(spark, sf01, path)) == back


def test_untouched_days_keep_their_rows(spark, sf01):
    path = work_path(spark, "bars-untouched")
    before = spark.read.parquet(os.path.join(sf01, "stock_bars.parquet"))
    after = loads.load_landing(spark, sf01, path)
    touched = {r[0] for r in after.select("trade_day").distinct().collect()}
    landed_days = {r[0] for r in after.join(before, KEY, "left_anti").select("trade_day").distinct().collect()}
    old_day = before.filter(F.col("trading_date") < F.lit(dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)))
    kept = after.join(old_day.select(*KEY), KEY, "left_semi").count()
    assert kept == old_day.select(*KEY).distinct().count()
    assert landed_days <= touched


# Invented rows for the test: a header, a correction, a new key, a bad line.
LINES = [
    ("stockData/2024/1/15/1705300000-c0.csv", 1, "Symbol, Open, High, Low, Close, Volume, Trading date"),
    ("stockData/2024/1/15/1705300000-c0.csv", 2, "AAA,100.0,130.0,95.0,125.0,5000,2024-01-15T00:00:00.000Z"),
    ("stockData/2024/1/15/1705300000-c0.csv", 3, "NNN,nan,12.0,9.0,11.0,200,2024-01-15T00:00:00.000Z"),
    ("stockData/2024/1/15/1705300000-c0.csv", 4, ",1,2,3,4,5,2024-01-15T00:00:00.000Z"),
    ("stockData/2024/1/15/1705300000-c0.csv", 5, "BAD,1,2,3,4,5,2024-01-15"),
    ("stockData/2024/1/16/1705400000-c0.csv", 1, "Symbol, Open, High, Low, Close, Volume, Trading date"),
    ("stockData/2024/1/16/1705400000-c0.csv", 2, "AAA,101.0,131.0,96.0,126.0,,2024-01-15T00:00:00.000Z"),
    ("stockData/2024/1/16/1705400000-c0.csv", 3, "SHORT,1.0"),
]


def test_landing_rules_on_built_rows(spark):
    lines = spark.createDataFrame(LINES, "path string, line_no int, line string")
    path = work_path(spark, "bars-built")
    rejects = loads.load_landing_lines(spark, lines, path)
    table = {(r.symbol): r for r in read_bar_table(spark, path).collect()}
    assert set(table) == {"AAA", "NNN"}
    assert table["AAA"].close == 126.0 and table["AAA"].volume is None
    assert table["NNN"].open != table["NNN"].open
    reasons = {(r.path.split("/")[-1], r.line_no): r.reason for r in rejects.collect()}
    assert reasons[("1705300000-c0.csv", 4)] == "empty_symbol"
    assert reasons[("1705300000-c0.csv", 5)] == "bad_trading_date"
    assert reasons[("1705400000-c0.csv", 3)] == "bad_trading_date"


# Invented backfill rows: columns in another order, a quoted note with commas,
# a bare date, a repeated key where the later line wins.
HISTORY = [
    ("backfill/a.csv", 1, "Tradingdate,Stockcode,Note,Close,Open,High,Low,Volume"),
    ("backfill/a.csv", 2, '2023-01-03,AAA,"a, b ""c""",10.0,9.0,11.0,8.0,100'),
    ("backfill/a.csv", 3, "2023-01-03T00:00:00.000Z,AAA,,12.0,9.0,13.0,8.0,"),
    ("backfill/a.csv", 4, "not-a-date,BBB,,1,1,1,1,1"),
]


def test_backfill_rules_on_built_rows(spark):
    lines = spark.createDataFrame(HISTORY, "path string, line_no int, line string")
    path = work_path(spark, "bars-history")
    rejects = loads.load_backfill_lines(spark, lines, path)
    rows = read_bar_table(spark, path).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.symbol, r.close, r.volume, r.open) == ("AAA", 12.0, None, 9.0)
    assert r.trading_date == dt.datetime(2023, 1, 3)
    assert [x.line_no for x in rejects.collect()] == [4]

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from quotelake.operators import bar_history
from quotelake.plans import loads
from quotelake.session import work_path
from quotelake.sinks.bar_table import BAR_KEY, read_current_bars, update_current_bars
from tests.oracle import assert_same, duck_result
from tests.sqlfiles import sql

BARS = "symbol string, trading_date timestamp, high double, low double, open double, close double, volume double"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,key", [(loads.bar_versions, [*BAR_KEY, "version"]), (loads.trace_lost_bars, BAR_KEY),
                                     (loads.provisional_bars, BAR_KEY)], ids=["versions", "trace", "provisional"])
def test_matches_sql(spark, folder, job, key):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, tables), duck_result(sql(f"plans/{job.__name__}.sql"), tables), key)


def test_open_versions_are_the_loaded_table(spark, sf01):
    columns = [*BAR_KEY, "high", "low", "open", "close", "volume"]
    versions = loads.bar_versions(spark, sf01)
    loaded = loads.load_landing(spark, sf01).select(columns)
    current = versions.where("valid_to IS NULL").select(columns)
    assert current.exceptAll(loaded).isEmpty() and loaded.exceptAll(current).isEmpty()


def test_versions_of_a_bar_that_lands_again(spark):
    header = "Symbol, Open, High, Low, Close, Volume, Trading date"

    def line(close):
        return f"AAA,1,3,1,{close},10,2024-05-20T00:00:00Z"

    # Made-up files: equal lines, a change, a change back, and the same values on a later day.
    files = {"a/100-x.csv": [line(2), line(2), line("nan")], "a/100000-x.csv": [line("nan"), line(2)], "a/200000-x.csv": [line(2)]}
    rows = [(path, i + 1, text) for path, lines in files.items() for i, text in enumerate([header, *lines])]
    landed = spark.createDataFrame(rows, "path string, line_no int, line string")
    found = bar_history.bar_versions(spark.createDataFrame([], BARS), landed).orderBy("version").select(
        "version", F.col("close").cast("string"), F.unix_seconds("valid_from"), F.unix_seconds("valid_to")).collect()
    assert [tuple(r) for r in found] == [(1, "2.0", 100, 100), (2, "NaN", 100, 100000), (3, "2.0", 100000, None)]


def test_official_bar_replaces_a_provisional_one(spark):
    def bar(symbol, hours, close):
        # Made-up bars; hours count from midnight UTC of 2024-06-03.
        return (symbol, dt.datetime(2024, 6, 3, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hours), close, close, close, close, 1.0)

    def bars(*rows):
        return spark.createDataFrame(list(rows), BARS)

    def table():
        return sorted((r.symbol, r.close, r.provisional) for r in read_current_bars(spark, path).collect())

    path = work_path(spark, "current")
    update_current_bars(spark, bars(bar("AAA", 24, 7.0)), bars(bar("AAA", 0, 1.0), bar("CWWW", 0, 2.0)), path)
    assert table() == [("AAA", 1.0, True), ("AAA", 7.0, False), ("CWWW", 2.0, True)]
    # The official bar of CWWW is dated by local midnight, which is 17:00 UTC of the day before.
    update_current_bars(spark, bars(bar("CWWW", -7, 3.0)), bars(bar("AAA", 0, 4.0)), path)
    assert table() == [("AAA", 4.0, True), ("AAA", 7.0, False), ("CWWW", 3.0, False)]
    update_current_bars(spark, bars(), bars(bar("CWWW", 0, 9.0)), path)
    assert table() == [("AAA", 4.0, True), ("AAA", 7.0, False), ("CWWW", 3.0, False)]


def test_second_update_changes_nothing(spark, sf001):
    path = work_path(spark, "current-twice")
    first = sorted(map(repr, loads.provisional_bars(spark, sf001, path).collect()))
    assert first == sorted(map(repr, loads.provisional_bars(spark, sf001, path).collect()))

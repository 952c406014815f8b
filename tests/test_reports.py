import os

import pytest

from quotelake.plans import reports
from tests.oracle import assert_same, duck_result
from tests.sqlfiles import sql


@pytest.mark.parametrize("job,key", [
    (reports.daily_report, ["board", "rank"]),
    (reports.symbol_history, ["rank"]),
    (reports.daily_leaders_all_days, ["trade_day", "board", "rank"]),
    (reports.latest_bars_all_symbols, ["symbol", "rank"]),
])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, job, key, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, tables), duck_result(sql(f"plans/{job.__name__}.sql"), tables), key)


def test_daily_report_malformed_day_raises(spark, sf001):
    with pytest.raises(ValueError):
        reports.daily_report(spark, sf001, day="2024-13-45")


def test_daily_report_absent_day_is_empty(spark, sf001):
    assert reports.daily_report(spark, sf001, day="1999-01-01").count() == 0


def test_symbol_history_is_case_sensitive(spark, sf001):
    lower = reports.symbol_history(spark, sf001, ticker="abc-not-stored")
    assert lower.count() == 0


def test_preview_rows(spark, sf001):
    from quotelake.sources.tables import read_table
    bars = read_table(spark, sf001, "stock_bars")
    got = reports.preview_rows(spark, sf001, n=7, ordered=True).collect()
    want = bars.orderBy("symbol", "trading_date").limit(7).collect()
    assert got == want
    loose = reports.preview_rows(spark, sf001, n=7).collect()
    assert len(loose) == 7 and len(set(loose)) == 7

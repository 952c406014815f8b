import pytest

from quotelake.plans.cli import run_report


def test_statistic_and_history_verbs(spark, sf001):
    report = run_report(spark, sf001, "statistic", "2024-05-15").collect()
    assert {r.board for r in report} == {"gainers", "losers", "volume"}
    assert all(1 <= r.rank <= 10 for r in report)
    sym = report[0].symbol
    history = run_report(spark, sf001, "history", sym).collect()
    assert history and all(r.symbol == sym for r in history)
    assert [r.rank for r in history] == list(range(1, len(history) + 1))
    dates = [r.trading_date for r in history]
    assert dates == sorted(dates, reverse=True)


def test_bad_input_raises(spark, sf001):
    with pytest.raises(ValueError):
        run_report(spark, sf001, "statistic", "15/05/2024")
    with pytest.raises(ValueError):
        run_report(spark, sf001, "forecast", "AAA")


def test_zone_moves_local_midnight_bars(spark, sf001):
    utc = {(r.symbol, r.trading_date) for r in run_report(spark, sf001, "statistic", "2024-05-15", n=1000).collect()}
    local = {(r.symbol, r.trading_date) for r in
             run_report(spark, sf001, "statistic", "2024-05-15", n=1000, zone="Asia/Ho_Chi_Minh").collect()}
    assert utc != local or not utc

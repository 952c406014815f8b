import math
import os

import numpy as np
import pytest

from quotelake.plans import bar_analytics as J
from tests.oracle import duck_result
from tests.sqlfiles import sql

JOBS = [
    (J.daily_returns, ["symbol", "trading_date"]),
    (J.moving_averages, ["symbol", "trading_date"]),
    (J.rolling_volatility, ["symbol", "trading_date"]),
    (J.volume_spikes, ["symbol", "trading_date"]),
    (J.opening_gaps, ["symbol", "trading_date"]),
    (J.limit_moves, ["symbol", "trading_date"]),
    (J.market_breadth, ["trade_day"]),
    (J.market_daily_summary, ["trade_day"]),
    (J.symbol_lifespans, ["symbol"]),
    (J.period_leaders, ["rank"]),
    (J.trading_gaps, ["symbol", "missing_day"]),
    (J.up_streaks, ["symbol"]),
    (J.max_drawdown, ["symbol"]),
    (J.period_highs, ["symbol", "trading_date"]),
    (J.weekly_bars, ["symbol", "week_start"]),
    (J.monthly_bars, ["symbol", "month_start"]),
    (J.weekly_breadth, ["week_start"]),
    (J.bar_quality_check, ["symbol", "trading_date"]),
    (J.recrawl_plan, ["symbol", "first_day"]),
    (J.crossover_backtest, ["symbol"]),
    (J.momentum_portfolio, ["month"]),
    (J.unify_bar_days, ["symbol", "trading_date"]),
    (J.duplicate_day_bars, ["symbol", "local_day"]),
]


def _series(spark, tables):
    pdf = spark.read.parquet(os.path.join(tables, "stock_bars.parquet")).toPandas()
    return {s: g.sort_values("trading_date") for s, g in pdf.groupby("symbol")}


def _brute_ema(closes, alpha):
    out, ema = [], None
    for c in closes:
        if c is not None and not math.isnan(c):
            ema = c if ema is None else alpha * c + (1 - alpha) * ema
        out.append(ema)
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ema_matches_brute_force(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = J.exponential_moving_average(spark, tables).toPandas()
    series = _series(spark, tables)
    assert len(got) == sum(len(g) for g in series.values())
    for sym, g in got.groupby("symbol"):
        g = g.sort_values("trading_date")
        want = _brute_ema(list(series[sym]["close"]), 2 / 11)
        for a, b in zip(g["ema_10"], want):
            if b is None:
                assert a is None or np.isnan(a)
            else:
                assert math.isclose(a, b, rel_tol=1e-9)


def _brute_rsi(closes, p=14):
    closes = [c for c in closes if c is not None and not math.isnan(c)]
    out = []
    d = [b - a for a, b in zip(closes, closes[1:])]
    g = [max(x, 0) for x in d]
    lo = [max(-x, 0) for x in d]
    for k in range(p - 1, len(d)):
        if k == p - 1:
            ag, al = sum(g[:p]) / p, sum(lo[:p]) / p
        else:
            ag, al = (ag * (p - 1) + g[k]) / p, (al * (p - 1) + lo[k]) / p
        out.append(50.0 if ag == 0 and al == 0 else 100.0 if al == 0 else 100 - 100 / (1 + ag / al))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rsi_matches_brute_force(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = J.relative_strength_index(spark, tables).toPandas()
    series = _series(spark, tables)
    total = 0
    for sym, g in series.items():
        want = _brute_rsi(list(g["close"]))
        mine = got[got.symbol == sym].sort_values("trading_date")["rsi_14"].tolist()
        assert len(mine) == len(want)
        total += len(want)
        for a, b in zip(mine, want):
            assert math.isclose(a, b, rel_tol=1e-9)
    assert total == len(got)


def test_approx_change_quantiles_rank_error(spark, sf01):
    got = J.approx_change_quantiles(spark, sf01).toPandas().set_index("trade_day")
    exact = duck_result("""
        SELECT CAST(timezone('UTC', trading_date) AS DATE) AS trade_day,
               list_sort(list((close - open) / open * 100)) AS v
        FROM stock_bars WHERE open <> 0 AND CAST(open AS VARCHAR) <> 'nan' AND CAST(close AS VARCHAR) <> 'nan'
        GROUP BY 1""", sf01)
    assert len(exact) == len(got)
    for _, row in exact.iterrows():
        values = list(row["v"])
        n = len(values)
        mine = got.loc[row["trade_day"].date()] if row["trade_day"].date() in got.index else got.loc[row["trade_day"]]
        assert mine["n"] == n
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            k = math.ceil(q * n)
            allowed = {values[j - 1] for j in range(max(1, k - int(0.01 * n)), min(n, k + int(0.01 * n)) + 1)}
            assert mine[col] in allowed


def test_unified_days_stay_and_dropped_rows_are_kept(spark, sf01, tmp_path):
    unified = J.unify_bar_days(spark, sf01, f"{tmp_path}/stock_bars.parquet")
    total = spark.read.parquet(f"{sf01}/stock_bars.parquet").count()
    dropped = spark.read.parquet(f"{tmp_path}/stock_bars.parquet-dropped").count()
    assert unified.count() + dropped == total and dropped > 0
    again = J.unify_bar_days(spark, str(tmp_path))
    assert again.count() == unified.count() and again.drop("copies").exceptAll(unified.drop("copies")).count() == 0

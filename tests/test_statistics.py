import math
import os
from datetime import UTC, datetime

import pytest

from quotelake.operators import stats
from quotelake.plans import statistics as S
from quotelake.sources.tables import read_table
from tests.oracle import assert_same, duck_result
from tests.sqlfiles import sql


def _tables(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,key", [(S.return_correlation, ["symbol_a", "symbol_b"]), (S.market_beta, ["symbol"])],
                         ids=["correlation", "beta"])
def test_matches_sql(spark, folder, job, key):
    t = _tables(folder)
    assert_same(job(spark, t), duck_result(sql(f"plans/{job.__name__}.sql"), t), key, rel=1e-6)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clusters_are_a_kmeans_fixed_point(spark, folder):
    t = _tables(folder)
    feats = {r.symbol: [r.f_mean, r.f_vol, r.f_size]
             for r in stats.cluster_features(read_table(spark, t, "stock_bars")).collect()}
    got = {r.symbol: (r.cluster, r.distance) for r in S.symbol_clusters(spark, t).collect()}
    assert set(got) == set(feats)
    clusters = {c for c, _ in got.values()}
    assert len(clusters) <= 8
    cent = {}
    for c in clusters:
        members = [feats[s] for s, (cc, _) in got.items() if cc == c]
        cent[c] = [sum(x[j] for x in members) / len(members) for j in range(3)]
    for s, (c, d) in got.items():
        dist = {k: math.dist(feats[s], v) for k, v in cent.items()}
        assert dist[c] <= min(dist.values()) + 1e-9
        assert math.isclose(d, dist[c], rel_tol=1e-9, abs_tol=1e-12)


def test_symbols_that_never_move_or_never_meet(spark):
    bar = lambda s, month, i, close: (s, datetime(2024, month, 1 + i, tzinfo=UTC), float(close), 9.0)
    rows = [bar("A", 1, i, 5) for i in range(25)] + [bar("B", 1, i, 10 + i % 3) for i in range(25)] + [bar("C", 3, i, 7 + i % 2) for i in range(25)]
    bars = spark.createDataFrame(rows, "symbol string, trading_date timestamp, close double, volume double")
    pairs = {(r.symbol_a, r.symbol_b): (r.days, r["corr"]) for r in stats.return_correlation(bars).collect()}
    assert pairs == {("A", "B"): (24, None), ("A", "C"): (0, None), ("B", "C"): (0, None)}
    beta = {r.symbol: r for r in stats.market_beta(bars).collect()}
    assert beta["A"].beta == 0 and beta["A"].r2 is None and beta["B"].r2 > 0.99


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_predictions_are_ordered_and_not_worse_than_baseline(spark, folder):
    t = _tables(folder)
    preds, report = stats.predict_next_bar(read_table(spark, t, "stock_bars"))
    rows = preds.collect()
    usable = duck_result("""
        SELECT symbol FROM stock_bars
        WHERE open > 0 AND high > 0 AND low > 0 AND close > 0
          AND CAST(open AS VARCHAR) <> 'nan' AND CAST(high AS VARCHAR) <> 'nan'
          AND CAST(low AS VARCHAR) <> 'nan' AND CAST(close AS VARCHAR) <> 'nan'
        GROUP BY symbol HAVING count(*) >= 20""", t)
    assert {r.symbol for r in rows} == set(usable["symbol"])
    for r in rows:
        assert 0 < r.low <= r.open <= r.high and r.low <= r.close <= r.high
    rep = report.first()
    assert rep.model_mape <= rep.baseline_mape + 1e-12

"""Physical-plan checks: top-k, pushdown, partition pruning, and JVM-only execution."""

import os

import pytest

from quotelake.operators import reports as R
from quotelake.plans import bar_analytics, reports, tick_analytics
from quotelake.session import work_path
from quotelake.sinks.bar_table import create_bar_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_daily_report_is_top_k_with_pushed_range(spark, sf01):
    p = plan(reports.daily_report(spark, sf01))
    assert p.count("FileScan") == 1 and "WindowGroupLimit" in p
    assert "trading_date" in p and ">= 2024-05-15" in p and "< 2024-05-16" in p


def test_per_group_top_k_limits_before_the_shuffle(spark, sf01):
    for df in (reports.daily_leaders_all_days(spark, sf01), reports.latest_bars_all_symbols(spark, sf01)):
        p = plan(df)
        assert "WindowGroupLimit" in p and "Partial" in p


def test_day_filter_prunes_a_partitioned_table(spark, sf001):
    path = work_path(spark, "pruned")
    create_bar_table(spark, path, spark.read.parquet(os.path.join(sf001, "stock_bars.parquet")))
    p = plan(R.daily_report(spark.read.parquet(path), "2024-05-15"))
    assert "PartitionFilters: [isnotnull(trade_day" in p and "2024-05-15" in p


def test_only_needed_columns_are_read(spark, sf01):
    p = plan(bar_analytics.market_breadth(spark, sf01))
    assert "ReadSchema: struct<trading_date:timestamp,open:double,close:double>" in p


@pytest.mark.parametrize("job", [tick_analytics.bars_from_ticks, tick_analytics.price_outlier_ticks,
                                 bar_analytics.up_streaks, reports.daily_leaders_all_days])
def test_no_python_stage(spark, sf01, job):
    p = plan(job(spark, sf01))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in p


def test_message_parse_stays_above_the_spread(spark, sf01):
    p = optimized(tick_analytics.bars_from_ticks(spark, sf01))
    assert p.count("split(cast(value") == 1

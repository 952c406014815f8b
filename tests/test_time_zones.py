"""Results must not depend on the session time zone (dates are UTC or exchange dates by rule)."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.plans import bar_analytics, loads, reports, tick_analytics


def _normalized(df):
    cols = [F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
            for f in df.schema.fields]
    rows = df.select(*cols).collect()
    return sorted((tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows), key=repr)


JOBS = [reports.daily_leaders_all_days, reports.daily_report, bar_analytics.market_breadth,
        bar_analytics.weekly_bars, bar_analytics.exponential_moving_average, bar_analytics.symbol_lifespans,
        bar_analytics.duplicate_day_bars, bar_analytics.period_leaders, tick_analytics.bars_from_ticks,
        tick_analytics.intraday_candles, tick_analytics.late_tick_report, tick_analytics.stale_bar_report,
        loads.landing_file_stats, loads.backfill_conflicts]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_answer_in_any_session_zone(spark, sf01, job):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = _normalized(job(spark, sf01))
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        other = _normalized(job(spark, sf01))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == other

"""Values and files at the edges of what the jobs accept. All rows are made up for the tests."""

import math
from datetime import datetime

from pyspark.sql import functions as F

from quotelake.functions.columns import TIME_OF_DAY_PATTERN, parse_decimal
from quotelake.operators.bar_series import exponential_moving_average
from quotelake.plans.cli import main
from quotelake.sources.line_files import backfill_csv_scan


def test_exact_texts(spark):
    texts = spark.createDataFrame([(t,) for t in ("nan", "NaN", "1.5", "1.5\n", "09:30:00", "09:30:00\n", "99:99:99")], "t string")
    rows = texts.select("t", parse_decimal("t").alias("n"), F.col("t").rlike(TIME_OF_DAY_PATTERN).alias("time")).collect()
    assert [r.t for r in rows if r.n is not None] == ["nan", "1.5"] and [r.t for r in rows if r.time] == ["09:30:00"]


def test_average_keeps_the_stored_close(spark):
    closes = [1.0, math.nan, None, 3.0]
    bars = spark.createDataFrame([("A", datetime(2024, 1, i + 1), c) for i, c in enumerate(closes)], "symbol string, trading_date timestamp, close double")
    rows = exponential_moving_average(bars, 3).orderBy("trading_date").collect()
    assert [str(r.close) for r in rows] == ["1.0", "nan", "None", "3.0"] and [r.ema_3 for r in rows] == [1, 1, 1, 2]


def test_files_of_different_column_order(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/1-a.csv").write_text("Stockcode,Tradingdate,Open,High,Low,Close,Volume\nAAA,2024-01-15,1,2,3,4,5\n")
    (tmp_path / "in/2-b.csv").write_text("Tradingdate,Close,Stockcode,Note\n2024-01-15,9,BBB,\"x, y\"\n2024-01-15,9,,\n")
    rows = backfill_csv_scan(spark, f"{tmp_path}/in").where("symbol != ''").orderBy("symbol").collect()
    assert [(r.symbol, r.trading_date is not None, r.close, r.open) for r in rows] == [("AAA", True, 4, 1), ("BBB", True, 9, None)]
    for _ in range(2):
        assert main(["load-backfill", f"{tmp_path}/in", "--tables", str(tmp_path)]) == 0
        assert spark.read.parquet(f"{tmp_path}/stock_bars.parquet").count() == 2

from pyspark.sql import functions as F

from quotelake.session import work_path
from quotelake.sinks.bar_table import write_predicted_prices


def _table(spark, path):
    return sorted((tuple(r) for r in spark.read.parquet(path).select("symbol", "high", "low", "open", "close", "bucket").collect()),
                  key=repr)


def test_writer_rules(spark):
    # Invented predictions: a repeated symbol (the later row wins) and a NULL symbol.
    rows = spark.createDataFrame(
        [(1, "AAA", 11.0, 9.0, 10.0, 10.5), (2, "AAA", 12.0, 9.5, 10.0, 11.0),
         (3, None, 1.0, 1.0, 1.0, 1.0), (4, "BBB", float("nan"), None, 1.0, 1.0)],
        "seq int, symbol string, high double, low double, open double, close double")
    path = work_path(spark, "pred")
    rejects = write_predicted_prices(spark, rows, path, order_col="seq")
    assert rejects.count() == 1
    table = {r[0]: r for r in _table(spark, path)}
    assert table["AAA"][1:5] == (12.0, 9.5, 10.0, 11.0)
    assert table["BBB"][2] is None and table["BBB"][1] != table["BBB"][1]
    assert all(0 <= r[5] < 16 for r in table.values())
    before = _table(spark, path)
    write_predicted_prices(spark, rows, path, order_col="seq")
    assert repr(_table(spark, path)) == repr(before)
    # A later write replaces only the symbols it carries.
    write_predicted_prices(spark, spark.createDataFrame([("AAA", 1.0, 1.0, 1.0, 1.0)],
                                                        "symbol string, high double, low double, open double, close double"), path)
    after = {r[0]: r for r in _table(spark, path)}
    assert after["AAA"][1:5] == (1.0, 1.0, 1.0, 1.0) and "BBB" in after
    assert spark.read.parquet(path).filter(F.col("bucket").isNull()).count() == 0

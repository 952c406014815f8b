import datetime as dt
import math
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotelake.functions.columns import parse_decimal, parse_measure
from quotelake.functions.messages import encode_bars, encode_ticks, tick_natural_id, typed_ticks
from quotelake.schemas import TOPIC_SCHEMA
from quotelake.session import work_path
from quotelake.sinks.bar_table import create_bar_table, declare_bar_table
from quotelake.sources.line_files import backfill_csv_scan, landing_csv_scan, read_line_files


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_csv_scans_on_real_files(spark):
    root = _local(work_path(spark, "csv"))
    # Made-up landed and backfill files.
    _write(f"{root}/landing/2024/1/15/1705300000-c0.csv",
           "Symbol, Open, High, Low, Close, Volume, Trading date\n"
           "AAA,100.0,130.0,95.0,125.0,5000,2024-01-15T00:00:00.000Z\n"
           "NNN,nan,12.0,9.0,11.0,200,2024-01-15T00:00:00.000Z\n")
    _write(f"{root}/backfill/a.csv",
           "Open,High,Low,Close,Volume,Tradingdate,Stockcode,Note\n"
           '100.0,155.0,95.0,150.0,,2024-01-15T00:00:00.000Z,AAA,"a, b"\n'
           "10.0,11.0,9.0,11.0,700,2024-01-15,EEE,new\n")
    land = {r.symbol: r for r in landing_csv_scan(spark, f"{root}/landing").collect()}
    assert land["AAA"].close == 125.0 and math.isnan(land["NNN"].open)
    assert land["AAA"].trading_date == dt.datetime(2024, 1, 15)
    back = {r.symbol: r for r in backfill_csv_scan(spark, f"{root}/backfill").collect()}
    assert back["AAA"].close == 150.0 and back["AAA"].volume is None
    assert back["EEE"].trading_date == dt.datetime(2024, 1, 15)
    lines = read_line_files(spark, f"{root}/landing").orderBy("line_no").collect()
    assert [r.line_no for r in lines] == [1, 2, 3] and lines[0].line.startswith("Symbol, Open")


def test_typed_ticks_and_ids(spark):
    # Made-up tick messages, including a short line and an old-sender line.
    msgs = [(None, bytearray(b"AAA,125.0,100,25.0,0.25,0.0,0.0,True,1.0,09:15:00"), "t", 0, 1, dt.datetime(2024, 1, 15), 0),
            (None, bytearray(b"BBB,150.0,300,-50.0,-0.25,10.0,20.0,1.0,-1.0,14:45:01"), "t", 0, 2, dt.datetime(2024, 1, 15), 0),
            (None, bytearray(b"CCC,50.0,100"), "t", 0, 3, dt.datetime(2024, 1, 15), 0)]
    typed = tick_natural_id(typed_ticks(spark.createDataFrame(msgs, TOPIC_SCHEMA))).orderBy("offset").collect()
    assert [r.hl for r in typed] == [1.0, 1.0, None]
    assert [r.doc_id for r in typed] == ["AAA_09:15:00", "BBB_14:45:01", None]


def test_declare_bar_table(spark):
    loc = work_path(spark, "declared")
    create_bar_table(spark, loc, spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "stock_bars.parquet")))
    name = "bars_" + loc.rsplit("-", 1)[-1]
    declare_bar_table(spark, name, loc)
    assert spark.table(name).count() > 0
    spark.sql(f"DROP TABLE {name}")


finite = st.floats(allow_nan=False, allow_infinity=False, width=64)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.text(alphabet="ABCXYZ", min_size=1, max_size=8), finite, finite,
                          st.one_of(st.none(), finite), st.booleans()), min_size=1, max_size=5))
def test_encode_then_parse_round_trip(spark_session_for_hypothesis, rows):
    spark = spark_session_for_hypothesis
    df = spark.createDataFrame([(s, o, h, v, b) for s, o, h, v, b in rows],
                               "symbol string, price double, volume double, cp double, hl boolean")
    for c in ("rcp", "ba", "sa", "pcp"):
        df = df.withColumn(c, F.lit(None).cast("double"))
    df = df.withColumn("time", F.lit("09:00:00"))
    enc = encode_ticks(df).select("price", "volume", "cp", "hl", F.split(F.col("value").cast("string"), ",", -1).alias("p"))
    back = enc.select("price", "volume", "cp", "hl", parse_decimal(F.get("p", 1)).alias("p1"),
                      parse_decimal(F.get("p", 2)).alias("p2"), parse_decimal(F.get("p", 3)).alias("p3"),
                      parse_measure(F.get("p", 7)).alias("p7")).collect()
    for r in back:
        assert r.p1 == r.price and r.p2 == r.volume and r.p3 == r.cp
        assert r.p7 == (1.0 if r.hl else 0.0)
    bars = encode_bars(df.select("symbol", F.col("price").alias("open"), F.col("price").alias("high"),
                                 F.col("price").alias("low"), F.col("price").alias("close"), "volume",
                                 F.lit("2024-01-15T00:00:00.000Z").alias("trading_date")))
    for r in bars.select("open", F.split(F.col("value").cast("string"), ",", -1).alias("p")).collect():
        assert float(r.p[1]) == r.open and len(r.p) == 7

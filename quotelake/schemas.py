"""Schemas, column orders and fixed texts of the quote workload."""

from __future__ import annotations

from pyspark.sql import types as T

# The seven stored bar columns, in the stored table's order.
BAR_COLUMNS = ["symbol", "trading_date", "high", "low", "open", "close", "volume"]
PRICE_COLUMNS = ["open", "high", "low", "close"]
VALUE_COLUMNS = ["open", "high", "low", "close", "volume"]

BAR_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("trading_date", T.TimestampType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
])

# Predicted next-day prices, keyed by symbol.
PREDICTED_COLUMNS = ["symbol", "high", "low", "open", "close"]

# Columns of a message topic as Spark's Kafka source gives them.
TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Field order of a bar message line.
BAR_LINE_FIELDS = ["symbol", "open", "high", "low", "close", "volume", "trading_date"]

# Field order of a tick message line (wire order).
TICK_FIELDS = ["symbol", "price", "volume", "cp", "rcp", "ba", "sa", "hl", "pcp", "time"]
TICK_MEASURES = ["price", "volume", "cp", "rcp", "ba", "sa", "hl", "pcp"]

# Header line of every landed CSV file, leading spaces included.
LANDING_HEADER = "Symbol, Open, High, Low, Close, Volume, Trading date"

# Landing header names (trimmed) mapped to stored column names.
LANDING_NAMES = {
    "Symbol": "symbol", "Open": "open", "High": "high", "Low": "low",
    "Close": "close", "Volume": "volume", "Trading date": "trading_date",
}

# Backfill header names mapped to stored column names.
BACKFILL_NAMES = {
    "Stockcode": "symbol", "Open": "open", "High": "high", "Low": "low",
    "Close": "close", "Volume": "volume", "Tradingdate": "trading_date",
}

# Exchange local time is UTC+7 all year (no daylight saving).
EXCHANGE_UTC_OFFSET_HOURS = 7

# Reply-table schemas (quote-service calls and their answers).
BAR_REPLY_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("range_from", T.LongType()),
    T.StructField("range_to", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])

"""Codecs for topic messages: decode bytes, split lines, encode lines.

A bar message is ``symbol,open,high,low,close,volume,tradingDate`` and a tick
message ``symbol,price,volume,cp,rcp,ba,sa,hl,pcp,time``, both unquoted
UTF-8 text. Splitting is one ``split`` followed by ``get``, which gives NULL
for a missing field instead of failing, so short lines never raise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.columns import parse_measure
from quotelake.schemas import TICK_FIELDS, TICK_MEASURES


def decoded_text(value: str = "value") -> Column:
    """Message bytes as text (no validation; see :func:`is_valid_text`)."""
    return F.col(value).cast("string")


def is_valid_text(value: str = "value") -> Column:
    """True when the message bytes are valid UTF-8; False for NULL too."""
    return F.coalesce(F.is_valid_utf8(F.col(value).cast("string")), F.lit(False))


def decode_messages(messages: DataFrame, value: str = "value") -> DataFrame:
    """Add ``valid`` and ``text`` (NULL when the bytes are not valid UTF-8)."""
    return (messages.withColumn("valid", is_valid_text(value))
            .withColumn("text", F.when(F.col("valid"), decoded_text(value))))


def split_fields(text: Column | str, names: list[str]) -> list[Column]:
    """Split text on commas into named fields; missing fields are NULL, extras dropped."""
    t = F.col(text) if isinstance(text, str) else text
    parts = F.split(t, ",", -1)
    return [F.get(parts, i).alias(name) for i, name in enumerate(names)]


def split_ticks(messages: DataFrame, text: str = "text") -> DataFrame:
    """Add the ten tick fields as text, in wire order."""
    return messages.select("*", *split_fields(text, TICK_FIELDS))


def typed_tick_columns() -> list[Column]:
    """The eight tick measures as doubles ('nan' NaN, 'True' 1, 'False' 0, other text NULL)."""
    return [parse_measure(F.col(m)).alias(m) for m in TICK_MEASURES]


def encode_line(columns: list[Column]) -> Column:
    """Join fields with commas, NULL as an empty field, as UTF-8 bytes.

    Doubles print in Spark's text form (``1.2345678E7``), which parses back
    to the same value.
    """
    return F.encode(F.concat_ws(",", *[F.coalesce(c.cast("string"), F.lit("")) for c in columns]), "UTF-8")


def bool_text(c: Column) -> Column:
    """A boolean as ``True`` or ``False``; NULL stays NULL."""
    return F.when(c, F.lit("True")).when(~c, F.lit("False"))


def encode_bars(bars: DataFrame) -> DataFrame:
    """Bar rows as message values: ``symbol,open,high,low,close,volume,trading_date``."""
    cols = ["symbol", "open", "high", "low", "close", "volume", "trading_date"]
    return bars.withColumn("value", encode_line([F.col(c) for c in cols]))


def encode_ticks(ticks: DataFrame) -> DataFrame:
    """Tick rows as message values in wire order; a boolean ``hl`` prints as True or False."""
    hl = F.col("hl")
    hl_text = bool_text(hl) if dict(ticks.dtypes).get("hl") == "boolean" else hl
    cols = [F.col("symbol"), F.col("price"), F.col("volume"), F.col("cp"), F.col("rcp"), F.col("ba"),
            F.col("sa"), hl_text, F.col("pcp"), F.col("time")]
    return ticks.withColumn("value", encode_line(cols))


def tick_natural_id(ticks: DataFrame) -> DataFrame:
    """Add ``doc_id = {symbol}_{time}``, the natural id of a trade."""
    return ticks.withColumn("doc_id", F.concat(F.col("symbol"), F.lit("_"), F.col("time")))


def typed_ticks(messages: DataFrame) -> DataFrame:
    """Tick messages as two texts (symbol, time) and eight nullable doubles, in wire order."""
    base = messages.filter(is_valid_text("value")).select(
        *[c for c in messages.columns if c != "value"], F.split(decoded_text("value"), ",", -1).alias("parts"))
    fields = [F.get(F.col("parts"), i).alias(name) for i, name in enumerate(TICK_FIELDS)]
    split = base.select(*[c for c in base.columns if c != "parts"], *fields)
    return split.select(*[c for c in split.columns if c not in TICK_MEASURES], *typed_tick_columns())

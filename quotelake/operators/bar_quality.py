"""Validation of stored bars against price and volume rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.columns import is_number
from quotelake.schemas import PRICE_COLUMNS

# Check names, in the order they are tested and listed.
CHECKS = ["null_price", "nan_price", "nonpositive_price", "high_below_low",
          "outside_range", "null_volume", "negative_volume"]


def _num(c):
    return is_number(c)


def _gt(a, b):
    return _num(a) & _num(b) & (F.col(a) > F.col(b))


def bar_checks(bars: DataFrame) -> DataFrame:
    """Add ``reasons`` (failed checks, in order) and ``ok`` to every bar.

    A comparison only fails when all of its operands are numbers.
    """
    p = PRICE_COLUMNS
    failed = {
        "null_price": F.greatest(*[F.col(c).isNull() for c in p]),
        "nan_price": F.greatest(*[F.coalesce(F.isnan(c), F.lit(False)) for c in p]),
        "nonpositive_price": F.greatest(*[_num(c) & (F.col(c) <= 0) for c in p]),
        "high_below_low": _gt("low", "high"),
        "outside_range": _gt("open", "high") | _gt("low", "open") | _gt("close", "high") | _gt("low", "close"),
        "null_volume": ~_num("volume"),
        "negative_volume": _num("volume") & (F.col("volume") < 0),
    }
    reasons = F.filter(F.array(*[F.when(failed[name], F.lit(name)) for name in CHECKS]),
                       lambda x: x.isNotNull())
    return bars.withColumn("reasons", reasons).withColumn("ok", F.size("reasons") == 0)


def bar_quality_check(bars: DataFrame) -> DataFrame:
    """One row per bar: key, ``ok`` and the list of failed checks."""
    return bar_checks(bars).select("symbol", "trading_date", "ok", "reasons")


def write_quality_split(bars: DataFrame, validated_path: str, quarantine_path: str) -> DataFrame:
    """Write passing bars to a validated table and failing ones, with reasons, to quarantine.

    The checked rows are computed once and reused by both writes.
    """
    checked = bar_checks(bars).persist()
    try:
        checked.filter("ok").drop("ok", "reasons").write.mode("overwrite").parquet(validated_path)
        checked.filter("NOT ok").drop("ok").write.mode("overwrite").parquet(quarantine_path)
    finally:
        checked.unpersist()
    return bar_quality_check(bars)

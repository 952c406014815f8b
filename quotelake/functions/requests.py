"""Quote-service request builders: date windows and URLs, as column expressions."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Exchange time zone (UTC+7, no daylight saving).
EXCHANGE_ZONE = "Asia/Ho_Chi_Minh"


def local_midnight_epoch(day: dt.date, zone: str) -> int:
    """Epoch seconds of local midnight starting ``day`` in ``zone``."""
    return int(dt.datetime.combine(day, dt.time(0), tzinfo=ZoneInfo(zone)).timestamp())


def request_window(as_of: dt.date, zone: str = EXCHANGE_ZONE) -> tuple[int, int]:
    """Yesterday's and today's local midnight, as epoch seconds."""
    return (local_midnight_epoch(as_of - dt.timedelta(days=1), zone),
            local_midnight_epoch(as_of, zone))


def with_request_windows(universe: DataFrame, days: list[dt.date], zone: str = EXCHANGE_ZONE) -> DataFrame:
    """One row per symbol and as-of day, with ``as_of``, ``range_from`` and ``range_to``.

    ``days`` is a short, calendar-sized list; each symbol is paired with
    each day by exploding a literal array, not by a join.
    """
    windows = [F.struct(F.lit(d).alias("as_of"), F.lit(request_window(d, zone)[0]).alias("range_from"),
                        F.lit(request_window(d, zone)[1]).alias("range_to")) for d in days]
    exploded = universe.select("symbol", F.explode(F.array(*windows)).alias("w"))
    return exploded.select("symbol", "w.as_of", "w.range_from", "w.range_to")


def daily_request_url(base_url: str) -> Column:
    """The daily-bar request: ticker, type=stock, resolution=D, from and to."""
    return F.format_string(f"{base_url}?ticker=%s&type=stock&resolution=D&from=%d&to=%d",
                           F.url_encode("symbol"), F.col("range_from"), F.col("range_to"))


def intraday_request_url(base_url: str) -> Column:
    """The intraday request: symbol in the path, page and size; ``headIndex=-1`` on weekends."""
    url = F.format_string(f"{base_url}/%s?page=%d&size=%d", F.url_encode("symbol"),
                          F.col("page"), F.col("page_size"))
    weekend = F.weekday(F.col("as_of")) > 4
    return F.when(weekend, F.concat(url, F.lit("&headIndex=-1"))).otherwise(url)

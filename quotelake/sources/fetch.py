"""Calling the quote service from Spark tasks, in parallel, without stopping on errors.

Requests are rows; ``fetch`` deals them over tasks, as many as their number asks for, and
runs a transport inside ``mapInPandas``. A limit of calls a second is shared among the tasks that run at a time.
Every request yields exactly one response row with the HTTP status, body
and error text, so one failing symbol never stops the others. Spark may run
a task twice, so responses should be stored before they are parsed.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame

RESPONSE_SCHEMA = ("symbol string, url string, http_status int, body string, error string, "
                   "fetched_at timestamp, attempts int")

Transport = Callable[[dict], tuple]

#: Requests that one task makes, unless the number of tasks is given.
REQUESTS_A_TASK = 250


def http_transport(timeout: float = 10.0) -> Transport:
    """A transport that GETs ``row['url']``; returns (status, body)."""
    def call(row: dict) -> tuple:
        try:
            with urllib.request.urlopen(row["url"], timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as exc:
            return exc.code, exc.read().decode("utf-8", errors="replace")
    return call


def _call_with_retries(transport: Transport, row: dict, retries: int, backoff: float):
    last_error = None
    for attempt in range(1, retries + 2):
        try:
            status, body = transport(row)
            if status is not None and int(status) in (429, 502, 503, 504) and attempt <= retries:
                time.sleep(backoff * attempt)
                continue
            return status, body, None, attempt
        except Exception as exc:
            last_error = f"{type(exc).__name__}: {exc}"
            if attempt <= retries:
                time.sleep(backoff * attempt)
    return None, None, last_error, retries + 1


def _paced(transport: Transport, pause: float) -> Transport:
    """``transport`` with at least ``pause`` seconds from the start of one call to that of the next."""
    due = 0.0

    def call(row: dict) -> tuple:
        nonlocal due
        now = time.monotonic()
        if due > now:
            time.sleep(due - now)
        due = max(due, now) + pause
        return transport(row)

    return call


def fetch(requests: DataFrame, transport_factory: Callable[[], Transport], parallelism: int | None = None,
          retries: int = 2, backoff: float = 0.5, calls_per_second: float | None = None) -> DataFrame:
    """One response row per request row (needs ``symbol`` and ``url`` columns).

    ``parallelism`` is the number of tasks; by default each gets some hundred requests.

    ``transport_factory`` is called once per task, so connections and
    clients are built on the executor, never shipped from the driver.
    """
    tasks = parallelism or max(1, -(-requests.count() // REQUESTS_A_TASK))
    callers = min(tasks, requests.sparkSession.sparkContext.defaultParallelism)
    pause = callers / calls_per_second if calls_per_second else 0.0

    def run(batches):
        transport = _paced(transport_factory(), pause)
        for pdf in batches:
            out = []
            for row in pdf.to_dict("records"):
                status, body, error, attempts = _call_with_retries(transport, row, retries, backoff)
                out.append({"symbol": row["symbol"], "url": row["url"],
                            "http_status": None if status is None else int(status), "body": body,
                            "error": error, "fetched_at": pd.Timestamp.now(tz="UTC").tz_localize(None),
                            "attempts": attempts})
            yield pd.DataFrame(out, columns=["symbol", "url", "http_status", "body", "error",
                                             "fetched_at", "attempts"])

    return requests.repartition(tasks).mapInPandas(run, RESPONSE_SCHEMA)


def fetch_daily_bars(universe: DataFrame, days: list, base_url: str,
                     transport_factory: Callable[[], Transport] | None = None, parallelism: int | None = None,
                     retries: int = 2, calls_per_second: float | None = None) -> DataFrame:
    """One daily-bar call per symbol and as-of day (yesterday's to today's local midnight)."""
    from quotelake.functions.requests import daily_request_url, with_request_windows
    requests = with_request_windows(universe, days).withColumn("url", daily_request_url(base_url))
    return fetch(requests, transport_factory or http_transport, parallelism, retries, calls_per_second=calls_per_second)


def fetch_intraday_ticks(universe: DataFrame, as_of, base_url: str, page: int = 0, size: int = 1,
                         transport_factory: Callable[[], Transport] | None = None, parallelism: int | None = None,
                         retries: int = 2, calls_per_second: float | None = None) -> DataFrame:
    """One intraday call per symbol for one page of its latest trades."""
    from pyspark.sql import functions as F

    from quotelake.functions.requests import intraday_request_url
    requests = universe.select("symbol", F.lit(as_of).cast("date").alias("as_of"),
                               F.lit(page).alias("page"), F.lit(size).alias("page_size"))
    requests = requests.withColumn("url", intraday_request_url(base_url))
    return fetch(requests, transport_factory or http_transport, parallelism, retries, calls_per_second=calls_per_second)

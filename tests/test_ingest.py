import datetime as dt
import json
import math
import os
import re

import pytest

from quotelake.plans import ingest

ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$")


def _ci(obj, name):
    for k, v in obj.items():
        if k.lower() == name.lower():
            return v
    return None


def _num(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def _instant(text):
    if not isinstance(text, str) or not ISO.match(text):
        return None
    return dt.datetime.fromisoformat(text).astimezone(dt.timezone.utc).replace(tzinfo=None)


def _key(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_end_of_day_ingest_brute_force(spark, folder):
    t = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    read = lambda name: spark.read.parquet(os.path.join(t, f"{name}.parquet")).toPandas()
    universe = {s.strip() for s in read("symbol_lines")["line"] if s.strip()}
    table = {}
    for r in spark.read.parquet(os.path.join(t, "stock_bars.parquet")).collect():
        table[(r.symbol, r.trading_date)] = (r.high, r.low, r.open, r.close, r.volume)
    winners = {}
    for r in read("bar_replies").itertuples():
        if r.symbol not in universe or r.body is None:
            continue
        try:
            doc = json.loads(r.body)
        except ValueError:
            continue
        data = _ci(doc, "data") if isinstance(doc, dict) else None
        if not isinstance(data, list) or not data or not isinstance(data[0], dict):
            continue
        rec = data[0]
        td = _ci(rec, "tradingDate")
        ts = _instant(None if td is None else str(td))
        if ts is None:
            continue
        order = (r.requested_at.to_pydatetime(), r.request_id)
        vals = tuple(_num(_ci(rec, k)) for k in ("high", "low", "open", "close", "volume"))
        key = (r.symbol, ts)
        if key not in winners or winners[key][0] < order:
            winners[key] = (order, vals)
    for key, (_, vals) in winners.items():
        table[key] = vals
    want = sorted((s, d, *map(_key, v)) for (s, d), v in table.items())
    got = sorted((r.symbol, r.trading_date, *map(_key, (r.high, r.low, r.open, r.close, r.volume)))
                 for r in ingest.end_of_day_ingest(spark, t).collect())
    assert got == want

-- Official bars, and one bar from ticks wherever a listed symbol has no official bar for a local day.
WITH universe AS (
  SELECT DISTINCT regexp_replace(line, '^\s+|\s+$', '', 'g') AS symbol FROM symbol_lines
  WHERE length(regexp_replace(line, '^\s+|\s+$', '', 'g')) > 0
), b AS (
  SELECT "partition", "offset", "timestamp", string_split(try(decode(value)), ',') AS f FROM bar_feed WHERE try(decode(value)) IS NOT NULL
), sent_bars AS (
  SELECT f[1] AS symbol, CAST(f[7] AS TIMESTAMPTZ) AS trading_date,
         list_transform([f[3], f[4], f[2], f[5], f[6]], lambda x: CASE WHEN x = 'nan' THEN 'nan'::DOUBLE WHEN regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(x AS DOUBLE) END) AS v
  FROM b WHERE f[1] <> '' AND regexp_full_match(f[7], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)')
  QUALIFY row_number() OVER (PARTITION BY f[1], CAST(f[7] AS TIMESTAMPTZ) ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
), official AS (
  SELECT symbol, trading_date, v[1] AS high, v[2] AS low, v[3] AS open, v[4] AS close, v[5] AS volume FROM sent_bars
  UNION ALL
  SELECT DISTINCT symbol, trading_date, high, low, open, close, volume FROM stock_bars ANTI JOIN sent_bars USING (symbol, trading_date)
), m AS (
  SELECT "partition", "offset", "timestamp", value, string_split(try(decode(value)), ',') AS f
  FROM tick_feed WHERE try(decode(value)) IS NOT NULL
), u AS (
  SELECT "partition", "offset", "timestamp", value, f[1] AS symbol, CAST(f[10] AS TIME) AS time,
         CASE WHEN regexp_full_match(f[2], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(f[2] AS DOUBLE) END AS price,
         CASE WHEN regexp_full_match(f[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(f[3] AS DOUBLE) END AS volume,
         timezone('UTC', "timestamp") + INTERVAL 7 HOUR AS sent
  FROM m WHERE length(f[1]) > 0 AND regexp_full_match(f[10], '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
), d AS (
  SELECT *, CAST(sent AS DATE) - CASE WHEN CAST(sent AS TIME) < time THEN 1 ELSE 0 END AS trade_day
  FROM u WHERE price > 0 AND volume >= 0
  QUALIFY row_number() OVER (PARTITION BY trade_day, value ORDER BY "timestamp", "partition", "offset") = 1
), traded AS (
  SELECT symbol, trade_day, max(price) AS high, min(price) AS low,
         first(price ORDER BY time, "timestamp", "partition", "offset") AS open,
         first(price ORDER BY time DESC, "timestamp" DESC, "partition" DESC, "offset" DESC) AS close, sum(volume) AS volume
  FROM d SEMI JOIN universe USING (symbol) GROUP BY symbol, trade_day
)
SELECT *, false AS provisional FROM official
UNION ALL
SELECT symbol, timezone('UTC', CAST(trade_day AS TIMESTAMP)), high, low, open, close, volume, true FROM traded t
WHERE NOT EXISTS (SELECT 1 FROM official o WHERE o.symbol = t.symbol
                  AND CAST(timezone('UTC', o.trading_date) + INTERVAL 7 HOUR AS DATE) = t.trade_day)

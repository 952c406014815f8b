-- Per trade day and symbol: session minutes with no usable tick and the longest silent run.
WITH m AS (
  SELECT "partition", "offset", "timestamp", value, try(decode(value)) AS text FROM tick_feed
), p AS (
  SELECT *, string_split(text, ',') AS f FROM m WHERE text IS NOT NULL
), u0 AS (
  SELECT "partition", "offset", "timestamp", value, f[1] AS symbol, f[10] AS time,
         CASE WHEN regexp_full_match(f[2], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(f[2] AS DOUBLE) END AS price,
         CASE WHEN regexp_full_match(f[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(f[3] AS DOUBLE) END AS volume,
         CAST(timezone('UTC', "timestamp") AS DATE) AS trade_day
  FROM p
  WHERE length(f[1]) > 0 AND regexp_full_match(f[10], '[0-9]{2}:[0-9]{2}:[0-9]{2}')
), u AS (
  SELECT *, epoch_us(CAST(trade_day AS TIMESTAMP))
            + (CAST(split_part(time, ':', 1) AS BIGINT) * 3600 + CAST(split_part(time, ':', 2) AS BIGINT) * 60
               + CAST(split_part(time, ':', 3) AS BIGINT) - 7 * 3600) * 1000000 AS trade_us
  FROM u0 WHERE price > 0 AND volume >= 0
)
, s AS (
  SELECT trade_day, symbol,
         CAST(split_part(time, ':', 1) AS INTEGER) * 60 + CAST(split_part(time, ':', 2) AS INTEGER) AS m
  FROM u
), slots AS (
  SELECT trade_day, symbol,
         CASE WHEN m >= 540 AND m < 690 THEN m - 540 WHEN m >= 780 AND m < 870 THEN m - 780 + 150 END AS slot
  FROM s
), days AS (SELECT DISTINCT trade_day, symbol FROM slots),
act AS (SELECT DISTINCT trade_day, symbol, slot FROM slots WHERE slot IS NOT NULL),
gaps AS (
  SELECT trade_day, symbol, slot,
         slot - coalesce(lag(slot) OVER w, -1) - 1 AS gap,
         CASE WHEN lead(slot) OVER w IS NULL THEN 239 - slot END AS tail
  FROM act WINDOW w AS (PARTITION BY trade_day, symbol ORDER BY slot)
), per AS (
  SELECT trade_day, symbol, count(*) AS active, greatest(max(gap), max(tail)) AS longest FROM gaps GROUP BY 1, 2
)
SELECT days.trade_day, days.symbol, CAST(coalesce(active, 0) AS INTEGER) AS active_minutes,
       CAST(240 - coalesce(active, 0) AS INTEGER) AS silent_minutes, CAST(coalesce(longest, 240) AS INTEGER) AS longest_silence
FROM days LEFT JOIN per USING (trade_day, symbol)

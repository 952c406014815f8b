-- Daily bars built from ticks against the last bar message per UTC+7 day and symbol.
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
), d AS (
  SELECT * FROM u
  QUALIFY row_number() OVER (PARTITION BY trade_day, value ORDER BY "timestamp", "partition", "offset") = 1
)
, tb AS (
  SELECT trade_day AS day, symbol, max(price) AS tick_high, min(price) AS tick_low,
         first(price ORDER BY time DESC, "timestamp" DESC, "partition" DESC, "offset" DESC) AS tick_close,
         sum(volume) AS tick_volume
  FROM d GROUP BY 1, 2
), bm AS (
  SELECT "partition", "offset", "timestamp", string_split(try(decode(value)), ',') AS f
  FROM bar_feed WHERE try(decode(value)) IS NOT NULL
), bp AS (
  SELECT "partition", "offset", "timestamp", f[1] AS symbol,
         list_transform([f[3], f[4], f[5], f[6]], lambda x:
           CASE WHEN lower(x) = 'nan' THEN 'nan'::DOUBLE
                WHEN regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(x AS DOUBLE) END) AS v,
         CAST(timezone('UTC', CAST(f[7] AS TIMESTAMPTZ)) + INTERVAL 7 HOUR AS DATE) AS day
  FROM bm
  WHERE regexp_full_match(f[7], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)')
), fb AS (
  SELECT day, symbol, v[1] AS feed_high, v[2] AS feed_low, v[3] AS feed_close, v[4] AS feed_volume FROM bp
  QUALIFY row_number() OVER (PARTITION BY day, symbol ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
)
SELECT day, symbol, tick_high, feed_high, tick_low, feed_low, tick_close, feed_close, tick_volume, feed_volume,
       coalesce(tick_high = feed_high AND tick_low = feed_low AND tick_close = feed_close AND tick_volume = feed_volume
                AND CAST(feed_high AS VARCHAR) <> 'nan' AND CAST(feed_low AS VARCHAR) <> 'nan'
                AND CAST(feed_close AS VARCHAR) <> 'nan' AND CAST(feed_volume AS VARCHAR) <> 'nan', false) AS matches
FROM tb JOIN fb USING (day, symbol)

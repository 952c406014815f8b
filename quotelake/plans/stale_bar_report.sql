-- Bar messages whose bar's UTC+7 day is before the UTC+7 day they were sent.
WITH m AS (
  SELECT "partition", "offset", "timestamp", string_split(try(decode(value)), ',') AS f
  FROM bar_feed WHERE try(decode(value)) IS NOT NULL
), t AS (
  SELECT "partition", "offset", f[1] AS symbol,
         CAST(timezone('UTC', CAST(f[7] AS TIMESTAMPTZ)) + INTERVAL 7 HOUR AS DATE) AS trading_day,
         CAST(timezone('UTC', "timestamp") + INTERVAL 7 HOUR AS DATE) AS send_day
  FROM m
  WHERE regexp_full_match(f[7], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)')
)
SELECT "partition", "offset", symbol, trading_day, send_day, CAST(send_day - trading_day AS INTEGER) AS lag_days
FROM t WHERE trading_day < send_day

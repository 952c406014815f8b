-- Per UTC day: bars, distinct symbols, total numeric volume and mean numeric change.
WITH b AS (
  SELECT CAST(timezone('UTC', trading_date) AS DATE) AS trade_day, symbol, volume,
         (close - open) / NULLIF(open, 0) * 100 AS change
  FROM stock_bars
)
SELECT trade_day, count(*) AS bars, count(DISTINCT symbol) AS symbols,
       sum(volume) FILTER (WHERE NOT (CAST(volume AS VARCHAR) IN ('nan', '-nan'))) AS total_volume,
       avg(change) FILTER (WHERE NOT (CAST(change AS VARCHAR) IN ('nan', '-nan'))) AS avg_change
FROM b GROUP BY trade_day

-- Per UTC day: bars that rose, fell, stayed flat or are undefined.
WITH b AS (
  SELECT CAST(timezone('UTC', trading_date) AS DATE) AS trade_day, open, close,
         open IS NOT NULL AND close IS NOT NULL AND NOT (CAST(open AS VARCHAR) IN ('nan', '-nan')) AND NOT (CAST(close AS VARCHAR) IN ('nan', '-nan')) AS defined
  FROM stock_bars
)
SELECT trade_day,
       count(*) FILTER (WHERE defined AND close > open) AS advancers,
       count(*) FILTER (WHERE defined AND close < open) AS decliners,
       count(*) FILTER (WHERE defined AND close = open) AS unchanged,
       count(*) FILTER (WHERE NOT defined) AS undefined,
       count(*) AS total
FROM b GROUP BY trade_day

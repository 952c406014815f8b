-- Per calendar week: symbols whose weekly bar rose, fell, stayed flat or is undefined.
WITH b AS (
  SELECT *, CAST(date_trunc('week', CAST(timezone('UTC', trading_date) AS DATE)) AS DATE) AS week_start
  FROM stock_bars
)
, w AS (
SELECT symbol, week_start,
       arg_min(open, trading_date) FILTER (WHERE open IS NOT NULL AND NOT (CAST(open AS VARCHAR) IN ('nan', '-nan'))) AS open,
       max(high) FILTER (WHERE NOT (CAST(high AS VARCHAR) IN ('nan', '-nan'))) AS high,
       min(low) FILTER (WHERE NOT (CAST(low AS VARCHAR) IN ('nan', '-nan'))) AS low,
       arg_max(close, trading_date) FILTER (WHERE close IS NOT NULL AND NOT (CAST(close AS VARCHAR) IN ('nan', '-nan'))) AS close,
       sum(volume) FILTER (WHERE NOT (CAST(volume AS VARCHAR) IN ('nan', '-nan'))) AS volume,
       CAST(count(*) AS INTEGER) AS days
FROM b GROUP BY symbol, week_start
)
SELECT week_start,
       count(*) FILTER (WHERE open IS NOT NULL AND close IS NOT NULL AND close > open) AS advancers,
       count(*) FILTER (WHERE open IS NOT NULL AND close IS NOT NULL AND close < open) AS decliners,
       count(*) FILTER (WHERE open IS NOT NULL AND close IS NOT NULL AND close = open) AS unchanged,
       count(*) FILTER (WHERE open IS NULL OR close IS NULL) AS undefined,
       count(*) AS symbols
FROM w GROUP BY week_start

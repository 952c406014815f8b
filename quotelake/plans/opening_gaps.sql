-- Bars that opened at least 3% away from the previous close.
WITH p AS (
  SELECT symbol, trading_date, open,
         lag(close) OVER (PARTITION BY symbol ORDER BY trading_date) AS prev_close
  FROM stock_bars
), g AS (
  SELECT *, (open - prev_close) / prev_close * 100 AS gap FROM p
  WHERE open IS NOT NULL AND NOT (CAST(open AS VARCHAR) IN ('nan', '-nan')) AND open <> 0
    AND prev_close IS NOT NULL AND NOT (CAST(prev_close AS VARCHAR) IN ('nan', '-nan')) AND prev_close <> 0
)
SELECT symbol, trading_date, prev_close, open, gap, CASE WHEN gap > 0 THEN 'up' ELSE 'down' END AS direction
FROM g WHERE abs(gap) >= 3

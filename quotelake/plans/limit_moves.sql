-- Bars whose close moved at least 6.5% against the previous close.
WITH p AS (
  SELECT symbol, trading_date, close,
         lag(close) OVER (PARTITION BY symbol ORDER BY trading_date) AS prev_close
  FROM stock_bars
), g AS (
  SELECT *, (close - prev_close) / prev_close * 100 AS ret FROM p
  WHERE close IS NOT NULL AND NOT (CAST(close AS VARCHAR) IN ('nan', '-nan')) AND close <> 0
    AND prev_close IS NOT NULL AND NOT (CAST(prev_close AS VARCHAR) IN ('nan', '-nan')) AND prev_close <> 0
)
SELECT symbol, trading_date, prev_close, close, ret, CASE WHEN ret > 0 THEN 'ceiling' ELSE 'floor' END AS direction
FROM g WHERE abs(ret) >= 6.5

-- Each symbol's largest peak-to-trough fall of a positive numeric close.
WITH u AS (
  SELECT symbol, trading_date, close,
         max(close) OVER (PARTITION BY symbol ORDER BY trading_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM stock_bars WHERE close IS NOT NULL AND NOT (CAST(close AS VARCHAR) IN ('nan', '-nan')) AND close > 0
), d AS (SELECT *, (peak - close) / peak * 100 AS dd FROM u),
t AS (
  SELECT symbol, dd AS max_drawdown, trading_date AS trough, peak,
         row_number() OVER (PARTITION BY symbol ORDER BY dd DESC, trading_date) AS k FROM d
)
SELECT t.symbol, t.max_drawdown,
       CASE WHEN t.max_drawdown > 0 THEN (SELECT min(u.trading_date) FROM u WHERE u.symbol = t.symbol
             AND u.close = t.peak AND u.trading_date <= t.trough) END AS peak_date,
       CASE WHEN t.max_drawdown > 0 THEN t.trough END AS trough_date
FROM t WHERE k = 1

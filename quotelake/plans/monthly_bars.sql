-- One OHLCV bar per symbol and UTC calendar month, ignoring NULL and NaN values.
WITH b AS (
  SELECT *, CAST(date_trunc('month', CAST(timezone('UTC', trading_date) AS DATE)) AS DATE) AS month_start
  FROM stock_bars
)
SELECT symbol, month_start,
       arg_min(open, trading_date) FILTER (WHERE open IS NOT NULL AND NOT (CAST(open AS VARCHAR) IN ('nan', '-nan'))) AS open,
       max(high) FILTER (WHERE NOT (CAST(high AS VARCHAR) IN ('nan', '-nan'))) AS high,
       min(low) FILTER (WHERE NOT (CAST(low AS VARCHAR) IN ('nan', '-nan'))) AS low,
       arg_max(close, trading_date) FILTER (WHERE close IS NOT NULL AND NOT (CAST(close AS VARCHAR) IN ('nan', '-nan'))) AS close,
       sum(volume) FILTER (WHERE NOT (CAST(volume AS VARCHAR) IN ('nan', '-nan'))) AS volume,
       CAST(count(*) AS INTEGER) AS days
FROM b GROUP BY symbol, month_start

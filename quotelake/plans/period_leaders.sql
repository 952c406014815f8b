-- Ten best symbols by first-open to last-close move between 2024-01-02 and 2024-05-31.
WITH r AS (
  SELECT * FROM stock_bars
  WHERE CAST(timezone('UTC', trading_date) AS DATE) BETWEEN DATE '2024-01-02' AND DATE '2024-05-31'
), p AS (
  SELECT symbol, min(trading_date) AS first_date, max(trading_date) AS last_date,
         arg_min_null(open, trading_date) AS first_open, arg_max_null(close, trading_date) AS last_close
  FROM r GROUP BY symbol
), q AS (
  SELECT *, (last_close - first_open) / NULLIF(first_open, 0) * 100 AS perf FROM p
)
SELECT CAST(row_number() OVER (ORDER BY perf DESC, symbol) AS INTEGER) AS rank,
       symbol, first_date, last_date, first_open, last_close, perf
FROM q WHERE perf IS NOT NULL AND NOT (CAST(perf AS VARCHAR) IN ('nan', '-nan'))
QUALIFY rank <= 10

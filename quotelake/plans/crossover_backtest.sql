-- Growth from holding each symbol while its 5-bar average is above its 20-bar average, and from holding it throughout.
WITH b AS (
  SELECT symbol, trading_date, close FROM stock_bars
  WHERE close > 0 AND CAST(close AS VARCHAR) NOT IN ('nan', '-nan', 'inf')
), w AS (
  SELECT symbol, close, row_number() OVER s AS n, lead(close) OVER s AS next,
         avg(close) OVER (s ROWS 4 PRECEDING) > avg(close) OVER (s ROWS 19 PRECEDING) * (1 + 1e-9) AS above
  FROM b WINDOW s AS (PARTITION BY symbol ORDER BY trading_date)
), t AS (
  SELECT *, above AND NOT coalesce(lag(above) OVER (PARTITION BY symbol ORDER BY n), false) AS entry
  FROM w WHERE n >= 20 AND next IS NOT NULL
)
SELECT symbol, count(*) AS steps, count(*) FILTER (above) AS held, count(*) FILTER (entry) AS entries,
       product(CASE WHEN above THEN next / close ELSE 1 END) AS strategy_growth, arg_max(next, n) / arg_min(close, n) AS hold_growth
FROM t GROUP BY symbol

-- Each symbol's longest run of closes above the previous close, and where it ends.
WITH p AS (
  SELECT symbol, trading_date, close, lag(close) OVER (PARTITION BY symbol ORDER BY trading_date) AS prev
  FROM stock_bars
), u AS (
  SELECT *, coalesce(close IS NOT NULL AND prev IS NOT NULL AND NOT (CAST(close AS VARCHAR) IN ('nan', '-nan')) AND NOT (CAST(prev AS VARCHAR) IN ('nan', '-nan'))
                     AND close > prev, false) AS up FROM p
), g AS (
  SELECT *, sum(CASE WHEN up THEN 0 ELSE 1 END) OVER (PARTITION BY symbol ORDER BY trading_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM u
), runs AS (
  SELECT symbol, run, sum(CASE WHEN up THEN 1 ELSE 0 END) AS length, max(CASE WHEN up THEN trading_date END) AS e
  FROM g GROUP BY symbol, run
), best AS (
  SELECT symbol, length, e, row_number() OVER (PARTITION BY symbol ORDER BY length DESC, e ASC NULLS LAST) AS k
  FROM runs
)
SELECT symbol, CAST(length AS INTEGER) AS longest, CASE WHEN length > 0 THEN e END AS streak_end
FROM best WHERE k = 1

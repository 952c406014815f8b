-- The three top-ten boards for every UTC trading day.
WITH b AS (
  SELECT CAST(timezone('UTC', trading_date) AS DATE) AS trade_day, symbol, trading_date, open, close, volume,
         (close - open) / NULLIF(open, 0) * 100 AS change
  FROM stock_bars
),
ranked AS (
  SELECT 'gainers' AS board, row_number() OVER (PARTITION BY trade_day ORDER BY change DESC NULLS LAST, symbol, trading_date) AS rank, * FROM b
  UNION ALL
  SELECT 'losers', row_number() OVER (PARTITION BY trade_day ORDER BY change ASC NULLS FIRST, symbol, trading_date), * FROM b
  UNION ALL
  SELECT 'volume', row_number() OVER (PARTITION BY trade_day ORDER BY volume DESC NULLS LAST, symbol, trading_date), * FROM b
)
SELECT trade_day, board, CAST(rank AS INTEGER) AS rank, symbol, trading_date, open, close, volume, change
FROM ranked WHERE rank <= 10

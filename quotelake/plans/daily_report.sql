-- Ten top gainers, losers and volume bars of 2024-05-15 (UTC), ranked.
WITH day_bars AS (
  SELECT *, (close - open) / NULLIF(open, 0) * 100 AS change
  FROM stock_bars
  WHERE CAST(timezone('UTC', trading_date) AS DATE) = DATE '2024-05-15'
),
ranked AS (
  SELECT 'gainers' AS board,
         row_number() OVER (ORDER BY change DESC NULLS LAST, symbol, trading_date) AS rank, *
  FROM day_bars
  UNION ALL
  SELECT 'losers', row_number() OVER (ORDER BY change ASC NULLS FIRST, symbol, trading_date), *
  FROM day_bars
  UNION ALL
  SELECT 'volume', row_number() OVER (ORDER BY volume DESC NULLS LAST, symbol, trading_date), *
  FROM day_bars
)
SELECT board, CAST(rank AS INTEGER) AS rank, symbol, trading_date, high, low, open, close, volume, change
FROM ranked WHERE rank <= 10

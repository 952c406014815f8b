-- The ten most recent bars of the smallest stored symbol, newest first.
WITH one AS (
  SELECT *, (close - open) / NULLIF(open, 0) * 100 AS change
  FROM stock_bars WHERE symbol = (SELECT min(symbol) FROM stock_bars)
)
SELECT CAST(row_number() OVER (ORDER BY trading_date DESC) AS INTEGER) AS rank,
       symbol, trading_date, high, low, open, close, volume, change
FROM one QUALIFY rank <= 10

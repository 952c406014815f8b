-- The ten most recent bars of every symbol, rank 1 the newest.
SELECT symbol, CAST(row_number() OVER (PARTITION BY symbol ORDER BY trading_date DESC) AS INTEGER) AS rank,
       trading_date, high, low, open, close, volume,
       (close - open) / NULLIF(open, 0) * 100 AS change
FROM stock_bars
QUALIFY rank <= 10

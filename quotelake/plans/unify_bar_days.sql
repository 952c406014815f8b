-- One bar for each symbol and exchange day: the row of midnight UTC, else the latest one.
WITH b AS (SELECT *, CAST(timezone('UTC', trading_date) + INTERVAL 7 HOUR AS DATE) AS day FROM stock_bars)
SELECT symbol, timezone('UTC', CAST(day AS TIMESTAMP)) AS trading_date, high, low, open, close, volume,
       count(*) OVER (PARTITION BY symbol, day) AS copies
FROM b
QUALIFY row_number() OVER (PARTITION BY symbol, day ORDER BY (timezone('UTC', trading_date) = CAST(day AS TIMESTAMP)) DESC, trading_date DESC) = 1

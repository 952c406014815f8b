-- Market days inside each symbol's first-to-last span with no stored bar for it.
WITH d AS (SELECT DISTINCT symbol, CAST(timezone('UTC', trading_date) AS DATE) AS day FROM stock_bars),
m AS (SELECT DISTINCT day FROM d),
s AS (SELECT symbol, min(day) AS first, max(day) AS last FROM d GROUP BY symbol)
SELECT s.symbol, m.day AS missing_day
FROM s JOIN m ON m.day BETWEEN s.first AND s.last
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.symbol = s.symbol AND d.day = m.day)

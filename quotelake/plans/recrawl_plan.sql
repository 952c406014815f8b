-- Runs of market days without a bar, for every listed symbol, with the window to ask the quote service for.
WITH s AS (
  SELECT DISTINCT regexp_replace(line, '^[\s]+|[\s]+$', '', 'g') AS symbol FROM symbol_lines
  WHERE regexp_replace(line, '^[\s]+|[\s]+$', '', 'g') <> ''
), b AS (
  SELECT DISTINCT symbol, CAST(timezone('UTC', trading_date) + INTERVAL 7 HOUR AS DATE) AS day FROM stock_bars
), m AS (
  SELECT day, row_number() OVER (ORDER BY day) AS n FROM (SELECT DISTINCT day FROM b)
), missing AS (
  SELECT s.symbol, m.day, m.n - row_number() OVER (PARTITION BY s.symbol ORDER BY m.n) AS run
  FROM s CROSS JOIN m WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.symbol = s.symbol AND b.day = m.day)
)
SELECT symbol, min(day) AS first_day, max(day) AS last_day, count(*) AS days,
       CAST(epoch(min(day)::TIMESTAMP) AS BIGINT) - 86400 - 25200 AS range_from, CAST(epoch(max(day)::TIMESTAMP) AS BIGINT) - 25200 AS range_to
FROM missing GROUP BY symbol, run

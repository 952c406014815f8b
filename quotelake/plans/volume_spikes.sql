-- Bars with volume at least three times the mean numeric volume of the 20 bars before.
WITH a AS (
  SELECT symbol, trading_date, volume,
         CASE WHEN count(*) OVER w = 20
              THEN avg(CASE WHEN NOT (CAST(volume AS VARCHAR) IN ('nan', '-nan')) THEN volume END) OVER w END AS avg_volume
  FROM stock_bars
  WINDOW w AS (PARTITION BY symbol ORDER BY trading_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
)
SELECT symbol, trading_date, volume, avg_volume, volume / avg_volume AS ratio
FROM a
WHERE volume IS NOT NULL AND NOT (CAST(volume AS VARCHAR) IN ('nan', '-nan')) AND avg_volume > 0 AND volume >= 3 * avg_volume

-- Pearson correlation of daily returns for each pair of the 100 symbols with the most numeric volume.
WITH r0 AS (
  SELECT symbol, trading_date, (close - lag(close) OVER w) / NULLIF(lag(close) OVER w, 0) * 100 AS ret
  FROM stock_bars WINDOW w AS (PARTITION BY symbol ORDER BY trading_date)
), r1 AS (
  SELECT symbol, CAST(timezone('UTC', trading_date) AS DATE) AS day, trading_date, ret FROM r0
  WHERE ret IS NOT NULL AND CAST(ret AS VARCHAR) NOT IN ('nan', '-nan')
), r AS (SELECT symbol, day, arg_max(ret, trading_date) AS ret FROM r1 GROUP BY 1, 2)
, top AS (
  SELECT symbol FROM (
    SELECT symbol, sum(volume) FILTER (WHERE CAST(volume AS VARCHAR) NOT IN ('nan', '-nan')) AS v
    FROM stock_bars GROUP BY 1)
  ORDER BY v DESC NULLS LAST, symbol LIMIT 100
), rt AS (SELECT * FROM r WHERE symbol IN (SELECT symbol FROM top))
SELECT p.symbol_a, p.symbol_b, count(b.ret) AS days,
       CASE WHEN count(b.ret) >= 20 AND var_pop(a.ret) FILTER (WHERE b.ret IS NOT NULL) > 0 AND var_pop(b.ret) > 0
            THEN corr(a.ret, b.ret) END AS corr
FROM (SELECT a.symbol AS symbol_a, b.symbol AS symbol_b FROM top a JOIN top b ON a.symbol < b.symbol) p
LEFT JOIN rt a ON a.symbol = p.symbol_a LEFT JOIN rt b ON b.symbol = p.symbol_b AND b.day = a.day
GROUP BY 1, 2

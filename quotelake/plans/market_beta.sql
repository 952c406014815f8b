-- Each symbol's beta, alpha and r-squared against the equal-weight daily market return.
WITH r0 AS (
  SELECT symbol, trading_date, (close - lag(close) OVER w) / NULLIF(lag(close) OVER w, 0) * 100 AS ret
  FROM stock_bars WINDOW w AS (PARTITION BY symbol ORDER BY trading_date)
), r1 AS (
  SELECT symbol, CAST(timezone('UTC', trading_date) AS DATE) AS day, trading_date, ret FROM r0
  WHERE ret IS NOT NULL AND CAST(ret AS VARCHAR) NOT IN ('nan', '-nan')
), r AS (SELECT symbol, day, arg_max(ret, trading_date) AS ret FROM r1 GROUP BY 1, 2)
, m AS (SELECT day, avg(ret) AS m FROM r GROUP BY 1), j AS (SELECT r.*, m.m FROM r JOIN m USING (day))
SELECT symbol, count(*) AS days,
       CASE WHEN count(*) >= 20 AND var_pop(m) > 0 THEN covar_pop(ret, m) / var_pop(m) END AS beta,
       CASE WHEN count(*) >= 20 AND var_pop(m) > 0 THEN avg(ret) - covar_pop(ret, m) / var_pop(m) * avg(m) END AS alpha,
       CASE WHEN count(*) >= 20 AND var_pop(m) > 0 THEN corr(ret, m) * corr(ret, m) END AS r2
FROM j GROUP BY symbol

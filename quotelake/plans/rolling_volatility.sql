-- Twenty-row sample standard deviation of the daily percent return.
WITH r AS (
  SELECT symbol, trading_date,
         (close - lag(close) OVER w) / NULLIF(lag(close) OVER w, 0) * 100 AS ret
  FROM stock_bars WINDOW w AS (PARTITION BY symbol ORDER BY trading_date)
)
SELECT symbol, trading_date, ret,
       CASE WHEN count(*) OVER w20 >= 20 AND count(ret) OVER w20 >= 2
            THEN CASE WHEN count(*) FILTER (WHERE (CAST(ret AS VARCHAR) IN ('nan', '-nan'))) OVER w20 > 0 THEN 'NaN'::DOUBLE
                      ELSE stddev_samp(ret) OVER w20 END END AS vol_20
FROM r
WINDOW w20 AS (PARTITION BY symbol ORDER BY trading_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)

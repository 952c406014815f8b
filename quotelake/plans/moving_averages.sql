-- Five- and twenty-row simple moving averages of the close.
SELECT symbol, trading_date, close,
       CASE WHEN count(*) OVER w5 >= 5 THEN avg(close) OVER w5 END AS sma_5,
       CASE WHEN count(*) OVER w20 >= 20 THEN avg(close) OVER w20 END AS sma_20
FROM stock_bars
WINDOW w5 AS (PARTITION BY symbol ORDER BY trading_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
       w20 AS (PARTITION BY symbol ORDER BY trading_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)

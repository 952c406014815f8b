-- (symbol, UTC+7 day) pairs stored under more than one row.
WITH b AS (
  SELECT *, CAST(timezone('UTC', trading_date) + INTERVAL 7 HOUR AS DATE) AS local_day FROM stock_bars
)
SELECT symbol, local_day, count(*) AS copies, list_sort(list(trading_date)) AS instants,
       count(DISTINCT (coalesce(CAST(high AS VARCHAR), 'null'), coalesce(CAST(low AS VARCHAR), 'null'),
                       coalesce(CAST(open AS VARCHAR), 'null'), coalesce(CAST(close AS VARCHAR), 'null'),
                       coalesce(CAST(volume AS VARCHAR), 'null'))) = 1 AS same_values
FROM b GROUP BY symbol, local_day HAVING count(*) > 1

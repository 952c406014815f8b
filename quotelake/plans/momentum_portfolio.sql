-- Monthly growth of the ten symbols that rose most over the three months before, and of all symbols.
WITH c AS (
  SELECT symbol, date_trunc('month', timezone('UTC', trading_date) + INTERVAL 7 HOUR) AS m, arg_max(close, trading_date) AS close
  FROM stock_bars WHERE close > 0 AND CAST(close AS VARCHAR) NOT IN ('nan', '-nan', 'inf') GROUP BY ALL
), e AS (
  SELECT b.symbol, b.m + INTERVAL 1 MONTH AS m, b.close / a.close AS rise, coalesce(n.close / b.close, 1) AS growth
  FROM c b JOIN c a ON a.symbol = b.symbol AND a.m + INTERVAL 3 MONTH = b.m LEFT JOIN c n ON n.symbol = b.symbol AND n.m = b.m + INTERVAL 1 MONTH
  WHERE b.m + INTERVAL 1 MONTH IN (SELECT m FROM c)
), r AS (SELECT *, row_number() OVER (PARTITION BY m ORDER BY rise DESC, symbol) AS rank FROM e
), g AS (
  SELECT m, count(*) AS eligible, list(symbol ORDER BY symbol) FILTER (rank <= 10) AS held,
         avg(growth) FILTER (rank <= 10) AS portfolio, avg(growth) AS market
  FROM r GROUP BY m
)
SELECT CAST(m AS DATE) AS month, eligible, held, portfolio, market,
       product(portfolio) OVER (ORDER BY m) AS portfolio_total, product(market) OVER (ORDER BY m) AS market_total
FROM g

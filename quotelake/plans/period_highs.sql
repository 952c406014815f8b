-- Bars whose numeric close beats every numeric close of the same symbol in the 365 days before.
WITH n AS (SELECT symbol, trading_date, close FROM stock_bars WHERE close IS NOT NULL AND NOT (CAST(close AS VARCHAR) IN ('nan', '-nan')))
SELECT a.symbol, a.trading_date, a.close, max(b.close) AS prior_high
FROM n a JOIN n b ON a.symbol = b.symbol AND b.trading_date < a.trading_date
                 AND b.trading_date >= a.trading_date - INTERVAL 365 DAY
GROUP BY a.symbol, a.trading_date, a.close
HAVING a.close > max(b.close)

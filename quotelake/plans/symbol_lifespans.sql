-- Per symbol: first and last trading instants, rows and distinct UTC days.
SELECT symbol, min(trading_date) AS first_trading, max(trading_date) AS last_trading,
       count(*) AS bars, count(DISTINCT CAST(timezone('UTC', trading_date) AS DATE)) AS days
FROM stock_bars GROUP BY symbol

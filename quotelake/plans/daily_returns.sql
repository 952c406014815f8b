-- Close-to-previous-close percent return of every stored bar.
SELECT symbol, trading_date, close, prev_close,
       (close - prev_close) / NULLIF(prev_close, 0) * 100 AS ret
FROM (SELECT symbol, trading_date, close,
             lag(close) OVER (PARTITION BY symbol ORDER BY trading_date) AS prev_close
      FROM stock_bars)

-- Every stored bar with the list of failed price and volume checks.
WITH c AS (
  SELECT symbol, trading_date,
    list_filter([
      CASE WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL THEN 'null_price' END,
      CASE WHEN (CAST(open AS VARCHAR) IN ('nan', '-nan')) OR (CAST(high AS VARCHAR) IN ('nan', '-nan')) OR (CAST(low AS VARCHAR) IN ('nan', '-nan')) OR (CAST(close AS VARCHAR) IN ('nan', '-nan')) THEN 'nan_price' END,
      CASE WHEN (NOT (CAST(open AS VARCHAR) IN ('nan', '-nan')) AND open <= 0) OR (NOT (CAST(high AS VARCHAR) IN ('nan', '-nan')) AND high <= 0)
             OR (NOT (CAST(low AS VARCHAR) IN ('nan', '-nan')) AND low <= 0) OR (NOT (CAST(close AS VARCHAR) IN ('nan', '-nan')) AND close <= 0) THEN 'nonpositive_price' END,
      CASE WHEN NOT (CAST(high AS VARCHAR) IN ('nan', '-nan')) AND NOT (CAST(low AS VARCHAR) IN ('nan', '-nan')) AND high < low THEN 'high_below_low' END,
      CASE WHEN (NOT (CAST(open AS VARCHAR) IN ('nan', '-nan')) AND NOT (CAST(high AS VARCHAR) IN ('nan', '-nan')) AND open > high) OR (NOT (CAST(open AS VARCHAR) IN ('nan', '-nan')) AND NOT (CAST(low AS VARCHAR) IN ('nan', '-nan')) AND open < low)
             OR (NOT (CAST(close AS VARCHAR) IN ('nan', '-nan')) AND NOT (CAST(high AS VARCHAR) IN ('nan', '-nan')) AND close > high) OR (NOT (CAST(close AS VARCHAR) IN ('nan', '-nan')) AND NOT (CAST(low AS VARCHAR) IN ('nan', '-nan')) AND close < low)
           THEN 'outside_range' END,
      CASE WHEN volume IS NULL OR (CAST(volume AS VARCHAR) IN ('nan', '-nan')) THEN 'null_volume' END,
      CASE WHEN NOT (CAST(volume AS VARCHAR) IN ('nan', '-nan')) AND volume < 0 THEN 'negative_volume' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM stock_bars
)
SELECT symbol, trading_date, len(reasons) = 0 AS ok, reasons FROM c

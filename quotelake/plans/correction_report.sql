-- Stored bars that the backfill and then the landing load would change, with old and new values.
WITH hdr AS (
  SELECT path, list_transform(string_split(line, ','), lambda h: trim(h)) AS names FROM landed_csv WHERE line_no = 1
), d AS (
  SELECT l.path, l.line_no, string_split(l.line, ',') AS f, hdr.names
  FROM landed_csv l LEFT JOIN hdr USING (path) WHERE l.line_no <> 1
), t AS (
  SELECT path, line_no, f[list_position(names, 'Symbol')] AS symbol,
         f[list_position(names, 'Trading date')] AS td,
         list_transform([f[list_position(names, 'High')], f[list_position(names, 'Low')], f[list_position(names, 'Open')],
                         f[list_position(names, 'Close')], f[list_position(names, 'Volume')]], lambda x:
           CASE WHEN lower(x) = 'nan' THEN 'nan'::DOUBLE
                WHEN regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(x AS DOUBLE) END) AS v,
         CAST(regexp_extract(regexp_extract(path, '[^/]*$'), '[0-9]+') AS HUGEINT) AS epoch
  FROM d
), b AS (
  SELECT *, CASE WHEN regexp_full_match(td, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)')
                 THEN CAST(td AS TIMESTAMPTZ) END AS trading_date
  FROM t
), w AS (
  SELECT symbol, trading_date, v[1] AS high, v[2] AS low, v[3] AS open, v[4] AS close, v[5] AS volume
  FROM b WHERE symbol IS NOT NULL AND symbol <> '' AND trading_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, trading_date ORDER BY epoch DESC, path DESC, line_no DESC) = 1
)
, bhdr AS (
  SELECT path, list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1), lambda h:
           CASE WHEN length(h) >= 2 AND h[1] = '"' AND h[-1] = '"' THEN replace(h[2:-2], '""', '"') ELSE h END) AS names
  FROM history_csv WHERE line_no = 1
), bd AS (
  SELECT l.path, l.line_no, list_transform(regexp_extract_all(l.line || ',', '("(?:[^"]|"")*"|[^,]*),', 1), lambda h:
           CASE WHEN length(h) >= 2 AND h[1] = '"' AND h[-1] = '"' THEN replace(h[2:-2], '""', '"') ELSE h END) AS f,
         bhdr.names
  FROM history_csv l LEFT JOIN bhdr USING (path) WHERE l.line_no <> 1
), bt AS (
  SELECT path, line_no, f[list_position(names, 'Stockcode')] AS symbol, f[list_position(names, 'Tradingdate')] AS td,
         list_transform([f[list_position(names, 'High')], f[list_position(names, 'Low')], f[list_position(names, 'Open')],
                         f[list_position(names, 'Close')], f[list_position(names, 'Volume')]], lambda x:
           CASE WHEN lower(x) = 'nan' THEN 'nan'::DOUBLE
                WHEN regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(x AS DOUBLE) END) AS v
  FROM bd
), bb AS (
  SELECT path, line_no, symbol, v[1] AS high, v[2] AS low, v[3] AS open, v[4] AS close, v[5] AS volume,
         CASE WHEN regexp_full_match(td, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)')
              THEN CAST(td AS TIMESTAMPTZ)
              WHEN regexp_full_match(td, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(td || 'T00:00:00Z' AS TIMESTAMPTZ) END AS trading_date
  FROM bt
), bok AS (SELECT * FROM bb WHERE symbol IS NOT NULL AND symbol <> '' AND trading_date IS NOT NULL)
, bw AS (
  SELECT symbol, trading_date, high, low, open, close, volume FROM bok
  QUALIFY row_number() OVER (PARTITION BY symbol, trading_date ORDER BY line_no DESC, path DESC) = 1
)
, inc AS (
  SELECT *, 'landing' AS source FROM w
  UNION ALL
  SELECT *, 'backfill' FROM bw WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.symbol = bw.symbol AND w.trading_date = bw.trading_date)
), old AS (SELECT DISTINCT * FROM stock_bars), j AS (
  SELECT i.symbol, i.trading_date, i.source,
         list_filter([CASE WHEN i.open IS DISTINCT FROM o.open THEN 'open' END,
                      CASE WHEN i.high IS DISTINCT FROM o.high THEN 'high' END,
                      CASE WHEN i.low IS DISTINCT FROM o.low THEN 'low' END,
                      CASE WHEN i.close IS DISTINCT FROM o.close THEN 'close' END,
                      CASE WHEN i.volume IS DISTINCT FROM o.volume THEN 'volume' END], lambda x: x IS NOT NULL) AS changed,
         o.close AS old_close, i.close AS new_close, o.volume AS old_volume, i.volume AS new_volume
  FROM inc i JOIN old o ON i.symbol = o.symbol AND i.trading_date = o.trading_date
)
SELECT * FROM j WHERE len(changed) > 0

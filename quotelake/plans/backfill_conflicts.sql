-- Historical bar keys given more than once with different values, and the kept line's close and volume.
WITH hdr AS (
  SELECT path, list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1), lambda h:
           CASE WHEN length(h) >= 2 AND h[1] = '"' AND h[-1] = '"' THEN replace(h[2:-2], '""', '"') ELSE h END) AS names
  FROM history_csv WHERE line_no = 1
), d AS (
  SELECT l.path, l.line_no, list_transform(regexp_extract_all(l.line || ',', '("(?:[^"]|"")*"|[^,]*),', 1), lambda h:
           CASE WHEN length(h) >= 2 AND h[1] = '"' AND h[-1] = '"' THEN replace(h[2:-2], '""', '"') ELSE h END) AS f,
         hdr.names
  FROM history_csv l LEFT JOIN hdr USING (path) WHERE l.line_no <> 1
), t AS (
  SELECT path, line_no, f[list_position(names, 'Stockcode')] AS symbol, f[list_position(names, 'Tradingdate')] AS td,
         list_transform([f[list_position(names, 'High')], f[list_position(names, 'Low')], f[list_position(names, 'Open')],
                         f[list_position(names, 'Close')], f[list_position(names, 'Volume')]], lambda x:
           CASE WHEN lower(x) = 'nan' THEN 'nan'::DOUBLE
                WHEN regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(x AS DOUBLE) END) AS v
  FROM d
), b AS (
  SELECT path, line_no, symbol, v[1] AS high, v[2] AS low, v[3] AS open, v[4] AS close, v[5] AS volume,
         CASE WHEN regexp_full_match(td, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)')
              THEN CAST(td AS TIMESTAMPTZ)
              WHEN regexp_full_match(td, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(td || 'T00:00:00Z' AS TIMESTAMPTZ) END AS trading_date
  FROM t
), ok AS (SELECT * FROM b WHERE symbol IS NOT NULL AND symbol <> '' AND trading_date IS NOT NULL)
, g AS (
  SELECT symbol, trading_date, count(*) AS lines,
         count(DISTINCT (coalesce(CAST(open AS VARCHAR), 'null'), coalesce(CAST(high AS VARCHAR), 'null'),
                         coalesce(CAST(low AS VARCHAR), 'null'), coalesce(CAST(close AS VARCHAR), 'null'),
                         coalesce(CAST(volume AS VARCHAR), 'null'))) AS variants,
         arg_max_null(close, (line_no, path)) AS kept_close, arg_max_null(volume, (line_no, path)) AS kept_volume
  FROM ok GROUP BY symbol, trading_date
)
SELECT * FROM g WHERE variants > 1

-- Every version of each bar: the stored row, then each landed line whose values differ from the line before.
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
), rows AS (
  SELECT symbol, trading_date, [open, high, low, close, volume] AS v, NULL AS epoch, NULL AS path, NULL AS line_no
  FROM (SELECT DISTINCT * FROM stock_bars)
  UNION ALL
  SELECT symbol, trading_date, [v[3], v[1], v[2], v[4], v[5]], epoch, path, line_no
  FROM b WHERE symbol IS NOT NULL AND symbol <> '' AND trading_date IS NOT NULL
), compared AS (
  SELECT *, lag(CAST(v AS VARCHAR)) OVER (PARTITION BY symbol, trading_date
                                          ORDER BY epoch NULLS FIRST, path NULLS FIRST, line_no NULLS FIRST) AS before
  FROM rows
), versions AS (
  SELECT *, row_number() OVER w AS version, to_timestamp(CAST(epoch AS BIGINT)) AS valid_from
  FROM compared WHERE before IS DISTINCT FROM CAST(v AS VARCHAR)
  WINDOW w AS (PARTITION BY symbol, trading_date ORDER BY epoch NULLS FIRST, path NULLS FIRST, line_no NULLS FIRST)
)
SELECT symbol, trading_date, version, v[2] AS high, v[3] AS low, v[1] AS open, v[4] AS close, v[5] AS volume, valid_from,
       lead(valid_from) OVER (PARTITION BY symbol, trading_date ORDER BY version) AS valid_to
FROM versions

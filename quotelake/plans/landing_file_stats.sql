-- Per landed file: folder date, data lines, bytes, header check and lines seen earlier.
WITH p AS (
  SELECT *, string_split(path, '/') AS seg,
         CAST(regexp_extract(regexp_extract(path, '[^/]*$'), '[0-9]+') AS HUGEINT) AS epoch
  FROM landed_csv
), d AS (
  SELECT *, row_number() OVER (PARTITION BY line ORDER BY epoch, path, line_no) AS k FROM p WHERE line_no <> 1
)
SELECT p.path,
       make_date(CAST(seg[-4] AS INTEGER), CAST(seg[-3] AS INTEGER), CAST(seg[-2] AS INTEGER)) AS folder_date,
       (SELECT count(*) FROM d WHERE d.path = p.path) AS data_lines,
       CAST(sum(octet_length(encode(line)) + 1) AS BIGINT) AS bytes,
       coalesce(bool_or(line_no = 1 AND line = 'Symbol, Open, High, Low, Close, Volume, Trading date') , false) AS header_ok,
       (SELECT count(*) FROM d WHERE d.path = p.path AND k > 1) AS repeated
FROM p GROUP BY p.path, seg

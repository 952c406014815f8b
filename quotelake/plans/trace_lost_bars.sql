-- Every crawled bar with its messages, landed lines and stored row, and the first stage that lost it.
WITH universe AS (
  SELECT DISTINCT regexp_replace(line, '^\s+|\s+$', '', 'g') AS symbol FROM symbol_lines
  WHERE length(regexp_replace(line, '^\s+|\s+$', '', 'g')) > 0
), said AS (
  SELECT symbol, requested_at, CASE WHEN json_valid(body) THEN json_extract(body, '$.data[0]') END AS rec
  FROM bar_replies JOIN universe USING (symbol)
), dated AS (
  SELECT symbol, requested_at, coalesce(rec ->> 'tradingDate', rec ->> 'TradingDate') AS td FROM said
), crawled AS (
  SELECT symbol, CAST(td AS TIMESTAMPTZ) AS trading_date, min(requested_at) AS crawled_at
  FROM dated WHERE regexp_full_match(td, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)') GROUP BY ALL
), f AS (
  SELECT string_split(try(decode(value)), ',') AS f FROM bar_feed WHERE try(decode(value)) IS NOT NULL
), sent AS (
  SELECT f[1] AS symbol, CAST(f[7] AS TIMESTAMPTZ) AS trading_date, count(*) AS messages
  FROM f WHERE regexp_full_match(f[7], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)') GROUP BY ALL
), l AS (
  SELECT string_split(line, ',') AS f FROM landed_csv WHERE line_no <> 1
), landed AS (
  SELECT f[1] AS symbol, CAST(f[7] AS TIMESTAMPTZ) AS trading_date, count(*) AS landed
  FROM l WHERE regexp_full_match(f[7], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)') GROUP BY ALL
)
SELECT symbol, trading_date, crawled_at, coalesce(messages, 0) AS messages, coalesce(landed, 0) AS landed, s.stored IS NOT NULL AS stored,
       CASE WHEN s.stored THEN NULL WHEN messages IS NULL THEN 'topic' WHEN landed IS NULL THEN 'landing' ELSE 'table' END AS lost_at
FROM crawled LEFT JOIN sent USING (symbol, trading_date) LEFT JOIN landed USING (symbol, trading_date)
LEFT JOIN (SELECT DISTINCT symbol, trading_date, true AS stored FROM stock_bars) s USING (symbol, trading_date)

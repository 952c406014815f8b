-- Line texts whose count on the bar topic differs from their count in landed files.
WITH f AS (
  SELECT try(decode(value)) AS line, count(*) AS in_feed FROM bar_feed
  WHERE try(decode(value)) IS NOT NULL GROUP BY 1
), l AS (
  SELECT line, count(*) AS in_landing FROM landed_csv WHERE line_no <> 1 GROUP BY 1
)
SELECT coalesce(f.line, l.line) AS line, coalesce(in_feed, 0) AS in_feed, coalesce(in_landing, 0) AS in_landing
FROM f FULL OUTER JOIN l ON f.line = l.line
WHERE coalesce(in_feed, 0) <> coalesce(in_landing, 0)

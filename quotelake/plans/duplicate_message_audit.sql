-- Messages sent more than once with identical bytes, per topic.
WITH a AS (
  SELECT topic, value, "timestamp" FROM bar_feed WHERE value IS NOT NULL
  UNION ALL
  SELECT topic, value, "timestamp" FROM tick_feed WHERE value IS NOT NULL
)
SELECT topic, value, count(*) AS copies, min("timestamp") AS first_ts, max("timestamp") AS last_ts,
       (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 1e6 AS spread_seconds
FROM a GROUP BY topic, value HAVING count(*) > 1

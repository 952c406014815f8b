-- Tick messages per UTC day and first defect found.
WITH m AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, value, try(decode(value)) AS text FROM tick_feed
), p AS (SELECT *, string_split(text, ',') AS f FROM m),
c AS (
  SELECT day, CASE
    WHEN text IS NULL THEN 'not_utf8'
    WHEN text = '' THEN 'empty'
    WHEN len(f) < 10 THEN 'short'
    WHEN len(f) > 10 THEN 'long'
    WHEN list_bool_or(list_transform(f, lambda x: x = '')) THEN 'blank_field'
    WHEN NOT list_bool_and(list_transform([f[2], f[3], f[4], f[5], f[6], f[7], f[9]],
         lambda x: regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) THEN 'bad_number'
    WHEN f[8] NOT IN ('True', 'False', '1', '0', '1.0', '0.0') THEN 'bad_flag'
    WHEN regexp_matches(f[1], '\s') OR regexp_matches(f[1], '[a-z]') THEN 'symbol_form'
    ELSE 'ok' END AS defect
  FROM p
)
SELECT day, defect, count(*) AS messages FROM c GROUP BY 1, 2

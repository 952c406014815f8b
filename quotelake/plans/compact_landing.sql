-- Every distinct landed line under the date of the folder where it landed last.
WITH l AS (
  SELECT line, path, regexp_extract(path, '([0-9]+)/([0-9]+)/([0-9]+)/[^/]*$', ['y', 'm', 'd']) AS folder,
         TRY_CAST(regexp_extract(path, '[^/]*$') .regexp_extract('[0-9]+') AS HUGEINT) AS epoch
  FROM landed_csv WHERE line_no <> 1 AND line <> ''
)
SELECT make_date(CAST(folder.y AS INT), CAST(folder.m AS INT), CAST(folder.d AS INT)) AS folder_date, line
FROM l QUALIFY row_number() OVER (PARTITION BY line ORDER BY epoch DESC NULLS LAST, path DESC) = 1
